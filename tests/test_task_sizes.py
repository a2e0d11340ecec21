"""Tests that task count scales with input size without changing results. All data is synthetic."""

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.inputs import STORE_KEYS, make_df, random_sales, transactions
from tests.support.plans import explain_plan, get_plan_operators
from tillcast.jobs import forecast
from tillcast.operators.cleaning import clean_lines
from tillcast.operators.features import with_features
from tillcast.operators.series import build_dense_series
from tillcast.operators.trends import biggest_movers
from tillcast.sources.tables import SALES_SCHEMA

SALES = random_sales(stores=(None, *range(1, 12)), lines=150)


@pytest.fixture
def tasks(spark):
    return spark.sparkContext.defaultParallelism + 3


@pytest.fixture
def large_lines(spark, tmp_path, monkeypatch, tasks):
    """Return cleaned sales from Parquet, with bytes per task patched to require ``tasks`` tasks."""
    make_df(spark, SALES, SALES_SCHEMA).coalesce(1).write.parquet(
        str(tmp_path / "lines")
    )
    (parquet_file,) = (tmp_path / "lines").glob("*.parquet")
    bytes_per_task = parquet_file.stat().st_size / (tasks - 0.5)
    monkeypatch.setattr(
        "tillcast.sources.scans.SOURCE_BYTES_PER_TASK", bytes_per_task, raising=False
    )
    return clean_lines(spark.read.parquet(str(parquet_file)))


def test_biggest_movers_scales_partitions_and_aggregates_once(
    spark, large_lines, tasks
):
    movers_df = biggest_movers(large_lines, "store_id")
    assert f", {tasks}), REPARTITION_BY_NUM" in explain_plan(movers_df)
    assert get_plan_operators(movers_df).count("HashAggregate") == 2
    assert_rows_equal(movers_df, biggest_movers(transactions(spark, SALES), "store_id"))


def test_gap_filling_scales_partitions_with_input_size(spark, large_lines, tasks):
    features_df = with_features(build_dense_series(large_lines, STORE_KEYS), STORE_KEYS)
    assert features_df.rdd.getNumPartitions() == tasks
    assert_rows_equal(
        features_df,
        with_features(
            build_dense_series(transactions(spark, SALES), STORE_KEYS), STORE_KEYS
        ),
    )


def test_forecast_training_scales_partitions_with_input_size(
    spark, large_lines, tasks, tmp_path, monkeypatch
):
    expected = forecast.export_recursive_forecast(
        transactions(spark, SALES), f"{tmp_path}/a", STORE_KEYS
    )
    original_solve_ridge = forecast.solve_ridge
    partition_counts = []

    def solve_ridge_spy(rows, spec):
        partition_counts.append(rows.rdd.getNumPartitions())
        return original_solve_ridge(rows, spec)

    monkeypatch.setattr(forecast, "solve_ridge", solve_ridge_spy)
    actual = forecast.export_recursive_forecast(
        large_lines, f"{tmp_path}/b", STORE_KEYS
    )
    assert partition_counts == [tasks]
    assert_rows_equal(actual, expected, 1e-9)
