"""Tests for the query plan properties that the jobs rely on at scale."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support.compare import collect_column
from tests.support.inputs import STORE_KEYS
from tests.support.plans import explain_plan, get_plan_operators
from tillcast.operators.cleaning import clean_lines
from tillcast.operators.features import build_training_table
from tillcast.operators.series import build_dense_series
from tillcast.plans import cleaning, features, files, reports, series
from tillcast.plans.inputs import with_category
from tillcast.runtime import materialize, get_shared_dir
from tillcast.sources.scans import repartition_narrow_scan
from tillcast.sources.tables import read_table


@pytest.fixture
def lines(spark, data_dir):
    return clean_lines(read_table(spark, data_dir, "invoice_lines"))


def test_cleaning_parses_once_and_allows_predicate_pushdown(spark, data_dir):
    plan = explain_plan(
        cleaning.clean_transactions(spark, data_dir).where("store_id = 7")
    )
    assert "Exchange" not in plan
    assert "EqualTo(store_id,7)" in plan
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1


def test_training_table_prunes_columns_and_aggregates_before_shuffle(lines):
    training_df = build_training_table(
        build_dense_series(lines, STORE_KEYS), STORE_KEYS
    )
    read_schema = re.search("ReadSchema: struct<(.*)>", explain_plan(training_df))[1]
    assert (
        re.sub(r":\w+", "", read_schema)
        == "invoiceno,invoicedate,quantity,unitprice,store_id"
    )

    operators = get_plan_operators(training_df)
    pre_shuffle_operators = [
        op for op, next_op in zip(operators, operators[1:]) if next_op == "Exchange"
    ]
    assert pre_shuffle_operators == ["HashAggregate"] * 3
    assert (
        get_plan_operators(training_df.drop("num_transactions")).count("Exchange") == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        cleaning.resent_line_impact,
        cleaning.late_revenue_revisions,
        series.all_feeds_daily_series,
        series.segment_daily_series,
        series.territory_category_series,
        series.store_seasonality,
        features.product_demand_features,
        features.feature_drift,
        files.infer_csv_types,
        reports.revenue_series_long,
        reports.uploaded_growth_metrics,
    ],
)
def test_plan_has_no_python_udf_forced_broadcast_single_partition_or_recomputation(
    spark, data_dir, configure, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = explain_plan(query(spark, data_dir))
    assert not re.search(
        "Python|Arrow|Pandas|Broadcast|Cartesian|SinglePartition", plan
    )
    assert not re.search("Condition : .*(RLIKE|regexp_extract|try_cast.*decimal)", plan)
    scan_locations = re.findall("Location: .*", plan)
    assert len(scan_locations) == len(set(scan_locations))


def test_product_join_splits_skewed_partition_when_broadcast_is_disabled(
    spark, data_dir, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, 7, id) AS product_id",
        "md5(string(id)) AS invoice_no",
        "timestamp_seconds(id) AS ts",
        "1 AS quantity",
        "1.0 AS line_total",
    )
    daily_df = build_dense_series(with_category(skewed_df, data_dir), ["category"])
    assert sum(row.num_transactions for row in daily_df.collect()) == 100_000
    assert "skew=true" in explain_plan(daily_df)


def test_preview_applies_limit_before_shuffle(spark, data_dir):
    operators = get_plan_operators(reports.forecast_preview(spark, data_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=4)
    assert repartition_narrow_scan(df, "id") is df


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert collect_column(materialize(spark.range(3))) == [0, 1, 2]
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
