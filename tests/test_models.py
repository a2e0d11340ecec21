"""Tests for model fitting, persistence and forecasting, focusing on sparse or degenerate data."""

import random
from dataclasses import replace
from datetime import datetime, time
from math import inf
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from tests.support import plain_models as plain
from tests.support.compare import assert_rows_equal, collect_column, collect_rows
from tests.support.inputs import (
    STORE_KEYS,
    day,
    make_df,
    random_sales,
    make_sale,
    transactions,
)
from tillcast.jobs.forecast import export_recursive_forecast
from tillcast.models.forecast import recursive_forecast
from tillcast.models.logistic import classify_per_series
from tillcast.models.pooled import fit_logistic, fit_ridge, load_model
from tillcast.models.replay import replay_holdout
from tillcast.models.ridge import fit_and_test, fit_ridge_per_series, solve_ridge
from tillcast.models.specs import REVENUE_SPEC
from tillcast.models.validation import backtest, search_penalties
from tillcast.operators.cleaning import clean_lines
from tillcast.operators.features import (
    EXCLUSIVE_LOOKBACK,
    INCLUSIVE_LOOKBACK,
    training_rows,
    build_training_table,
)
from tillcast.operators.future import get_series_tails
from tillcast.operators.moments import compute_correlations
from tillcast.operators.series import build_dense_series
from tillcast.runtime import materialize
from tillcast.sources.tables import SALES_SCHEMA

ONE_DAY = 11
TWO_DAYS = 12
FOUR_DAYS = 14
FLAT = 20


@pytest.fixture(scope="module")
def table(spark):
    sales = [
        make_sale(n, n * n, 10 + num_days)
        for num_days in (1, 2, 4)
        for n in range(1, num_days + 1)
    ]
    sales += [make_sale(day_number, "3.30", FLAT) for day_number in range(1, 11)]
    series_df = build_dense_series(
        transactions(spark, random_sales() + sales), STORE_KEYS
    )
    return materialize(build_training_table(series_df, STORE_KEYS, EXCLUSIVE_LOOKBACK))


@pytest.fixture(scope="module")
def series(table):
    return plain.group_series(table.toArrow().to_pylist(), "store_id")


@pytest.mark.parametrize("store", [1, TWO_DAYS, FOUR_DAYS, FLAT])
@pytest.mark.parametrize(
    ("fit", "by_brute_force"),
    [
        (fit_ridge, plain.ridge),
        (solve_ridge, plain.ridge),
        (fit_logistic, plain.logistic),
    ],
)
def test_pooled_models_match_reference_solution(
    spark, table, series, store, fit, by_brute_force
):
    model = fit(training_rows(table.where(col("store_id") == store)))
    assert_rows_equal(
        model.terms(spark), by_brute_force(plain.split(series[store])[0]).terms(), 1e-3
    )


def test_logistic_with_only_positive_labels_predicts_probability_one(table, tmp_path):
    fit_logistic(table.where("growth = 1")).save(str(tmp_path))
    model = load_model(str(tmp_path))
    assert (model.intercept, set(model.weights.values())) == (inf, {0})
    assert set(
        collect_rows(model.classify(table).select("prediction", "prob_growth"))
    ) == {(1, 1)}


@pytest.mark.parametrize("fit", [fit_ridge, solve_ridge, fit_logistic])
def test_empty_training_set_yields_no_terms_or_predictions(spark, table, fit):
    model = fit(training_rows(table.where(col("store_id") == ONE_DAY)))
    assert model.terms(spark).isEmpty()
    assert model.predict(table).isEmpty()
    assert recursive_forecast(
        get_series_tails(table, STORE_KEYS), model, STORE_KEYS
    ).isEmpty()


@pytest.mark.parametrize("rows", ["false", f"store_id = {ONE_DAY}"])
def test_empty_training_set_yields_no_validation_results(table, rows):
    assert search_penalties(table.where(rows)).isEmpty()
    assert backtest(table.where(rows)).isEmpty()


def test_saved_models_predict_the_same_when_loaded_with_mllib(table, tmp_path):
    path = str(tmp_path)
    columns = ("store_id", "date", "prediction")
    fit_ridge(table).save(path)
    mllib_df = PipelineModel.load(path).transform(table)
    assert_rows_equal(
        load_model(path).predict(table).select(*columns), mllib_df.select(*columns)
    )

    growth_model = fit_logistic(table)
    growth_model.save(path)
    mllib_df = PipelineModel.load(path).transform(table)
    expected = mllib_df.select(*columns, vector_to_array("probability")[1])
    assert_rows_equal(
        growth_model.classify(table).select(*columns, "prob_growth"), expected
    )


def test_per_series_models_match_reference(table, series):
    expected_ridge, expected_logistic = [], []
    for store, daily_rows in series.items():
        train, test = plain.split(daily_rows)
        if train:
            ridge, logistic = plain.ridge(train), plain.logistic(train)
            fit_summary = (
                len(train),
                len(test),
                ridge.intercept,
                list(ridge.weights.values()),
            )
            expected_ridge.append(
                (store, *fit_summary, *plain.rmse_and_r2(test, ridge.value))
            )
            expected_logistic += [
                (store, row["date"], row["growth"], logistic.chance(row))
                for row in test
            ]
    assert_rows_equal(fit_ridge_per_series(table, STORE_KEYS), expected_ridge, 1e-6)
    assert_rows_equal(
        classify_per_series(table, STORE_KEYS).drop("prediction"),
        expected_logistic,
        1e-6,
    )


def test_backtest_skips_folds_without_training_or_test_rows(table):
    folds_df = backtest(
        table.where(~col("date").between(day(11), day(20))), folds=4, days=10
    )
    assert collect_rows(folds_df.select("fold", "test_start", "test_rows")) == [
        (4, day(21), 30)
    ]


def test_penalty_search_breaks_ties_by_smallest_penalty(table):
    trials_df = search_penalties(
        table.where(col("store_id") == FLAT), penalties=(10, 0.5, 2)
    )
    assert sorted(collect_rows(trials_df.select("penalty", "rmse", "is_best"))) == [
        (0.5, 0, True),
        (2, 0, False),
        (10, 0, False),
    ]


@pytest.mark.parametrize("horizon", [1, 12])
def test_recursive_forecast_handles_any_series_length(table, series, horizon):
    model = solve_ridge(training_rows(table))
    reference_model = plain.Model(model.intercept, model.weights)
    expected = [
        (store, *row)
        for store, daily_rows in series.items()
        for row in plain.reference_recursive_forecast(
            reference_model, daily_rows, horizon=horizon
        )
    ]
    assert_rows_equal(
        recursive_forecast(
            get_series_tails(table, STORE_KEYS), model, STORE_KEYS, horizon
        ),
        expected,
    )


def test_series_tails_zero_fill_missing_days(table):
    sparse_df = table.where(f"store_id = {FLAT} AND day_index IN (0, 7, 9)")
    assert collect_column(get_series_tails(sparse_df), "recent") == [
        [3.3, 0, 3.3, 0, 0, 0, 0]
    ]


def test_recursive_forecast_rejects_inclusive_lookback_and_non_revenue_label(
    spark, table, tmp_path
):
    with pytest.raises(ValueError, match="include the day itself"):
        recursive_forecast(
            get_series_tails(table), solve_ridge(table), history=INCLUSIVE_LOOKBACK
        )
    with pytest.raises(ValueError, match="cannot stand in"):
        quantity_spec = replace(REVENUE_SPEC, label="daily_quantity")
        export_recursive_forecast(
            transactions(spark, [make_sale(1, 1)]), str(tmp_path), spec=quantity_spec
        )


@pytest.mark.parametrize(("level", "cents"), [(5_000_000, 5), (1_000_000, 100)])
def test_large_low_variance_revenue_is_numerically_stable(spark, level, cents):
    rng = random.Random(cents)
    sales = [
        make_sale(n, f"{level + rng.randint(-cents, cents) / 100:.2f}")
        for n in range(1, 201)
    ]
    series_df = build_dense_series(transactions(spark, sales), STORE_KEYS)
    features_df = materialize(
        build_training_table(series_df, STORE_KEYS, EXCLUSIVE_LOOKBACK)
    )
    train, test = plain.split(features_df.toArrow().to_pylist())
    reference_model = plain.ridge(train)

    metrics_df = fit_ridge_per_series(features_df, STORE_KEYS).select("rmse", "r2")
    assert_rows_equal(
        metrics_df, [plain.rmse_and_r2(test, reference_model.value)], 1e-6
    )
    assert_rows_equal(
        solve_ridge(training_rows(features_df)).terms(spark),
        reference_model.terms(),
        1e-6,
    )
    columns = ["daily_revenue", "day_index"]
    expected = np.corrcoef([[row[name] for row in train] for name in columns])[0, 1]
    assert_rows_equal(
        compute_correlations(training_rows(features_df), columns),
        [(*columns, float(expected))],
        1e-7,
    )


def test_early_outlier_date_does_not_increase_backtest_aggregate_count(spark):
    series_df = build_dense_series(
        transactions(spark, [*random_sales(), make_sale(-73_000, 1)]), STORE_KEYS
    )
    features_df = materialize(
        build_training_table(series_df, STORE_KEYS, EXCLUSIVE_LOOKBACK)
    )
    with patch(
        "tillcast.models.validation.fit_and_test", wraps=fit_and_test
    ) as fit_spy:
        assert (
            min(collect_column(backtest(features_df, folds=3, days=5), "train_rows"))
            > 73_000
        )
    assert fit_spy.call_args.args[0].count() == 2 + 3 + 4


def test_replay_uses_only_lines_loaded_strictly_before_cutoff(spark):
    def make_loaded_sale(sale_day, price, arrival_day, *time_parts):
        return *make_sale(sale_day, price), datetime.combine(
            day(arrival_day), time(*time_parts)
        )

    raw_rows = [make_loaded_sale(n, n, n, 13) for n in range(1, 11)]
    raw_rows += [
        make_loaded_sale(8, 100, 9, 5, 59, 59),
        *[make_loaded_sale(8, "1000.004", 9, 6)] * 2,
        make_loaded_sale(2, 50, 20, 0),
    ]
    lines_df = clean_lines(
        make_df(spark, raw_rows, f"{SALES_SCHEMA}, loaded_at timestamp_ntz")
    )
    replay_df = replay_holdout(lines_df).select(
        "date", "known_week_revenue", "late_lines"
    )
    assert_rows_equal(replay_df, [(day(9), 135.0, 3), (day(10), 2142.01, 0)])
