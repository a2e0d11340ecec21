"""Tests for evaluation metrics, ROC curves and calibration."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator

from tests.support.compare import assert_rows_equal, collect_column, collect_rows
from tests.support.inputs import make_df
from tests.support.plain_models import roc_auc
from tillcast.operators.metrics import (
    compute_calibration,
    holdout_metrics,
    regression_metrics,
)
from tillcast.operators.roc import approximate_auc, classification_metrics, roc_curve

SCORED_SCHEMA = "store_id int, prob_growth double, growth double, prediction double"


def make_scored_rows(num_rows, score_fn):
    """Generate labeled rows, scored by applying ``score_fn`` to the true growth probability."""
    rng = random.Random(3)
    probabilities = [rng.random() for _ in range(num_rows)]
    return [
        (
            rng.choice([1, 1, 2, None]),
            score_fn(p),
            float(rng.random() < p),
            float(p > 0.5),
        )
        for p in probabilities
    ]


def test_metrics_match_mllib_evaluators(spark):
    scored_df = make_df(
        spark,
        [(1, 1, 1, 0.9), (2, 2, 1, 0.6), (3, 3, 0, 0.6), (4, 6, 0, 0.2)],
        "daily_revenue double, prediction double, growth double, prob_growth double",
    )
    evaluators = [
        RegressionEvaluator(labelCol="daily_revenue", metricName="rmse"),
        RegressionEvaluator(labelCol="daily_revenue", metricName="r2"),
        BinaryClassificationEvaluator(
            labelCol="growth", rawPredictionCol="prob_growth"
        ),
    ]
    assert [evaluator.evaluate(scored_df) for evaluator in evaluators] == pytest.approx(
        [1, 0.2, 0.875]
    )
    assert_rows_equal(holdout_metrics(scored_df), [(1.0, 0.2, 0.875, 0.75)])
    assert_rows_equal(
        holdout_metrics(scored_df.where("daily_revenue = 4")), [(2.0, None, None, 1.0)]
    )


def test_r_squared_can_be_negative_and_is_null_for_constant_label(spark):
    rows = [(1, 0.1, 1.1)] * 3 + [(2, 1, 3), (2, 3, 1)]
    scored_df = make_df(
        spark, rows, "upload int, daily_revenue double, prediction double"
    )
    assert_rows_equal(
        regression_metrics(scored_df, ["upload"]),
        [(1, 3, 1.0, None), (2, 2, 2.0, -3.0)],
    )


def test_auc_and_roc_curve_are_exact_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [*make_scored_rows(600, lambda p: round(p, 2)), (3, 0.5, 1.0, None)]
    scored_df = make_df(spark, rows, SCORED_SCHEMA)
    expected = []
    for store in (1, 2, 3, None):
        _, scores, labels, predictions = zip(*(row for row in rows if row[0] == store))
        accuracy = sum(a == b for a, b in zip(labels, predictions)) / len(labels)
        auc = roc_auc(scores, labels)
        expected.append((store, len(labels), int(sum(labels)), auc, accuracy))
    assert_rows_equal(classification_metrics(scored_df, ["store_id"]), expected)

    def count_tp_fp(threshold):
        return [
            sum(row[1] >= threshold and row[2] == label for row in rows)
            for label in (1, 0)
        ]

    points = {row[1]: count_tp_fp(row[1]) for row in rows}
    positives, negatives = count_tp_fp(0)
    expected = [
        (threshold, tp, fp, tp / positives, fp / negatives)
        for threshold, (tp, fp) in points.items()
    ]
    assert_rows_equal(roc_curve(scored_df), expected)


def test_missing_class_yields_null_rate_and_auc(spark):
    scored_df = make_df(
        spark, [(1, 0.0, 1, 1), (1, -0.0, 1, 1), (1, 0.7, 1, 1)], SCORED_SCHEMA
    )
    assert_rows_equal(
        roc_curve(scored_df), [(0.7, 1, 0, 1 / 3, None), (0.0, 3, 0, 1.0, None)]
    )
    assert collect_rows(approximate_auc(scored_df)) == [(3, 3, None)]
    assert collect_rows(approximate_auc(scored_df.limit(0))) == [(0, 0, None)]
    assert roc_curve(scored_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "score",
    [lambda p: 0.5 + p * 1e-9, lambda p: round(p, 1), lambda p: p**40],
    ids=["clustered", "tied", "skewed"],
)
def test_approximate_auc_is_accurate_across_score_distributions(spark, score):
    rows = make_scored_rows(20_000, score)
    exact = roc_auc([row[1] for row in rows], [row[2] for row in rows])
    estimate = collect_column(
        approximate_auc(make_df(spark, rows, SCORED_SCHEMA)), "approx_auc"
    )
    assert estimate == [pytest.approx(exact, abs=0.003)]


def test_calibration_bins_include_lower_bound(spark):
    probabilities = [0.0, 0.3, 0.3 - 1e-16, 0.7, 0.9, 1.0]
    scored_df = make_df(
        spark, [(1, p, p // 1, 0) for p in probabilities], SCORED_SCHEMA
    )
    expected = [(0, 1, 0.0), (2, 1, 0.0), (3, 1, 0.0), (7, 1, 0.0), (9, 2, 0.5)]
    assert_rows_equal(compute_calibration(scored_df).drop("mean_probability"), expected)
