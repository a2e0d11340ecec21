"""Evaluation metrics comparing the ``prediction`` and ``prob_growth`` columns with actuals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def is_non_constant(value: Column | str) -> Column:
    """Check whether a group has multiple distinct values, without a variance's rounding error."""
    return F.min(value) < F.max(value)


def rmse(label: str = "daily_revenue", prediction: str = "prediction") -> Column:
    """Return the root mean squared error."""
    return sqrt(_mean_squared_error(label, prediction))


def r_squared(label: str = "daily_revenue", prediction: str = "prediction") -> Column:
    """Return R-squared (1 - MSE / label variance), or null if the label is constant."""
    unexplained_ratio = try_divide(
        _mean_squared_error(label, prediction), var_pop(label)
    )
    return when(is_non_constant(label), 1 - unexplained_ratio)


def regression_metrics(
    scored_df: DataFrame, keys: Sequence[str] = (), label: str = "daily_revenue"
) -> DataFrame:
    """Compute ``scored_rows``, ``rmse`` and ``r2`` for the ``prediction`` column per group."""
    return scored_df.groupBy(*keys).agg(
        count("*").alias("scored_rows"),
        rmse(label).alias("rmse"),
        r_squared(label).alias("r2"),
    )


def holdout_metrics(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute revenue ``rmse`` and ``r2``, and growth ``auc`` and ``accuracy``, per series.

    AUC is computed by ranking within each series, which stays small at one row per day. For
    arbitrarily large groups, use :func:`tillcast.operators.roc.classification_metrics`.
    """
    window = Window.partitionBy(*keys).orderBy("prob_growth")
    negative_count = count_if(col("growth") == 0)
    negatives_below = (
        negative_count.over(window) - negative_count.over(window.rangeBetween(0, 0)) / 2
    )
    series_groups = scored_df.withColumn("_beaten", negatives_below).groupBy(*keys)
    return series_groups.agg(
        rmse().alias("rmse"),
        r_squared().alias("r2"),
        expr("try_divide(sum(growth * _beaten), sum(growth) * sum(1 - growth)) AS auc"),
        expr("avg(int((prob_growth > 0.5) = (growth = 1))) AS accuracy"),
    )


def compute_calibration(scored_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted probability with observed growth rate in equal-width, left-closed bins."""
    edge_indicators = [
        (col("prob_growth") >= edge / num_bins).cast("int")
        for edge in range(1, num_bins)
    ]
    return scored_df.groupBy(sum(edge_indicators, lit(0)).alias("band")).agg(
        count("*").alias("scored_rows"),
        avg("prob_growth").alias("mean_probability"),
        avg("growth").alias("growth_rate"),
    )


def _mean_squared_error(label: str, prediction: str) -> Column:
    error = col(prediction) - col(label)
    return avg(error * error)
