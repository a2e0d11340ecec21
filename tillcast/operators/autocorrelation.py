"""Autocorrelation (ACF and PACF) of daily metrics, used to select lag features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    reverse,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.operators.keyed import date_ordered_window, full_series_window
from tillcast.operators.metrics import is_non_constant


def compute_autocorrelations(
    series_df: DataFrame,
    keys: Sequence[str] = (),
    value_col: str = "daily_revenue",
    max_lag: int = 28,
) -> DataFrame:
    """Compute ``autocorrelation`` and ``partial_autocorrelation`` per series and ``lag_days``.

    Series must have no date gaps. Each gets one row per lag up to ``max_lag`` for which
    ``day_pairs`` is positive. Both values are null for a constant series. All lags are computed
    with a single shuffle.
    """
    if max_lag < 1:
        raise ValueError(f"The greatest lag must be at least one day, not {max_lag}.")
    deviation = col("_deviation")
    lags = range(max_lag + 1)
    lagged_deviations = array(
        *(F.lag(deviation, lag).over(date_ordered_window(keys)) for lag in lags)
    )
    sum_squares, *cross_products = (
        F.sum(deviation * col("_earlier")[lag]) for lag in lags
    )
    acf_exprs = (
        when(is_non_constant(value_col), try_divide(product, sum_squares))
        for product in cross_products
    )
    acf = F.slice("plain", 1, greatest(col("days") - 1, lit(0)).cast("int"))
    return (
        series_df.withColumn(
            "_deviation", col(value_col) - avg(value_col).over(full_series_window(keys))
        )
        .withColumn("_earlier", lagged_deviations)
        .groupBy(*keys)
        .agg(count("*").alias("days"), array(*acf_exprs).alias("plain"))
        .select(*keys, "days", evaluate_once(plain=acf))
        .select(
            *keys, "days", "plain", posexplode(_partial_autocorrelations(col("plain")))
        )
        .select(
            *keys,
            expr("pos + 1 AS lag_days"),
            expr("days - pos - 1 AS day_pairs"),
            expr("plain[pos] AS autocorrelation"),
            col("col").alias("partial_autocorrelation"),
        )
    )


def _partial_autocorrelations(acf: Column) -> Column:
    """Compute the PACF (the last AR coefficient at each order) by Durbin-Levinson recursion."""

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    def add_lag(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        acf_prefix = F.slice(acf, 1, size(weights))
        reversed_weights = reverse(weights)
        next_pacf = try_divide(
            correlation - dot(reversed_weights, acf_prefix),
            1 - dot(weights, acf_prefix),
        )

        def update_state(pacf: Column) -> Column:
            updated_weights = zip_with(
                weights, reversed_weights, lambda w, w_rev: w - pacf * w_rev
            )
            return struct(
                concat(updated_weights, array(pacf)).alias("weights"),
                concat(state["partials"], array(pacf)).alias("partials"),
            )

        return transform(array(next_pacf), update_state)[0]

    empty_array = array().cast("array<double>")
    initial_state = struct(empty_array.alias("weights"), empty_array.alias("partials"))
    return aggregate(acf, initial_state, add_lag)["partials"]
