"""Point-in-time replay of past predictions, using only data loaded before each day's cutoff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    least,
    lit,
    make_dt_interval,
    when,
)

from tillcast.functions.numbers import to_revenue
from tillcast.functions.times import utc_date
from tillcast.models.ridge import solve_ridge
from tillcast.models.specs import REVENUE_SPEC
from tillcast.operators.features import (
    EXCLUSIVE_LOOKBACK,
    CALENDAR_FEATURES,
    holdout_rows,
    training_rows,
    build_training_table,
)
from tillcast.operators.keyed import date_ordered_window
from tillcast.operators.series import (
    group_by_day,
    fill_gaps,
    net_revenue,
    rebalance_series,
)
from tillcast.runtime import materialize

_LOOKBACK_DAYS = range(1, EXCLUSIVE_LOOKBACK.reach + 1)


def replay_holdout(
    lines_df: DataFrame, keys: Sequence[str] = (), cutoff_hour: int = 6
) -> DataFrame:
    """Return each holdout day's ``prediction`` alongside its point-in-time prediction.

    A line is known on a day if its ``loaded_at`` is before that day's ``cutoff_hour`` in UTC. The
    pooled model is fitted once, on all lines. ``known_prediction`` uses lags and rolling means of
    the known revenue, ``known_week_revenue`` sums that revenue over the previous seven days, and
    ``late_lines`` counts the late-arriving lines for those days. The input is scanned once.
    """
    series_df = fill_gaps(
        rebalance_series(
            _point_in_time_revenue(lines_df, keys, cutoff_hour), keys, lines_df
        ),
        keys,
    )

    def build_as_of_lags(prefix: str) -> list[Column]:
        return [
            F.lag(f"{prefix}_{lag}", lag, 0).over(date_ordered_window(keys))
            for lag in _LOOKBACK_DAYS
        ]

    features_df = materialize(
        build_training_table(series_df, keys, EXCLUSIVE_LOOKBACK).select(
            *keys,
            "date",
            "is_train",
            *REVENUE_SPEC.columns,
            array(*build_as_of_lags("known")).alias("known"),
            sum(build_as_of_lags("late")).alias("late_lines"),
        )
    )

    def sum_known_revenue(days: int) -> Column:
        return sum(col("known")[day] for day in range(days))

    features = {name: col(name) for name in CALENDAR_FEATURES}
    for name, days in EXCLUSIVE_LOOKBACK.lag_features.items():
        features[name] = col("known")[days - 1]
    for name, days in EXCLUSIVE_LOOKBACK.mean_features.items():
        features[name] = sum_known_revenue(days) / greatest(
            least("day_index", lit(days)), lit(1)
        )
    model = solve_ridge(training_rows(features_df))
    as_of_prediction = when(col("late_lines") > 0, model.value(features)).otherwise(
        col("prediction")
    )
    return model.predict(holdout_rows(features_df)).select(
        *keys,
        "date",
        "daily_revenue",
        "prediction",
        as_of_prediction.alias("known_prediction"),
        sum_known_revenue(len(_LOOKBACK_DAYS)).alias("known_week_revenue"),
        "late_lines",
    )


def _point_in_time_revenue(
    lines_df: DataFrame, keys: Sequence[str], cutoff_hour: int
) -> DataFrame:
    """Aggregate daily revenue, plus ``known_<n>`` revenue and ``late_<n>`` counts after n days."""
    shifted_load_time = col("loaded_at") - make_dt_interval(hours=lit(cutoff_hour))
    delay_days = datediff(utc_date("_shifted"), utc_date("ts"))
    with_delay_df = lines_df.withColumn("_shifted", shifted_load_time).withColumn(
        "_delay", delay_days
    )
    agg_exprs = [net_revenue()]
    for lag in _LOOKBACK_DAYS:
        is_late = col("_delay") >= lag
        known_revenue = to_revenue(F.sum(when(~is_late, col("line_total"))))
        agg_exprs.append(coalesce(known_revenue, lit(0.0)).alias(f"known_{lag}"))
        agg_exprs.append(count_if(is_late).alias(f"late_{lag}"))
    return group_by_day(with_delay_df, keys).agg(*agg_exprs)
