"""Features for future dates and the recent history used to seed recursive forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
)

from tillcast.operators.features import (
    EXCLUSIVE_LOOKBACK,
    INCLUSIVE_LOOKBACK,
    LookbackSpec,
    calendar_columns,
)
from tillcast.operators.keyed import (
    repartition_by_series,
    union_by_name,
    full_series_window,
)

DEFAULT_HORIZON = 30


def validate_horizon(horizon: int) -> None:
    """Raise ``ValueError`` if the horizon is less than one day."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon}.")


def build_future_features(
    bounds_df: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = DEFAULT_HORIZON,
    history: LookbackSpec = INCLUSIVE_LOOKBACK,
) -> DataFrame:
    """Generate each series' next ``horizon`` days with calendar and zeroed lookback features."""
    validate_horizon(horizon)
    future_df = bounds_df.withColumn("_ahead", explode(sequence(lit(1), lit(horizon))))
    date = date_add("max_date", "_ahead")
    calendar_exprs = calendar_columns(date, col("min_date"))
    return future_df.select(
        *keys,
        date.alias("date"),
        *[value.alias(name) for name, value in calendar_exprs.items()],
        *[lit(0.0).alias(name) for name in (*history.features, "prev_revenue")],
    )


def get_series_tails(
    daily_df: DataFrame,
    keys: Sequence[str] = (),
    history: LookbackSpec = EXCLUSIVE_LOOKBACK,
) -> DataFrame:
    """Return one row per series with the state needed for a recursive forecast.

    Each row has ``min_date``, ``max_date`` and ``recent``, an array of the last ``history.reach``
    daily values, newest first. Dates missing from ``daily_df`` are filled with 0.
    """
    window = full_series_window(keys)
    age_days = datediff("max_date", "date")
    recent_df = daily_df.withColumns(
        {"min_date": F.min("date").over(window), "max_date": F.max("date").over(window)}
    ).where(age_days < history.reach)
    entries = collect_list(struct(age_days, history.measure))
    recent_values = expr(
        f"transform(sequence(0, {history.reach - 1}), n -> coalesce(_by_age[n], 0))"
    )
    return (
        recent_df.groupBy(*keys, "min_date", "max_date")
        .agg(map_from_entries(entries).alias("_by_age"))
        .select(*keys, "min_date", "max_date", recent_values.alias("recent"))
    )


def update_series_tails(
    tails_df: DataFrame,
    deltas_df: DataFrame,
    keys: Sequence[str] = (),
    history: LookbackSpec = EXCLUSIVE_LOOKBACK,
) -> DataFrame:
    """Apply deltas for existing or new dates and return the tails of all series in either input.

    A series' ``max_date`` never decreases, so its new tail can be computed from the previous
    tail and the deltas without reading the full history.
    """
    measure = history.measure
    existing_df = (
        tails_df.select("*", posexplode("recent").alias("_age", measure))
        .withColumn("date", date_sub("max_date", "_age"))
        .where("date >= min_date")
    )
    input_dfs = [
        deltas_df.select(*keys, "date", measure),
        existing_df.select(*keys, "date", measure),
        tails_df.select(*keys, col("min_date").alias("date")),
    ]
    daily_groups = repartition_by_series(union_by_name(input_dfs), keys).groupBy(
        *keys, "date"
    )
    return get_series_tails(
        daily_groups.agg(F.sum(measure).alias(measure)), keys, history
    )
