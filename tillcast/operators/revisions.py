"""Deltas, recompute ranges and upserts for incremental updates to stored tables."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tillcast.functions.numbers import is_finite
from tillcast.operators.keyed import (
    date_ordered_window,
    restrict_to,
    full_outer_join_all,
    union_by_name,
)
from tillcast.operators.series import exact_quantity, fill_gaps, net_quantity

# For each series and date, the current forecast is the one that sorts highest on these fields.
FORECAST_TYPE = "struct<uploaded_at: timestamp, upload_id: bigint, prediction: double>"


def compute_daily_deltas(
    incoming_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate incoming invoice totals into daily deltas, without recounting existing invoices."""
    day_keys = [*keys, "date"]
    seen_df = restrict_to(
        existing_df.select(*day_keys, "invoice_no"), incoming_df, day_keys
    )
    invoices_df = (
        union_by_name([incoming_df, seen_df.withColumn("is_known", lit(True))])
        .groupBy(*day_keys, "invoice_no")
        .agg(
            F.sum("line_total").alias("total"),
            exact_quantity(),
            F.max("is_known").alias("known"),
        )
    )
    new_invoice_count = count_if(isnull("known")).alias("num_transactions")
    revenue = F.sum("total").alias("exact_revenue")
    return invoices_df.groupBy(*day_keys).agg(
        revenue, net_quantity(), new_invoice_count
    )


def with_recompute_ranges(
    changes_df: DataFrame, keys: Sequence[str], lookback_days: int, counts_days: bool
) -> DataFrame:
    """Add ``since`` and ``until``, the date range to recompute for each changed day.

    ``changes_df`` must include each series' stored ``min_date`` and ``max_date`` (null for a new
    series). Ranges extend ``lookback_days`` in both directions and cover any gap to the stored
    dates. Set ``counts_days`` if the table indexes days from the series start, so that an earlier
    start recomputes the whole series. Overlapping ranges share the same ``since``.
    """
    date = col("date")
    window = date_ordered_window(keys)
    new_series_start = when(isnull("max_date"), first("date").over(window))
    range_start = date_sub(
        least(date, date_add("max_date", 1), new_series_start), lookback_days
    )
    shifts_day_index = (date < col("min_date")) & lit(counts_days)
    last_affected_date = date_add(greatest(date, "min_date"), lookback_days)
    range_end = when(shifts_day_index, col("max_date")).otherwise(last_affected_date)
    prev_range_end = F.max("until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        changes_df.withColumns({"since": range_start, "until": range_end})
        .withColumn(
            "since", when(col("since") <= prev_range_end, None).otherwise(col("since"))
        )
        .withColumn("since", F.max("since").over(window))
    )


def get_dates_to_recompute(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand :func:`with_recompute_ranges` output into each stored ``date`` and its ``since``."""
    start = F.min(greatest("since", "min_date"))
    end = F.max(least("until", "max_date"))
    range_groups = changes_df.where("min_date IS NOT NULL").groupBy(*keys, "since")
    dates_df = range_groups.agg(sequence(start, end).alias("dates"))
    return dates_df.select(*keys, "since", explode("dates").alias("date"))


def build_series_upserts(
    existing_df: DataFrame,
    deltas_df: DataFrame,
    keys: Sequence[str],
    derive_columns: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Return the rows to upsert into a table of gap-free series after applying ``deltas_df``.

    ``keys`` identify a recompute range, ``existing_df`` holds the stored rows for its dates (see
    :func:`get_dates_to_recompute`), and ``derive_columns`` computes the remaining columns from the
    measures. Late-arriving data can change later lags, open a gap or move the start date, so rows
    are recomputed and compared with their stored values. Only rows that differ are returned, with
    a ``merge_action`` that ignores changes below reporting precision.
    """
    measures = [name for name in deltas_df.columns if name not in (*keys, "date")]
    old_cols = {
        name: f"_old_{name}"
        for name in existing_df.columns
        if name not in (*keys, "date")
    }
    daily_df = full_outer_join_all(
        [existing_df.withColumnsRenamed(old_cols), deltas_df], keys, "date"
    )

    def apply_delta(name: str) -> Column:
        return coalesce(col(name) + col(old_cols[name]), name, old_cols[name])

    def is_unchanged(names: Iterable[str]) -> Column:
        return expr(" AND ".join(f"`{name}` <=> `{old_cols[name]}`" for name in names))

    extra_cols = {"_is_changed": isnotnull(measures[0])}
    daily_df = daily_df.withColumns(
        {name: apply_delta(name) for name in measures} | extra_cols
    )
    daily_df = derive_columns(fill_gaps(daily_df, keys, zeroed=measures), keys)

    # Rows before the first change are only lookback context; their own history is incomplete.
    is_inserted = isnull(old_cols[measures[0]])
    window = date_ordered_window(keys)
    extra_cols = {"_is_reached": F.max(is_inserted | col("_is_changed")).over(window)}
    if "day_index" in old_cols:
        day_offset = coalesce(first(old_cols["day_index"]).over(window), lit(0))
        extra_cols["day_index"] = col("day_index") + day_offset
    reported_cols = [name for name in old_cols if name != "exact_revenue"]
    action = (
        when(is_inserted, "inserted")
        .when(is_unchanged(reported_cols), "unchanged")
        .otherwise("updated")
    )
    return (
        daily_df.withColumns(extra_cols)
        .where(col("_is_reached") & ~is_unchanged(old_cols))
        .select(*existing_df.columns, action.alias("merge_action"))
    )


def filter_valid_forecasts(forecasts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep forecasts with non-null series keys and date, and a finite prediction."""
    return forecasts_df.dropna(subset=[*keys, "date"]).where(is_finite("prediction"))


def forecast_sort_key() -> Column:
    """Return a struct whose maximum is the current forecast, regardless of arrival order."""
    return struct("uploaded_at", "upload_id", "prediction").cast(FORECAST_TYPE)
