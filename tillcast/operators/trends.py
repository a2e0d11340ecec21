"""Revenue trends: seasonality, month-over-month growth and day-over-day changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    date_add,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    month,
    trunc,
    try_divide,
    when,
)

from tillcast.functions.numbers import AMOUNT_TYPE
from tillcast.functions.times import iso_weekday
from tillcast.operators.keyed import (
    date_ordered_window,
    repartition_by_series,
    full_series_window,
)
from tillcast.operators.ranking import top_n_per_group
from tillcast.operators.series import exact_revenue
from tillcast.sources.scans import estimate_partition_count


def seasonality(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute mean revenue by weekday and by month, and its ratio to the series mean."""
    slot_by_cycle = create_map(
        lit("day_of_week"), iso_weekday("date"), lit("month"), month("date")
    )
    totals = (
        series.select(
            *keys, "daily_revenue", explode(slot_by_cycle).alias("cycle", "slot")
        )
        .groupBy(*keys, "cycle", "slot")
        .agg(count("*").alias("day_count"), _total_revenue().alias("revenue"))
    )
    cycle_window = Window.partitionBy(*keys, "cycle")
    slot_mean = col("revenue").cast("double") / col("day_count")
    series_mean = F.sum("revenue").over(cycle_window).cast("double") / F.sum(
        "day_count"
    ).over(cycle_window)
    return totals.select(
        *keys,
        "cycle",
        "slot",
        "day_count",
        slot_mean.alias("mean_revenue"),
        try_divide(slot_mean, series_mean).alias("seasonal_index"),
    )


def monthly_growth(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate gap-free daily series by month, with prior-month and year-ago revenue."""
    monthly_totals = series.groupBy(
        *keys, trunc("date", "month").alias("month_start")
    ).agg(count("*").cast("int").alias("day_count"), _total_revenue().alias("total"))
    month_window = Window.partitionBy(*keys).orderBy("month_start")
    total = col("total")
    prev_total = lag("total").over(month_window)
    return monthly_totals.select(
        *keys,
        "month_start",
        "day_count",
        total.cast("double").alias("revenue"),
        prev_total.cast("double").alias("prev_revenue"),
        lag("total", 12).over(month_window).cast("double").alias("year_ago_revenue"),
        coalesce((total > prev_total).cast("double"), lit(0.0)).alias("growth"),
    )


def biggest_movers(lines: DataFrame, item_col: str, top_n: int = 5) -> DataFrame:
    """Return the top items by absolute day-over-day revenue change for each day after the first."""
    item_revenue = repartition_by_series(
        exact_revenue(lines, [item_col]),
        [item_col],
        partitions=estimate_partition_count(lines),
    )
    changes = _daily_changes(item_revenue, item_col)
    sort_order = [F.abs("revenue_change").desc(), asc_nulls_last(item_col)]
    # The global window sees only ``top_n`` rows per day, from the first day to the day after the last.
    global_window = full_series_window(())
    is_in_date_range = (col("date") > F.min("date").over(global_window)) & (
        col("date") < F.max("date").over(global_window)
    )
    return (
        top_n_per_group(changes, ["date"], sort_order, top_n)
        .withColumn("inside", is_in_date_range)
        .where("inside AND revenue_change <> 0")
        .select("date", "place", item_col, "revenue", "prev_revenue", "revenue_change")
    )


def _daily_changes(item_revenue: DataFrame, item_col: str) -> DataFrame:
    """Compute each item's day-over-day revenue change wherever either day has sales."""
    item_window = date_ordered_window([item_col])
    zero = lit(0).cast(AMOUNT_TYPE)
    revenue = col("exact_revenue")
    next_day = date_add("date", 1)
    has_prev_day_sales = lag("date").over(item_window) == date_sub("date", 1)
    adjacent_day_cols = {
        "_before": when(has_prev_day_sales, lag(revenue).over(item_window)).otherwise(
            zero
        ),
        "_sells_on": lead("date").over(item_window).eqNullSafe(next_day),
    }
    # When the next day has no sales, emit an extra row for it to capture the drop to 0.
    day_offset = explode(when(col("_sells_on"), lit([0])).otherwise(lit([0, 1])))
    exploded = item_revenue.withColumns(adjacent_day_cols).withColumn(
        "_days_later", day_offset
    )
    is_sales_day = col("_days_later") == 0
    return exploded.select(
        date_add("date", "_days_later").alias("date"),
        item_col,
        when(is_sales_day, revenue).otherwise(zero).alias("revenue"),
        when(is_sales_day, col("_before")).otherwise(revenue).alias("prev_revenue"),
    ).withColumn("revenue_change", col("revenue") - col("prev_revenue"))


def _total_revenue() -> Column:
    return F.sum(col("daily_revenue").cast("decimal(38,2)"))
