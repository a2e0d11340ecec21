"""Aggregate transactions into gap-free daily series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    expr,
    lead,
    lit,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.functions.names import quoted
from tillcast.functions.numbers import to_price, to_quantity, to_revenue
from tillcast.functions.times import utc_date
from tillcast.operators.cleaning import TRANSACTION_COLUMNS
from tillcast.operators.keyed import (
    date_ordered_window,
    repartition_by_series,
    union_by_name,
)
from tillcast.sources.scans import estimate_partition_count


def group_by_day(lines: DataFrame, keys: Sequence[str] = ()) -> GroupedData:
    """Group transactions by series keys and UTC ``date``."""
    return lines.groupBy(*keys, utc_date("ts").alias("date"))


def net_revenue() -> Column:
    """Sum line totals exactly, so the result is independent of row order, then round to cents."""
    return to_revenue(F.sum("line_total")).alias("daily_revenue")


def exact_quantity() -> Column:
    """Sum quantities as decimals so that partial sums cannot overflow in any row order."""
    return F.sum(col("quantity").cast("decimal(38,0)")).alias("quantity")


def net_quantity() -> Column:
    """Sum units sold, net of returns."""
    return exact_quantity().cast("long").alias("daily_quantity")


def invoice_count() -> Column:
    """Count distinct invoice numbers, treating null as one additional value."""
    return expr(
        "count(DISTINCT invoice_no) + max(int(invoice_no IS NULL)) AS num_transactions"
    )


def daily_totals(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate revenue, units and invoice counts for each series and day with transactions.

    Lines are partially aggregated before any shuffle, and the distinct count shuffles by
    invoice, so a skewed store or day is spread across the cluster. That shuffle is pruned
    from plans that do not use ``num_transactions``.
    """
    return group_by_day(lines, keys).agg(net_revenue(), net_quantity(), invoice_count())


def exact_revenue(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum ``exact_revenue`` per series and day, left unrounded to allow incremental updates."""
    return group_by_day(lines, keys).agg(F.sum("line_total").alias("exact_revenue"))


def rebalance_series(
    daily: DataFrame, keys: Sequence[str], lines: DataFrame
) -> DataFrame:
    """Repartition ``daily`` by series, scaling the partition count with the size of ``lines``.

    Gap-filled rows are sorted in the task that generates them, and can far outnumber the
    shuffled rows Spark uses to size that task. For small inputs, ``daily`` is returned unchanged.
    """
    num_partitions = estimate_partition_count(lines) if keys else None
    return (
        repartition_by_series(daily, keys, partitions=num_partitions)
        if num_partitions
        else daily
    )


def fill_gaps(
    daily: DataFrame, keys: Sequence[str] = (), zeroed: Sequence[str] | None = None
) -> DataFrame:
    """Add the missing days between each series' first and last date.

    Each row is exploded into the days up to the next row. This avoids a calendar table and a
    join, and preserves the partitioning that the feature windows need. On added days, the
    ``zeroed`` columns (all value columns by default) are 0 and the others are null.
    """
    value_cols = [name for name in daily.columns if name not in (*keys, "date")]
    zeroed = value_cols if zeroed is None else zeroed
    exploded = daily.withColumn(
        "_next", lead("date").over(date_ordered_window(keys))
    ).selectExpr(
        "*", "explode(sequence(0, coalesce(datediff(_next, date) - 1, 0))) AS _offset"
    )

    def fill_column(name: str) -> Column:
        column = quoted(name)
        fill_value = "0" if name in zeroed else "NULL"
        return expr(f"if(_offset = 0, {column}, {fill_value}) AS {column}")

    return exploded.select(
        *keys, date_add("date", "_offset").alias("date"), *map(fill_column, value_cols)
    )


def build_dense_series(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`daily_totals` for every calendar day, zero-filling days without lines."""
    return fill_gaps(rebalance_series(daily_totals(lines, keys), keys, lines), keys)


def order_totals(
    items: DataFrame, order_col: str, quantity_col: str, price_col: str
) -> DataFrame:
    """Sum ``quantity`` and ``line_total`` over each order's valid items, for feeds dated by order.

    Pre-aggregating leaves one row per order to join with the orders table, regardless of order
    size, and turns the distinct count of invoices into a plain count.
    """
    parsed_cols = evaluate_once(
        quantity=to_quantity(items.schema[quantity_col]),
        unit_price=to_price(items.schema[price_col]),
    )
    valid_lines = items.select(order_col, parsed_cols).where(
        "quantity <> 0 AND unit_price >= 0"
    )
    line_total = expr("sum(quantity * unit_price) AS line_total")
    return valid_lines.groupBy(order_col).agg(exact_quantity(), line_total)


def build_series_from_orders(orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build gap-free daily series from :func:`order_totals` enriched with ``ts`` and series keys."""
    num_transactions = count("*").alias("num_transactions")
    daily = group_by_day(orders, keys).agg(
        net_revenue(), net_quantity(), num_transactions
    )
    return fill_gaps(rebalance_series(daily, keys, orders), keys)


def build_combined_series(
    feeds: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Build gap-free daily series from several feeds with independent invoice numbering.

    The ``feeds`` output column counts the feeds with at least one line on that day.
    """
    lines = union_by_name(
        [
            feed.select(*keys, *TRANSACTION_COLUMNS, lit(name).alias("feed"))
            for name, feed in feeds.items()
        ]
    )
    feed_totals = group_by_day(lines, [*keys, "feed"]).agg(
        F.sum("line_total").alias("line_total"), exact_quantity(), invoice_count()
    )
    daily = feed_totals.groupBy(*keys, "date").agg(
        net_revenue(),
        net_quantity(),
        F.sum("num_transactions").alias("num_transactions"),
        count("*").cast("int").alias("feeds"),
    )
    return fill_gaps(rebalance_series(daily, keys, lines), keys)


def series_bounds(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each series' ``min_date`` and ``max_date`` from any DataFrame with a ``date``."""
    bounds = F.min("date").alias("min_date"), F.max("date").alias("max_date")
    return df.groupBy(*keys).agg(*bounds).where("min_date IS NOT NULL")


def transaction_date_bounds(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`series_bounds` directly from transactions, without building the series."""
    return series_bounds(lines.select(*keys, utc_date("ts").alias("date")), keys)


def find_gaps(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Find each run of consecutive days without transactions within a series."""
    dates = lines.select(*keys, utc_date("ts").alias("date")).distinct()
    next_date = lead("date").over(date_ordered_window(keys))
    return dates.select(
        *keys,
        date_add("date", 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
        (datediff(next_date, "date") - 1).alias("gap_days"),
    ).where("gap_days > 0")
