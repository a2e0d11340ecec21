"""Data quality reports on rejected, duplicate and late-arriving lines and unparseable dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, trunc

from tillcast.functions.names import quoted_col
from tillcast.functions.numbers import to_revenue
from tillcast.functions.times import (
    EXTENDED_FORMATS,
    parse_formats,
    parse_timestamp,
    utc_date,
)
from tillcast.operators.cleaning import REJECTION_RULES, validate_lines
from tillcast.operators.series import group_by_day


def summarize_feed_quality(
    raw_df: DataFrame, keys: Sequence[str] = (), load_ts_col: str = "loaded_at"
) -> DataFrame:
    """Count valid, rejected (by reason) and valid but suspect lines per series and load month."""
    reason = col("rejected_for")
    is_valid = reason.isNull()
    return (
        validate_lines(raw_df)
        .groupBy(*keys, trunc(utc_date(load_ts_col), "month").alias("load_month"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_valid).alias("kept"),
            *[count_if(reason == name).alias(name) for name in REJECTION_RULES],
            count_if(is_valid & col("invoice_no").isNull()).alias("null_invoices"),
            count_if(is_valid & (col("quantity") < 0)).alias("return_lines"),
            count_if(is_valid & (col("unit_price") == 0)).alias("free_lines"),
        )
    )


def repeated_lines(
    lines_df: DataFrame, keys: Sequence[str] = (), load_ts_col: str = "loaded_at"
) -> DataFrame:
    """Report days with duplicate lines, which match on every column except the load timestamp.

    Duplicates are counted rather than collected or ranked, so partial aggregation reduces even
    a heavily duplicated line to one row per task.
    """
    distinct_df = lines_df.groupBy(
        *[quoted_col(c) for c in lines_df.columns if c != load_ts_col]
    ).agg(count("*").alias("_copies"))
    occurrences = col("_copies")
    line_total = col("line_total")
    daily_df = group_by_day(distinct_df, keys).agg(
        F.sum(occurrences).alias("line_count"),
        F.sum(line_total * occurrences).alias("revenue"),
        F.sum(occurrences - 1).alias("surplus_lines"),
        F.sum(line_total * (occurrences - 1)).alias("surplus_revenue"),
    )
    return daily_df.where("surplus_lines > 0")


def revenue_revisions(
    lines_df: DataFrame, keys: Sequence[str] = (), load_ts_col: str = "loaded_at"
) -> DataFrame:
    """Report each sale date's incremental and cumulative revenue by load date."""
    loads_df = lines_df.groupBy(
        *keys, utc_date("ts").alias("date"), utc_date(load_ts_col).alias("load_date")
    ).agg(count("*").alias("added_lines"), F.sum("line_total").alias("added_revenue"))
    cumulative_window = Window.partitionBy(*keys, "date").orderBy("load_date")
    return loads_df.select(
        *keys,
        "date",
        "load_date",
        datediff("load_date", "date").alias("days_late"),
        "added_lines",
        "added_revenue",
        to_revenue(F.sum("added_revenue").over(cumulative_window)).alias(
            "known_revenue"
        ),
    )


def find_recoverable_dates(
    raw_df: DataFrame, column: str, formats: Sequence[str] = EXTENDED_FORMATS
) -> DataFrame:
    """Return each non-standard date string, its ``ts`` parsed with ``formats`` and line count."""
    text = quoted_col(column)
    unparsed_df = raw_df.where(text.isNotNull() & parse_timestamp(column).isNull())
    return unparsed_df.groupBy(text).agg(
        parse_formats(column, formats).alias("ts"), count("*").alias("line_count")
    )
