"""Daily sales time series and trend analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.functions.times import to_instant
from tillcast.operators import sketches, trends
from tillcast.operators.series import (
    build_combined_series,
    build_dense_series,
    find_gaps,
    order_totals,
    build_series_from_orders,
)
from tillcast.plans.cleaning import clean_by_column_name, clean_by_column_type
from tillcast.plans.inputs import (
    STORE_KEYS,
    transactions,
    with_category,
    with_territory,
)
from tillcast.runtime import new_scratch_path
from tillcast.sources.results import write_parquet
from tillcast.sources.scans import repartition_narrow_scan
from tillcast.sources.tables import read_table


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chain-wide revenue, units and invoices by day, including days without sales."""
    return build_dense_series(transactions(spark, data_dir))


def store_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of revenue, units and invoices per store."""
    return build_dense_series(transactions(spark, data_dir), STORE_KEYS)


def all_feeds_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine invoice lines, order exports and till rolls into one daily series per store."""
    feeds = {
        "invoices": transactions(spark, data_dir),
        "orders": clean_by_column_name(spark, data_dir),
        "tills": clean_by_column_type(spark, data_dir),
    }
    return build_combined_series(feeds, STORE_KEYS)


def segment_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily series per market segment from the normalized order tables."""
    items_df, orders_df, parts_df, customers_df = (
        read_table(spark, data_dir, name)
        for name in ("lineitem", "orders", "part", "customer")
    )
    priced_df = repartition_narrow_scan(items_df, "l_orderkey").join(
        parts_df, col("l_partkey") == col("p_partkey")
    )
    totals_df = order_totals(priced_df, "l_orderkey", "l_quantity", "p_retailprice")
    enriched_orders_df = (
        orders_df.withColumn("ts", to_instant(orders_df.schema["o_orderdate"]))
        .where("ts IS NOT NULL")
        .join(customers_df, col("o_custkey") == col("c_custkey"), "left")
        .withColumnRenamed("c_mktsegment", "segment")
        .join(totals_df, col("o_orderkey") == col("l_orderkey"))
    )
    return build_series_from_orders(enriched_orders_df, ["segment"])


def territory_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily series per store territory and product category."""
    lines_df = with_category(
        with_territory(transactions(spark, data_dir), data_dir), data_dir
    )
    return build_dense_series(lines_df, ["territory", "category"])


def sales_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's sales gaps, to distinguish closures and outages from trading days."""
    return find_gaps(transactions(spark, data_dir), STORE_KEYS)


def store_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's revenue seasonality by day of week and by month."""
    return trends.seasonality(store_daily_series(spark, data_dir), STORE_KEYS)


def store_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's monthly revenue with month-over-month and year-over-year growth."""
    return trends.monthly_growth(store_daily_series(spark, data_dir), STORE_KEYS)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products with the largest revenue change on each day."""
    return trends.biggest_movers(transactions(spark, data_dir), "product_id", 5)


def approx_daily_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain-wide daily series, approximating invoice counts to avoid a shuffle by invoice."""
    return sketches.build_approx_series(transactions(spark, data_dir))


def approx_period_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly invoice counts, by category and overall, from stored daily sketches."""
    lines_df = with_category(transactions(spark, data_dir), data_dir)
    sketches_df = sketches.build_daily_sketches(lines_df, ["category"])
    stored_df = write_parquet(sketches_df, new_scratch_path(spark, "summaries"))
    return sketches.rollup_sketches(stored_df, "category", "month")
