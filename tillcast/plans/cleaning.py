"""Clean the sales feeds and report on their data quality."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.functions.times import EXTENDED_FORMATS
from tillcast.operators import quality
from tillcast.operators.cleaning import clean_lines, get_rejected_lines
from tillcast.plans.inputs import STORE_KEYS, read_raw_lines, transactions
from tillcast.runtime import new_scratch_path
from tillcast.sources.results import write_parquet
from tillcast.sources.tables import read_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stores' raw invoice lines into typed, valid transactions with a line total."""
    return clean_lines(read_table(spark, data_dir, "invoice_lines"))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of invalid invoice lines and their rejection reasons."""
    rejected = get_rejected_lines(read_table(spark, data_dir, "invoice_lines"))
    return write_parquet(rejected, new_scratch_path(spark, "quarantine"))


def clean_by_column_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the typed order feed into transactions, resolving column roles by name."""
    return clean_lines(read_table(spark, data_dir, "order_exports"))


def clean_by_column_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the till rolls, using the first two numeric columns as quantity and price."""
    return clean_lines(read_table(spark, data_dir, "till_rolls"))


def recover_extra_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date strings that the standard formats reject and retry them with extended formats."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return quality.find_recoverable_dates(lines, "invoicedate", EXTENDED_FORMATS)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, rejected and suspect lines per store and arrival month."""
    return quality.summarize_feed_quality(read_raw_lines(spark, data_dir), STORE_KEYS)


def resent_line_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's daily revenue from duplicate lines, which cleaning does not remove."""
    return quality.repeated_lines(transactions(spark, data_dir), STORE_KEYS)


def late_revenue_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving lines revised daily store revenue, to show when a day is final."""
    return quality.revenue_revisions(transactions(spark, data_dir), STORE_KEYS)
