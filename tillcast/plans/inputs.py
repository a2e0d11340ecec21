"""Input readers and dimension joins shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StructField, StructType

from tillcast.functions.times import to_instant
from tillcast.operators.cleaning import clean_lines
from tillcast.sources.scans import repartition_narrow_scan
from tillcast.sources.tables import read_table

STORE_KEYS = ("store_id",)
PRODUCT_KEYS = ("product_id",)
STORE_KEY_SCHEMA = StructType([StructField("store_id", LongType())])


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stores' raw invoice lines."""
    return repartition_narrow_scan(
        read_table(spark, data_dir, "invoice_lines"), "invoiceno"
    )


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the invoice lines, returning the valid transactions."""
    return clean_lines(read_raw_lines(spark, data_dir))


def with_territory(df: DataFrame, data_dir: str) -> DataFrame:
    """Add ``territory`` from the store dimension, or null for unmatched stores."""
    return _join_dimension(df, data_dir, "stores", "store_id", "territory")


def with_category(df: DataFrame, data_dir: str) -> DataFrame:
    """Add ``category`` from the product dimension, or null for unmatched products."""
    return _join_dimension(df, data_dir, "products", "product_id", "category")


def read_forecast_uploads(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read the stored revenue uploads of one kind; see :func:`filter_forecasts_by_kind`."""
    return filter_forecasts_by_kind(
        read_table(spark, data_dir, "forecast_uploads"), kind
    )


def filter_forecasts_by_kind(uploads: DataFrame, kind: str) -> DataFrame:
    """Select the ``holdout`` or ``future`` rows of the planners' revenue uploads."""
    return uploads.where(col("upload_kind") == kind).select(
        "upload_id",
        "store_id",
        col("sales_date").alias("date"),
        "prediction",
        to_instant(uploads.schema["uploaded_at"]).alias("uploaded_at"),
    )


def read_growth_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the planners' growth uploads, leaving the probability as an unparsed string."""
    uploads = read_table(spark, data_dir, "growth_uploads")
    return uploads.withColumnRenamed("sales_date", "date").drop("uploaded_at")


def _join_dimension(
    df: DataFrame, data_dir: str, table_name: str, join_key: str, attribute_col: str
) -> DataFrame:
    # Dimension tables grow with the chain, so there is no broadcast hint. Spark broadcasts small
    # ones automatically, and otherwise uses a shuffle join and splits skewed partitions.
    dimension = read_table(df.sparkSession, data_dir, table_name)
    return df.join(dimension.select(join_key, attribute_col), join_key, "left")
