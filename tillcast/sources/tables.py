"""The retail chain's standard tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

# Column headers of a CSV or Excel sales export.
EXPORT_COLUMNS = (
    "invoiceno",
    "invoicedate",
    "quantity",
    "unitprice",
    "store_id",
    "product_id",
    "description",
)

# Streams require an explicit schema. Rollups read only the leading columns of the invoice lines.
SALES_SCHEMA = """
    invoiceno string, invoicedate string, quantity string, unitprice string, store_id bigint"""
INVOICE_LINES_SCHEMA = f"""
    {SALES_SCHEMA},
    product_id bigint, description string, customer_id bigint, loaded_at timestamp_ntz"""
FORECAST_UPLOADS_SCHEMA = """
    upload_id bigint, upload_kind string, store_id bigint, sales_date date, prediction double,
    uploaded_at timestamp_ntz"""
INBOX_FILES_SCHEMA = "file_path string, file_body binary"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))
