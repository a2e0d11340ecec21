"""Load and convert CSV exports, workbooks and files from the franchisees' inbox folder."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tillcast.jobs.convert import convert_to_csv, convert_to_parquet
from tillcast.jobs.inbox import load_inbox
from tillcast.jobs.intake import Intake, read_transactions
from tillcast.operators.inbox import infer_file_layouts
from tillcast.operators.inference import infer_column_types
from tillcast.operators.roles import Roles
from tillcast.operators.series import build_dense_series
from tillcast.runtime import new_scratch_path
from tillcast.sources.csv_text import parse_csv_blocks
from tillcast.sources.headers import blocks_to_table
from tillcast.sources.mixed import parse_mixed_blocks
from tillcast.sources.tables import EXPORT_COLUMNS, read_table, table_path
from tillcast.sources.workbooks import extract_sheet_rows, read_workbook_blocks

WHOLESALE_ROLES = Roles("Order Date", "Units Sold", "Net Price", "Order ID")


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV exports into one table of raw lines, using each file's own header."""
    blocks = parse_csv_blocks(read_table(spark, data_dir, "csv_files"))
    return blocks_to_table(blocks, EXPORT_COLUMNS).drop("row_no")


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV export to detect schema drift."""
    return infer_column_types(
        read_csv_files(spark, data_dir), EXPORT_COLUMNS, ["file_path"]
    )


def read_named_sheet(
    spark: SparkSession, data_dir: str, sheet: str = "Adjustments"
) -> DataFrame:
    """Read the raw lines of the named worksheet from every workbook that contains it."""
    blocks = read_workbook_blocks(read_table(spark, data_dir, "workbook_files"), sheet)
    return extract_sheet_rows(blocks, EXPORT_COLUMNS)


def workbooks_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the workbooks' first sheets to one Parquet table of raw lines."""
    workbooks = read_table(spark, data_dir, "workbook_files")
    return convert_to_parquet(
        workbooks, *_make_output_paths(spark), EXPORT_COLUMNS
    ).table


def workbooks_to_typed_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all columns of the workbooks' first sheets to Parquet, inferring types from the cells."""
    workbooks = read_table(spark, data_dir, "workbook_files")
    return convert_to_parquet(
        workbooks, *_make_output_paths(spark), infer_types=True
    ).table


def wholesale_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the wholesale workbooks, whose schemas vary by file, into one typed table."""
    workbooks = read_table(spark, data_dir, "order_workbooks")
    return convert_to_parquet(
        workbooks, *_make_output_paths(spark), infer_types=True
    ).table


def wholesale_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily series of revenue, units and orders from the wholesale workbooks."""
    input_path = table_path(data_dir, "order_workbooks")
    staging_dir = new_scratch_path(spark, "staging")
    ingest_options = Intake(columns=astuple(WHOLESALE_ROLES), roles=WHOLESALE_ROLES)
    return build_dense_series(
        read_transactions(spark, input_path, staging_dir, ingest_options)
    )


def workbooks_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the workbooks' first sheets to CSV that the forecast job can read."""
    workbooks = read_table(spark, data_dir, "workbook_files")
    return convert_to_csv(workbooks, *_make_output_paths(spark), EXPORT_COLUMNS).table


def inbox_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox file's column roles, or its rejection reason."""
    return infer_file_layouts(
        parse_mixed_blocks(read_table(spark, data_dir, "inbox_files"))
    ).drop("places")


def load_mixed_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid inbox files of mixed formats and schemas into one transaction table."""
    files = read_table(spark, data_dir, "inbox_files")
    return load_inbox(files, new_scratch_path(spark, "inbox")).transactions


def _make_output_paths(spark: SparkSession) -> tuple[str, str]:
    output_dir = new_scratch_path(spark, "workbooks")
    return f"{output_dir}/lines", f"{output_dir}/unreadable"
