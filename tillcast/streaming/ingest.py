"""Streaming ingestion jobs that clean invoice lines and load files as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillcast.operators.cleaning import (
    clean_and_dropped_lines,
    clean_lines,
    get_rejected_lines,
)
from tillcast.operators.inbox import (
    infer_file_layouts,
    build_ingestion_report,
    extract_valid_lines,
)
from tillcast.operators.roles import Roles
from tillcast.runtime import cached
from tillcast.sources.loads import AppendTable
from tillcast.sources.mixed import parse_mixed_blocks
from tillcast.streaming.running import StreamJob, start

_LINE_COLUMNS = """
    file_path string, invoice_no string, ts timestamp, quantity bigint,
    unit_price decimal(18,4), line_total decimal(38,4)"""
_LEDGER_COLUMNS = """
    file_path string, file_format string, status string, kept_lines bigint,
    revenue decimal(38,4), first_date date, last_date date"""


def ingest_lines(
    raw_df: DataFrame,
    output_dir: str,
    roles: Roles = Roles(),
    extra_formats: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamJob:
    """Append a stream's valid lines to ``transactions`` and rejected lines to ``quarantine``.

    Each micro-batch is read and parsed once, then written to each table as one idempotent load, so
    a restart neither loses nor duplicates lines.
    """
    spark = raw_df.sparkSession
    rules = (roles, extra_formats)
    transactions = AppendTable(
        spark, f"{output_dir}/transactions", clean_lines(raw_df, *rules).schema
    )
    quarantine = AppendTable(
        spark, f"{output_dir}/quarantine", get_rejected_lines(raw_df, *rules).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with clean_and_dropped_lines(batch_df, *rules) as (valid_df, rejected_df):
            transactions.append(batch_id, valid_df)
            quarantine.append(batch_id, rejected_df)

    query = start(
        raw_df.writeStream.foreachBatch(process_batch),
        f"{output_dir}/checkpoint",
        trigger_interval,
    )
    return StreamJob(
        [query], {"transactions": transactions.read, "quarantine": quarantine.read}
    )


def ingest_files(
    files: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamJob:
    """Ingest each file once, appending its lines to ``transactions`` and its status to ``ledger``.

    ``files`` is a stream with ``file_path`` and ``file_body`` columns. Use
    :func:`tillcast.sources.files.read_file_stream` to create one from a landing directory.
    """
    spark = files.sparkSession
    transactions = AppendTable(
        spark, f"{output_dir}/transactions", StructType.fromDDL(_LINE_COLUMNS)
    )
    ledger = AppendTable(
        spark, f"{output_dir}/ledger", StructType.fromDDL(_LEDGER_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_mixed_blocks(batch_df)) as blocks, cached(
            infer_file_layouts(blocks)
        ) as layouts:
            transactions.append(batch_id, extract_valid_lines(blocks, layouts))
            ledger.append(
                batch_id,
                build_ingestion_report(layouts, transactions.read_loads([batch_id])),
            )

    query = start(
        files.writeStream.foreachBatch(process_batch),
        f"{output_dir}/checkpoint",
        trigger_interval,
    )
    return StreamJob(
        [query], {"transactions": transactions.read, "ledger": ledger.read}
    )
