"""Decode files of mixed formats and schemas, inferring each format from the file name."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from tillcast.runtime import register_module_by_value
from tillcast.sources.csv_text import parse_csv_blocks
from tillcast.sources.files import (
    BLOCK_ROWS,
    RECORD_TYPE,
    DecodedFile,
    decode_files,
    file_format,
)
from tillcast.sources.scans import repartition_blocks
from tillcast.sources.workbooks import read_sheet

register_module_by_value(__name__)

# Maps Arrow type names to Spark type names where they differ.
_SPARK_TYPE_NAMES = {
    "uint16": "int",
    "int32": "int",
    "uint32": "bigint",
    "int64": "bigint",
    "timestamp[us]": "timestamp",
}


def parse_mixed_blocks(files: DataFrame) -> DataFrame:
    """Parse CSV, Excel and Parquet files into a single DataFrame of blocks."""
    decoders = {"excel": read_sheet, "parquet": read_parquet}
    is_csv = file_format() == "csv"
    binary_blocks = decode_files(
        files.where(~is_csv), lambda body, fmt: decoders[fmt](body)
    )
    binary_blocks = repartition_blocks(
        binary_blocks, files, get("records", 0)["row_no"]
    )
    return binary_blocks.unionByName(parse_csv_blocks(files.where(is_csv)))


def read_parquet(body: bytes) -> DecodedFile:
    """Decode a Parquet file losslessly to strings. Raise ``ValueError`` if it is corrupt.

    Spark's built-in reader requires one schema for all files. Dates and timestamps become UTC ISO
    strings with the stored type ``timestamp``. Values that cannot be cast to string become null.
    """
    try:
        file = pq.ParquetFile(pa.BufferReader(body))
        types = [
            str(_drop_timezone(column).type)
            for column in file.schema_arrow.empty_table()
        ]
        blocks, rows_read = [], 0
        for batch in file.iter_batches(BLOCK_ROWS, use_threads=False):
            blocks.append(_batch_to_records(batch, rows_read + 1))
            rows_read += batch.num_rows
    except (OSError, NotImplementedError) as error:
        raise ValueError(f"Not a readable Parquet file: {error}") from error
    return DecodedFile(
        file.schema_arrow.names, [_SPARK_TYPE_NAMES.get(t, t) for t in types], blocks
    )


def _batch_to_records(batch: pa.RecordBatch, first_row: int) -> pa.Array:
    num_rows = batch.num_rows
    num_cols = batch.num_columns
    column_major = pa.concat_arrays(
        [_try_cast_to_string(column) for column in batch.columns]
    )
    row_major = column_major.take(
        np.arange(num_rows * num_cols).reshape(num_cols, num_rows).T.ravel()
    )
    cells = pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype="int32") * num_cols, row_major
    )
    row_numbers = pa.array(np.arange(first_row, first_row + num_rows, dtype="int32"))
    return pa.StructArray.from_arrays([row_numbers, cells], fields=list(RECORD_TYPE))


def _try_cast_to_string(column: pa.Array) -> pa.Array:
    """Cast an array to string, bisecting on failure so that only invalid values become null."""
    try:
        strings = _drop_timezone(column).cast(pa.string())
        strings.validate(full=True)
        return strings
    except pa.ArrowNotImplementedError:
        return pa.nulls(len(column), pa.string())
    except pa.ArrowInvalid:
        if len(column) <= 1:
            return pa.nulls(len(column), pa.string())
        middle = len(column) // 2
        return pa.concat_arrays(
            [_try_cast_to_string(column[:middle]), _try_cast_to_string(column[middle:])]
        )


def _drop_timezone(column: pa.Array) -> pa.Array:
    if pa.types.is_timestamp(column.type) or pa.types.is_date(column.type):
        return column.cast(pa.timestamp("us"), safe=False)
    return column
