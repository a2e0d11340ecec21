"""Read files as rows of ``file_path`` and ``file_body``, and decode them into blocks.

Files can be stored in a directory or packed into a *bundle*: a Parquet table with those two
columns, which is the preferred way to store millions of small files.

Every decoder yields *blocks* of at most ``BLOCK_ROWS`` records, each carrying its file's header.
Header-dependent values can then be computed once per block without joining back to the file, and
a large file's blocks can be distributed across tasks. Every file produces at least one block, so
empty and unreadable files still appear in the output.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, lower, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.runtime import register_module_by_value
from tillcast.sources.scans import repartition_files
from tillcast.sources.storage import is_file

register_module_by_value(__name__)

FILE_COLUMNS = ("file_path", "file_body")
LINEAGE_COLUMNS = ("file_path", "row_no")
# File format by extension. Unrecognized extensions default to Parquet.
FORMATS = {".xlsx": "excel", ".xls": "excel", ".csv": "csv", ".parquet": "parquet"}
DEFAULT_FORMAT = "parquet"
BLOCK_ROWS = 2_000
# Streaming limits: bytes per micro-batch, and a maximum age high enough that no file is skipped.
BATCH_BYTES = 10 * 2**30
MAX_FILE_AGE = "36500d"

_STRING_LIST_TYPE = pa.list_(pa.string())
RECORD_TYPE = pa.struct([("row_no", pa.int32()), ("cells", _STRING_LIST_TYPE)])
_BLOCK_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("problem", pa.string()),
        ("header", _STRING_LIST_TYPE),
        ("stored_types", _STRING_LIST_TYPE),
        ("records", pa.list_(RECORD_TYPE)),
    ]
)


class DecodedFile(NamedTuple):
    """A decoded file. ``stored_types`` is None for formats with untyped columns."""

    header: list[str | None]
    stored_types: list[str] | None
    blocks: list[pa.Array]


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path``, or the files packed in it if it is a ``.parquet`` bundle."""
    if _format_from_extension(path) == "parquet":
        df = spark.read.parquet(path)
        if is_bundle(df):
            return df.select(*FILE_COLUMNS)
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files_df.select("path", "content").toDF(*FILE_COLUMNS)


def read_file_stream(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the files arriving under ``path`` in micro-batches of about ``batch_bytes``.

    Files are included regardless of modification time and must be fully written when they appear.
    """
    files_df = spark.readStream.load(
        path,
        format="binaryFile",
        schema="path string, modificationTime timestamp, length bigint, content binary",
        recursiveFileLookup=True,
        maxBytesPerTrigger=batch_bytes,
        maxFileAge=MAX_FILE_AGE,
    )
    return files_df.select("path", "content").toDF(*FILE_COLUMNS)


def is_bundle(df: DataFrame) -> bool:
    """Return whether ``df`` has a bundle's ``file_path`` and ``file_body`` columns."""
    return set(FILE_COLUMNS) <= set(df.columns)


def detect_formats(spark: SparkSession, path: str) -> list[str]:
    """Infer formats from the file extensions under ``path``, falling back to its own extension."""
    default = _format_from_extension(path) or DEFAULT_FORMAT
    if is_file(spark, path):
        return [default]
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    formats_df = files_df.withColumnRenamed("path", "file_path").agg(
        collect_set(file_format(default))
    )
    return sorted(formats_df.first()[0]) or [default]


def file_format(default: str = DEFAULT_FORMAT) -> Column:
    """Infer the file format from the extension of ``file_path``."""
    path = lower("file_path")
    format_cases = [
        when(path.endswith(extension), name) for extension, name in FORMATS.items()
    ]
    return coalesce(*format_cases, lit(default))


def decode_files(
    files_df: DataFrame, decode: Callable[[bytes, str], DecodedFile]
) -> DataFrame:
    """Decode binary files into blocks by running ``decode(body, file_format)`` on executors.

    If ``decode`` raises, the file yields one empty block with the error message in ``problem``.
    Only ``MemoryError`` fails the task, since it does not indicate a corrupt file.
    """

    def decode_file(
        path: str, body: bytes, format_name: str
    ) -> Iterator[pa.RecordBatch]:
        try:
            decoded, error_message = decode(body, format_name), None
        except MemoryError:
            raise
        except Exception as error:
            decoded, error_message = (
                DecodedFile([], None, []),
                str(error) or type(error).__name__,
            )
        file_metadata = [
            [path],
            [error_message],
            [decoded.header],
            [decoded.stored_types],
        ]
        for records in decoded.blocks or [pa.array([], RECORD_TYPE)]:
            block = pa.ListArray.from_arrays([0, len(records)], records)
            yield pa.record_batch([*file_metadata, block], _BLOCK_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield from decode_file(*(value.as_py() for value in row))

    input_df = repartition_files(files_df).select(
        "file_path", col("file_body").cast("binary"), file_format().alias("file_format")
    )
    return input_df.mapInArrow(decode_batches, from_arrow_schema(_BLOCK_SCHEMA))


def find_unreadable_files(blocks_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``problem`` for each file that could not be decoded."""
    return blocks_df.where("problem IS NOT NULL").select("file_path", "problem")


def _format_from_extension(path: str) -> str | None:
    _, dot, extension = path.rstrip("/").lower().rpartition(".")
    return FORMATS.get(dot + extension)
