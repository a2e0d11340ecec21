"""Parse CSV files with per-file headers using column expressions.

Spark's CSV reader applies one file's column order to all files, which silently misaligns columns
when the order differs. The dialect is RFC 4180: doubled quotes, line breaks inside quotes, records
ending in LF or CRLF, and no escape character.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    sequence,
    split,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.sources.files import BLOCK_ROWS
from tillcast.sources.scans import repartition_blocks

# Use the same dialect in Spark's reader and writer, which backslash-escape quotes by default.
CSV_OPTIONS = {"header": True, "escape": '"'}
NOT_UTF8_MESSAGE = "The text is not UTF-8."

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_UNQUOTED_LINE_PATTERN = r'[^"\r\n]*+(?=\r?\n)'
_RECORD_PATTERN = rf"\G(?:\A\uFEFF)?+(?:\r?\n)*+({_UNQUOTED_LINE_PATTERN}|{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"


def parse_csv_blocks(files_df: DataFrame) -> DataFrame:
    """Parse UTF-8 CSV files into blocks, skipping any byte-order mark and empty lines."""
    text = try_validate_utf8(col("file_body").cast("string"))
    raw_records = array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 1), "")
    lines_df = files_df.select("file_path", evaluate_once(lines=raw_records))

    starts = sequence(lit(2), greatest(array_size("lines"), lit(2)), lit(BLOCK_ROWS))
    chunks = transform(
        starts, lambda start: struct(start, F.slice("lines", start, BLOCK_ROWS))
    )
    blocks_df = lines_df.select(
        "file_path",
        when(col("lines").isNull(), NOT_UTF8_MESSAGE).alias("problem"),
        coalesce(split_fields(get("lines", 0)), array()).alias("header"),
        coalesce("lines", array()).alias("lines"),
    ).select("file_path", "problem", "header", inline(chunks).alias("start", "chunk"))

    return repartition_blocks(blocks_df, files_df, "start").select(
        "file_path",
        "problem",
        "header",
        lit(None).cast("array<string>").alias("stored_types"),
        parse_records(col("chunk"), col("start")).alias("records"),
    )


def find_undecodable_files(files_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``problem`` for files that :func:`parse_csv_blocks` cannot decode."""
    invalid_df = files_df.where(~is_valid_utf8(col("file_body").cast("string")))
    return invalid_df.select("file_path", lit(NOT_UTF8_MESSAGE).alias("problem"))


def parse_records(lines: Column, first_row_no: Column) -> Column:
    """Parse consecutive record strings into a block's ``records``, numbered from ``first_row_no``."""

    def parse_record(line: Column, offset: Column) -> Column:
        return struct(
            (first_row_no + offset).alias("row_no"), split_fields(line).alias("cells")
        )

    return transform(lines, parse_record)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, untrimmed fields. Empty fields, quoted or not, become null."""
    return transform(split_raw_fields(record), field_text)


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving quotes."""
    quote_aware_split = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def field_text(field: Column) -> Column:
    """Unquote and unescape a field from :func:`split_raw_fields`, returning null if it is empty."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    text = when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
    return when(~field.isin("", '"', '""'), text)
