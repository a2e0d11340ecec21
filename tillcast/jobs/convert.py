"""Convert any number of workbooks into a single Parquet or CSV table."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillcast.operators.inference import with_inferred_types
from tillcast.runtime import cached
from tillcast.sources.files import LINEAGE_COLUMNS, find_unreadable_files
from tillcast.sources.results import read_csv, write_csv, write_parquet
from tillcast.sources.workbooks import extract_sheet_rows, read_workbook_blocks


class ConversionResult(NamedTuple):
    """The written outputs: the converted table and the corrupt workbooks that yielded no rows."""

    table: DataFrame
    unreadable: DataFrame


def convert_to_parquet(
    files: DataFrame,
    output: str,
    unreadable_output: str,
    columns: Sequence[str] | None = None,
    sheet: str | None = None,
    infer_types: bool = False,
) -> ConversionResult:
    """Overwrite ``output`` with the rows of one sheet per workbook (the first by default).

    The selected ``columns`` (all by default) are written as strings or, with ``infer_types``,
    as types inferred from their values. Each row includes its ``file_path`` and ``row_no``.
    """

    def write_table(df: DataFrame) -> DataFrame:
        return write_parquet(with_inferred_types(df) if infer_types else df, output)

    return _convert(files, columns, sheet, write_table, unreadable_output)


def convert_to_csv(
    files: DataFrame,
    output: str,
    unreadable_output: str,
    columns: Sequence[str] | None = None,
    sheet: str | None = None,
) -> ConversionResult:
    """Like :func:`convert_to_parquet`, but write raw cell text as CSV without lineage columns."""

    def write_table(df: DataFrame) -> DataFrame:
        output_df = df.drop(*LINEAGE_COLUMNS)
        write_csv(output_df, output)
        return read_csv(files.sparkSession, output, output_df.schema)

    return _convert(files, columns, sheet, write_table, unreadable_output)


def _convert(
    files: DataFrame,
    columns: Sequence[str] | None,
    sheet: str | None,
    write_table: Callable[[DataFrame], DataFrame],
    unreadable_output: str,
) -> ConversionResult:
    # Parsing the XML is by far the most expensive step, so cache the result for all passes.
    with cached(read_workbook_blocks(files, sheet)) as blocks_df:
        output_df = write_table(extract_sheet_rows(blocks_df, columns))
        return ConversionResult(
            output_df,
            write_parquet(find_unreadable_files(blocks_df), unreadable_output),
        )
