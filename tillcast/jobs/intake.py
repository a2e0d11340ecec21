"""Ingest and clean transactions from any supported file format."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tillcast.functions.names import quoted_col
from tillcast.jobs.convert import convert_to_parquet
from tillcast.operators.cleaning import clean_lines
from tillcast.operators.inference import with_inferred_types
from tillcast.operators.roles import (
    Roles,
    MissingColumnError,
    resolve_roles,
    resolve_roles_by_name,
)
from tillcast.runtime import materialize_as_parquet
from tillcast.sources.csv_folders import CsvFolder
from tillcast.sources.csv_text import parse_csv_blocks, find_undecodable_files
from tillcast.sources.files import (
    LINEAGE_COLUMNS,
    detect_formats,
    is_bundle,
    read_files,
)
from tillcast.sources.headers import blocks_to_table
from tillcast.sources.results import write_parquet
from tillcast.sources.scans import repartition_narrow_scan

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Intake:
    """Options for reading a feed. By default, everything is inferred from the input.

    ``columns`` lists the columns to read from CSV files or workbooks (all by default). ``sheet``
    selects a worksheet (the first by default). For ``roles`` and ``extra_formats``, see
    :func:`~tillcast.operators.cleaning.clean_lines`.
    """

    columns: Sequence[str] | None = None
    sheet: str | None = None
    roles: Roles = Roles()
    extra_formats: Sequence[str] = ()


def read_transactions(
    spark: SparkSession,
    path: str,
    staging_dir: str,
    options: Intake = Intake(),
    keys: Sequence[str] = (),
    other_columns: bool = True,
) -> DataFrame:
    """Read and clean transactions from a file, folder or bundle of Parquet, CSV or Excel files.

    The format is detected from file names. In a bundle, string bodies are read as CSV and binary
    bodies as workbooks. Workbooks are first staged as Parquet in ``staging_dir/lines``. For CSV
    files and workbooks, the types of the series ``keys`` are inferred from all their values. This
    needs an extra pass, so a CSV folder with keys is parsed once into the shared scratch folder.
    With ``other_columns=False`` that step is cheaper, but only role and key columns are
    guaranteed to be kept.

    No file is silently skipped: those that cannot be decoded are listed in
    ``staging_dir/unreadable``. Raises :class:`~tillcast.operators.roles.MissingColumnError` if a
    folder mixes formats or the feed lacks a role column.
    """
    file_format, *other_formats = formats = detect_formats(spark, path)
    if other_formats:
        raise MissingColumnError(
            f"{path} mixes the formats {formats}; load it with the inbox job first."
        )
    unreadable_path = f"{staging_dir}/unreadable"
    if file_format == "csv":
        folder = CsvFolder(spark, path)
        raw_df = folder.table(options.columns)
        unreadable_df = write_parquet(folder.unreadable(), unreadable_path)
    else:
        source_df = (
            read_files(spark, path)
            if file_format == "excel"
            else spark.read.parquet(path)
        )
        if not is_bundle(source_df):
            roles = resolve_roles(source_df.schema, options.roles)
            return clean_lines(
                repartition_narrow_scan(source_df, quoted_col(roles.invoice)),
                roles,
                options.extra_formats,
            )
        if isinstance(source_df.schema["file_body"].dataType, StringType):
            raw_df = blocks_to_table(parse_csv_blocks(source_df), options.columns)
            unreadable_df = write_parquet(
                find_undecodable_files(source_df), unreadable_path
            )
        else:
            convert_args = (
                f"{staging_dir}/lines",
                unreadable_path,
                options.columns,
                options.sheet,
            )
            raw_df, unreadable_df = convert_to_parquet(source_df, *convert_args)
    if not unreadable_df.isEmpty():
        log.warning(
            "Some files could not be read; they are listed in %s.", unreadable_path
        )
    raw_df = raw_df.drop(*LINEAGE_COLUMNS)
    roles = _infer_text_roles(raw_df, options.roles)
    lowercase_keys = {key.lower() for key in keys}
    if key_columns := [
        name for name in raw_df.columns if name.lower() in lowercase_keys
    ]:
        if file_format == "csv":
            required_columns = {*astuple(roles), *key_columns}
            selected_columns = [
                quoted_col(name)
                for name in raw_df.columns
                if other_columns or name in required_columns
            ]
            raw_df = materialize_as_parquet(
                raw_df.select(selected_columns), "csv-lines"
            )
        raw_df = with_inferred_types(raw_df, keep_codes=False, columns=key_columns)
    return clean_lines(raw_df, roles, options.extra_formats)


def _infer_text_roles(df: DataFrame, overrides: Roles) -> Roles:
    """Resolve roles by name, with an extra type inference pass if quantity or price is missing."""
    roles_by_name = resolve_roles_by_name(df.columns, overrides)
    needs_inference = roles_by_name.date and not (
        roles_by_name.quantity and roles_by_name.price
    )
    typed_df = with_inferred_types(df, keep_codes=False) if needs_inference else df
    return resolve_roles(typed_df.schema, roles_by_name)
