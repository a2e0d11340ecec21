"""Build the sales dashboard tables from a results folder and uploaded result files."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, count, lit
from pyspark.sql.types import StructType

from tillcast.functions.names import quoted_col
from tillcast.functions.numbers import nan_to_null
from tillcast.jobs.saved_models import read_series_bounds
from tillcast.operators.keyed import (
    EMPTY_KEY_SCHEMA,
    keyed_schema,
    full_outer_join_all,
    union_by_name,
    full_series_window,
)
from tillcast.operators.predictions import (
    get_earliest_rows,
    with_actuals,
    with_growth_probability,
)
from tillcast.runtime import run_concurrently
from tillcast.sources.csv_folders import CsvFolder
from tillcast.sources.results import (
    DAILY_SALES,
    FORECAST,
    GROWTH_HOLDOUT,
    REVENUE_HOLDOUT,
    ResultsFolder,
)
from tillcast.sources.storage import has_data

log = logging.getLogger(__name__)

DAILY_PREVIEW_ROWS = 20
FORECAST_PREVIEW_ROWS = 30

# Columns each result table requires in addition to its keys and date.
_REQUIRED_COLUMNS = {
    DAILY_SALES: "daily_revenue double",
    REVENUE_HOLDOUT: "prediction double",
    GROWTH_HOLDOUT: "probability string",
    FORECAST: "prediction double",
}
# Columns that default to null when missing from a file.
_OPTIONAL_COLUMNS = {
    "upload_id": "bigint",
    "num_transactions": "bigint",
    "prediction": "double",
}


def build_dashboard(
    spark: SparkSession,
    results_dir: str,
    uploads: Mapping[str, str] | None = None,
    key_schema: StructType = EMPTY_KEY_SCHEMA,
) -> DataFrame:
    """Return one row per data point: ``section``, ``upload_id``, keys, ``date`` and ``figure``.

    ``uploads`` maps a result table name to a CSV path that overrides it. If a table is missing
    from both sources, only the sections that depend on it are omitted.
    """
    tables = load_results(spark, results_dir, uploads, key_schema)
    if DAILY_SALES not in tables:
        log.warning(
            "%s has no %s table; run the forecast job first.", results_dir, DAILY_SALES
        )

    id_columns = ["upload_id", *key_schema.names, "date"]
    schema = keyed_schema(
        key_schema, "section string, upload_id bigint, date date, figure double"
    )
    section_dfs = [spark.createDataFrame([], schema).where("false")]
    for df, section_columns in _iter_sections(tables, key_schema.names):
        value_columns = [
            nan_to_null(column).alias(section)
            for section, column in section_columns.items()
        ]
        section_dfs.append(df.unpivot(id_columns, value_columns, "section", "figure"))
    return union_by_name(section_dfs).select("section", *id_columns, "figure")


def build_timeline(
    spark: SparkSession, results_dir: str, key_schema: StructType = EMPTY_KEY_SCHEMA
) -> DataFrame:
    """Join the four tables of a completed run into one row per forecast series and day.

    ``phase`` is ``train``, ``test`` or ``future``.
    """
    tables = load_results(spark, results_dir, key_schema=key_schema)
    keys = key_schema.names
    if missing := _REQUIRED_COLUMNS.keys() - tables.keys():
        raise FileNotFoundError(f"{results_dir} lacks the tables {sorted(missing)}.")
    result_dfs = [
        tables[DAILY_SALES],
        tables[REVENUE_HOLDOUT].withColumn("phase", lit("test")),
        with_growth_probability(tables[GROWTH_HOLDOUT]).drop("prediction"),
        tables[FORECAST].withColumn("phase", lit("future")),
    ]
    value_columns = ("daily_revenue", "num_transactions", "prediction", "prob_growth")
    return (
        full_outer_join_all(result_dfs, keys, "date")
        .withColumn("predicted_days", count("phase").over(full_series_window(keys)))
        .where("predicted_days > 0")
        .fillna({"phase": "train"})
        .select(*keys, "date", "phase", *value_columns)
    )


def load_results(
    spark: SparkSession,
    results_dir: str,
    uploads: Mapping[str, str] | None = None,
    key_schema: StructType = EMPTY_KEY_SCHEMA,
) -> dict[str, DataFrame]:
    """Return the available result tables by name, with typed key, date and numeric columns.

    Each file is read using its own header, ignoring column order and unknown columns. Values
    that cannot be cast become null. Raises ``ValueError`` if a file is unreadable or lacks a
    required column, or if the keys in the run's metadata differ from ``key_schema``.
    """
    uploads, results = uploads or {}, ResultsFolder(results_dir)
    if unknown := uploads.keys() - _REQUIRED_COLUMNS.keys():
        raise ValueError(
            f"Uploads must be among {list(_REQUIRED_COLUMNS)}, not {sorted(unknown)}."
        )
    # Validate the keys: joining on date alone would match every series with every other.
    if has_data(spark, results.metadata):
        read_series_bounds(spark, results, key_schema)

    def load_table(name: str) -> DataFrame | None:
        path = uploads.get(name) or results.table(name)
        if name not in uploads and not has_data(spark, path):
            return None
        required_schema = keyed_schema(
            key_schema, f"date date, {_REQUIRED_COLUMNS[name]}"
        )
        return _read_typed_table(CsvFolder(spark, path), required_schema)

    result_dfs = run_concurrently(
        spark, *[partial(load_table, name) for name in _REQUIRED_COLUMNS]
    )
    return {
        name: df for name, df in zip(_REQUIRED_COLUMNS, result_dfs) if df is not None
    }


def union_results(
    tables: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Union the tables from :func:`load_results`, labeled by ``result_table``; NaN becomes null."""
    value_columns = ("daily_revenue", "prediction", "prob_growth")

    def normalize_table(name: str, df: DataFrame) -> DataFrame:
        df = with_growth_probability(df) if name == GROWTH_HOLDOUT else df
        missing_columns = {
            c: lit(None).cast("double") for c in value_columns if c not in df.columns
        }
        value_exprs = [nan_to_null(c).alias(c) for c in value_columns]
        id_columns = lit(name).alias("result_table"), *keys, "date", "upload_id"
        return df.withColumns(missing_columns).select(*id_columns, *value_exprs)

    return union_by_name([normalize_table(name, df) for name, df in tables.items()])


def preview_forecasts(forecasts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the earliest forecast rows per upload, numbered by ``place``; NaN becomes null."""
    cleaned_df = forecasts.withColumn("prediction", nan_to_null("prediction"))
    return get_earliest_rows(
        cleaned_df, ["upload_id"], FORECAST_PREVIEW_ROWS, [*keys, "prediction"]
    )


def _read_typed_table(folder: CsvFolder, required_schema: StructType) -> DataFrame:
    for path, error in folder.problems.items():
        raise ValueError(f"{path} cannot be read. {error}")
    missing = array_except(
        lit([name.lower() for name in required_schema.names]), "header"
    )
    if (
        invalid_file := folder.headers()
        .withColumn("missing", missing)
        .where("size(missing) > 0")
        .first()
    ):
        raise ValueError(
            f"{invalid_file.file_path} lacks the columns {invalid_file.missing}."
        )
    dtypes = {field.name: field.dataType for field in required_schema}
    dtypes |= {
        name: dtype for name, dtype in _OPTIONAL_COLUMNS.items() if name not in dtypes
    }
    return folder.table(list(dtypes)).select(
        [quoted_col(c).try_cast(dtype) for c, dtype in dtypes.items()]
    )


def _iter_sections(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> Iterator[tuple[DataFrame, dict[str, str]]]:
    """Yield the DataFrame and section-to-column mapping for each chart or preview."""
    if DAILY_SALES in tables:
        preview_df = get_earliest_rows(tables[DAILY_SALES], keys, DAILY_PREVIEW_ROWS)
        yield preview_df, {"daily_preview": "daily_revenue"}
    if DAILY_SALES in tables and REVENUE_HOLDOUT in tables:
        joined_df = with_actuals(tables[REVENUE_HOLDOUT], tables[DAILY_SALES], keys)
        yield joined_df, {"actual": "daily_revenue", "predicted": "prediction"}
    if GROWTH_HOLDOUT in tables:
        yield with_growth_probability(tables[GROWTH_HOLDOUT]), {"growth": "prob_growth"}
    if FORECAST in tables:
        yield preview_forecasts(tables[FORECAST], keys), {
            "forecast_preview": "prediction"
        }
        yield tables[FORECAST], {"forecast": "prediction"}
