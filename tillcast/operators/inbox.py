"""Column role inference and line cleaning for files with heterogeneous schemas.

Implements the rules in :mod:`tillcast.operators.roles` as column expressions. File headers
are treated as data, so a single job can handle any number of different layouts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    inline_outer,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from tillcast.functions.numbers import AMOUNT_TYPE, is_number, to_price, to_quantity
from tillcast.functions.times import as_utc, parse_timestamp, utc_date
from tillcast.operators.cleaning import TRANSACTION_COLUMNS, clean_lines
from tillcast.operators.roles import NUMERIC_TYPES, ROLE_ALIASES, Roles
from tillcast.sources.files import file_format

STATUS_OK = "ok"
# Column content categories, ordered so that the max across blocks is the file-level category.
_NOTHING, _NUMBERS, _OTHER = 0, 1, 2


def infer_file_layouts(blocks_df: DataFrame) -> DataFrame:
    """Return one row per file: ``file_format``, ``status`` and each role's column name and index.

    ``status`` is the first match among ``unreadable``, ``no_date``,
    ``no_quantity_or_price``, ``same_column``, ``no_invoice`` and ``ok``.
    """

    def is_role_missing(role: str) -> Column:
        return (
            size(F.filter("header", lambda name: _name_matches_role(name, role))) == 0
        )

    profiles_df = (
        blocks_df.withColumn(
            "needs_types", is_role_missing("quantity") | is_role_missing("price")
        )
        .select(
            "file_path", "problem", inline_outer(transform("header", _profile_column))
        )
        .groupBy("file_path", "problem", "place", "name")
        .agg(F.max("content").alias("content"))
    )
    column = struct("place", "name")
    is_numeric = (col("content") == _NUMBERS) & col("name").isNotNull()
    files_df = profiles_df.groupBy("file_path", "problem").agg(
        sort_array(collect_list(when(is_numeric, column))).alias("numeric"),
        *[
            F.min(when(_name_matches_role("name", role), column)).alias(role)
            for role in ROLE_ALIASES
        ],
    )
    fallback_cols = when(size("numeric") >= 2, col("numeric"))
    files_df = files_df.withColumns(
        {
            "quantity": coalesce("quantity", get(fallback_cols, 0)),
            "price": coalesce("price", get(fallback_cols, 1)),
        }
    )
    status = (
        when(col("problem").isNotNull(), "unreadable")
        .when(col("date").isNull(), "no_date")
        .when(col("quantity").isNull() | col("price").isNull(), "no_quantity_or_price")
        .when(col("quantity") == col("price"), "same_column")
        .when(col("invoice").isNull(), "no_invoice")
        .otherwise(STATUS_OK)
    )
    return files_df.select(
        "file_path",
        file_format().alias("file_format"),
        *[col(f"{role}.name").alias(f"{role}_column") for role in ROLE_ALIASES],
        status.alias("status"),
        struct(*[col(f"{role}.place").alias(role) for role in ROLE_ALIASES]).alias(
            "places"
        ),
    )


def extract_valid_lines(blocks_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return cleaned transactions, with their ``file_path``, from files with a valid layout."""
    valid_layouts_df = layouts_df.where(col("status") == STATUS_OK).select(
        "file_path", "places"
    )
    records_df = blocks_df.join(valid_layouts_df, "file_path").select(
        "file_path",
        "places",
        *[
            get("stored_types", f"places.{role}").alias(f"{role}_type")
            for role in ROLE_ALIASES
        ],
        inline("records"),
    )
    raw_df = records_df.withColumns(
        {role: get("cells", f"places.{role}") for role in ROLE_ALIASES}
    )
    is_timestamp = col("date_type") == "timestamp"
    timestamp = when(is_timestamp, as_utc("date")).otherwise(parse_timestamp("date"))
    raw_df = raw_df.withColumn("date", timestamp)
    raw_df = _cast_to_stored_type(
        _cast_to_stored_type(raw_df, "quantity", to_quantity), "price", to_price
    )
    lines_df = clean_lines(
        raw_df.select("file_path", *ROLE_ALIASES), Roles(*ROLE_ALIASES)
    )
    return lines_df.select("file_path", *TRANSACTION_COLUMNS)


def build_ingestion_report(layouts_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Report status, line count, revenue and date range per file, including rejected files."""
    totals_df = lines_df.groupBy("file_path").agg(
        count("*").alias("kept_lines"),
        F.sum("line_total").alias("revenue"),
        F.min(utc_date("ts")).alias("first_date"),
        F.max(utc_date("ts")).alias("last_date"),
    )
    return layouts_df.join(totals_df, "file_path", "left").select(
        "file_path",
        "file_format",
        "status",
        coalesce("kept_lines", lit(0)).alias("kept_lines"),
        coalesce("revenue", lit(0).cast(AMOUNT_TYPE)).alias("revenue"),
        "first_date",
        "last_date",
    )


def _cast_to_stored_type(
    df: DataFrame, role: str, convert: Callable[[StructField], Column]
) -> DataFrame:
    """Convert a role stored as float or double from its numeric value, not its string form."""
    for dtype in (FloatType(), DoubleType()):
        converted = convert(StructField("_stored", dtype)).cast("string")
        matches_type = col(f"{role}_type") == dtype.simpleString()
        df = df.withColumn("_stored", when(matches_type, col(role).try_cast(dtype)))
        df = df.withColumn(role, when(matches_type, converted).otherwise(col(role)))
    return df


def _name_matches_role(name: Column | str, role: str) -> Column:
    return lower(name).isin(*ROLE_ALIASES[role])


def _profile_column(name: Column, place: Column) -> Column:
    """Classify one column of a block by its stored type, falling back to its values if needed."""

    def classify_cell(record: Column) -> Column:
        cell = get(record["cells"], place)
        return when(is_number(cell), _NUMBERS).when(cell.isNotNull(), _OTHER)

    stored_type = get("stored_types", place)
    category = coalesce(
        when(stored_type.isin(*NUMERIC_TYPES), _NUMBERS).when(
            stored_type.isNotNull(), _OTHER
        ),
        when(col("needs_types"), array_max(transform("records", classify_cell))),
        lit(_NOTHING),
    )
    return struct(place.alias("place"), name.alias("name"), category.alias("content"))
