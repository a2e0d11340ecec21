"""Type inference for string columns, using a full scan rather than sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    lower,
    regexp_replace,
    shiftright,
    when,
)
from pyspark.sql.types import StringType

from tillcast.functions.names import quoted_col
from tillcast.functions.numbers import is_number
from tillcast.functions.times import parse_timestamp

EXPORT_TYPES = ("int", "bigint", "double", "timestamp")
TABLE_TYPES = ("bigint", "double", "timestamp", "boolean")

# One bit per type. A value's bitmask flags every compatible type, and a column's bitmask is
# the bitwise AND across its values.
_TYPE_FLAGS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8, "boolean": 16}
# Digit strings that may not survive a numeric cast: leading zeros or possible bigint overflow.
_NUMERIC_CODE_PATTERN = r"^(?:0\d+|\d{19,})\z"


def infer_column_types(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    candidate_types: Sequence[str] = EXPORT_TYPES,
) -> DataFrame:
    """Return ``inferred_type``, ``records`` and ``null_values`` per group and string column.

    The type is the first candidate compatible with all non-null values, defaulting to ``string``.
    """
    type_matches = [
        when(col("bits").bitwiseAND(_TYPE_FLAGS[name]) != 0, name)
        for name in candidate_types
    ]
    return (
        df.unpivot(
            list(keys), [quoted_col(name) for name in columns], "column_name", "text"
        )
        .groupBy(*keys, "column_name")
        .agg(
            bit_and(_type_bitmask("text")).alias("bits"),
            count("*").alias("records"),
            count_if(isnull("text")).alias("null_values"),
        )
        .withColumn("inferred_type", coalesce(*type_matches, lit("string")))
        .select(*keys, "column_name", "inferred_type", "records", "null_values")
    )


def with_inferred_types(
    df: DataFrame, keep_codes: bool = True, columns: Sequence[str] | None = None
) -> DataFrame:
    """Cast ``columns`` (default: all string columns) to inferred types. Scans the input twice.

    Columns with no type compatible with every value remain strings to avoid data loss. With
    ``keep_codes``, columns containing numeric codes such as ``007`` also remain strings.
    """
    string_cols = columns or [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    masked = {
        name: regexp_replace(quoted_col(name), _NUMERIC_CODE_PATTERN, "code")
        for name in string_cols
        if keep_codes
    }
    inferred_types = infer_column_types(
        df.withColumns(masked), string_cols, (), TABLE_TYPES
    ).collect()
    return df.withColumns(
        {
            name: (
                parse_timestamp(name)
                if dtype == "timestamp"
                else quoted_col(name).cast(dtype)
            )
            for name, dtype, *_ in inferred_types
        }
    )


def _type_bitmask(name: str) -> Column:
    text = col(name)
    long_value = when(text.rlike(r"^ *+[+-]?+0*\d{1,19} *+\z"), text.try_cast("long"))
    long_flags = _TYPE_FLAGS["bigint"] | _TYPE_FLAGS["double"]
    fallback_flags = (
        when(is_number(text), _TYPE_FLAGS["double"])
        .when(parse_timestamp(name).isNotNull(), _TYPE_FLAGS["timestamp"])
        .when(lower(text).isin("true", "false"), _TYPE_FLAGS["boolean"])
        .when(text.isNotNull(), 0)
    )
    fits_32_bits = shiftright(long_value, 31).isin(0, -1).cast("int")
    return coalesce(fits_32_bits * _TYPE_FLAGS["int"] + long_flags, fallback_flags)
