"""Parse sale timestamps and derive calendar fields. All times are in UTC."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    try_to_timestamp,
    weekday,
    when,
)
from pyspark.sql.types import DateType, StructField, TimestampNTZType, TimestampType

from tillcast.functions.names import quoted_col, quoted

# Unpadded, date-only and fractional-second formats, for feeds not in the four standard formats.
EXTENDED_FORMATS = ("M/d/yyyy[ H:mm[:ss]]", "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]")

_SECONDS_PER_DAY = 86_400
_FORMAT_TOKEN_PATTERN = re.compile(r"'[^']*'|([A-Za-z])\1*|.")
_ZONE_LETTERS = "VzOXxZ"


def to_instant(field: StructField, extra_formats: Sequence[str] = ()) -> Column:
    """Convert any column to a timestamp, treating dates as midnight and naive times as UTC."""
    if isinstance(field.dataType, TimestampType):
        return quoted_col(field.name)
    if isinstance(field.dataType, TimestampNTZType | DateType):
        return as_utc(field.name)
    return parse_timestamp(field.name, extra_formats)


def as_utc(col_name: str) -> Column:
    """Interpret a date, a naive timestamp or an ISO string of either as a UTC timestamp."""
    ntz_sql = f"try_cast({quoted(col_name)} AS timestamp_ntz)"
    since_epoch = f"({ntz_sql} - timestamp_ntz'1970-01-01 00:00:00')"
    return expr(f"timestamp_micros({since_epoch} DIV INTERVAL '0.000001' SECOND)")


def parse_timestamp(col_name: str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a column as a timestamp, returning null unless the entire string matches a format.

    The standard formats are ``MM/dd/yyyy HH:mm:ss``, ``MM/dd/yyyy HH:mm``,
    ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss``. They are normalized to ISO order and
    cast, which is twice as fast as using formatters or regular expressions. ``extra_formats``
    are Spark datetime patterns, tried in order as fallbacks.
    """
    ntz_sql = f"try_cast({_to_iso_sql(col_name)} AS timestamp_ntz)"
    parsed = expr(f"timestamp_seconds(unix_timestamp({ntz_sql}))")
    return (
        coalesce(parsed, parse_formats(col_name, extra_formats))
        if extra_formats
        else parsed
    )


def parse_formats(col_name: str, formats: Sequence[str]) -> Column:
    """Parse with the first Spark datetime pattern matching the entire string, or return null."""
    candidates = [
        _parse_format(quoted_col(col_name).cast("string"), pattern)
        for pattern in formats
    ]
    return coalesce(*candidates, lit(None).cast("timestamp"))


def utc_date(col_name: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    epoch_days = f"floor(unix_seconds({quoted(col_name)}) / {_SECONDS_PER_DAY})"
    return expr(f"date_from_unix_date(int({epoch_days}))")


def iso_weekday(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def _to_iso_sql(col_name: str) -> str:
    """Build SQL for an ISO string that is castable if and only if the input format is standard.

    A plain cast would also accept unpadded fields, fractional seconds, time zones and trailing
    spaces. Appending ``.0`` rejects the last three, and the length check rejects unpadded fields.
    """
    text_sql = f"string({quoted(col_name)})"

    def byte_slice(start: int, length: int = 1) -> str:
        return f"substr(binary({text_sql}), {start}, {length})"

    month = byte_slice(1, 2)
    day = byte_slice(4, 2)
    year = byte_slice(7, 4)
    time_part = byte_slice(11, 9)
    return f"""
        CASE
            WHEN {byte_slice(3)} = binary('/') AND {byte_slice(6)} = binary('/') AND {byte_slice(11)} = binary(' ')
                AND {year} <> binary('0000')
                THEN string(concat(
                    {year}, binary('-'), {month}, binary('-'), {day}, {time_part},
                    binary(CASE octet_length({text_sql}) WHEN 19 THEN '.0' WHEN 16 THEN ':00.0' END)
                ))
            WHEN {byte_slice(5)} = binary('-') AND octet_length({text_sql}) = 19 AND {text_sql} >= '0001'
                THEN concat(replace({text_sql}, 't', 'T'), '.0')
        END"""


def _parse_format(text: Column, pattern: str) -> Column:
    # Pre-filter with a regex: Spark's formatter accepts any number of digits for a single
    # pattern letter and is slow to reject invalid input.
    tokens = [match.group() for match in _FORMAT_TOKEN_PATTERN.finditer(pattern)]
    is_match = text.rlike("(?i)^" + "".join(map(_token_to_regex, tokens)) + r"\z")
    if any(token[0] in _ZONE_LETTERS for token in tokens):
        return when(is_match, try_to_timestamp(text, lit(pattern)))
    return when(is_match, try_to_timestamp(concat(text, lit("Z")), lit(pattern + "X")))


def _token_to_regex(piece: str) -> str:
    """Convert one datetime pattern token to a regular expression."""
    letter, width = piece[0], len(piece)
    if piece == "yyyy":
        return r"(?!0000)\d{4}"
    if letter in "MdHhms" and width <= 2:
        return rf"\d{{{width},2}}"
    if letter == "S":
        return rf"\d{{1,{width}}}"
    if letter == "'":
        return re.escape(piece[1:-1] or "'")
    if letter.isascii() and letter.isalpha():
        return ".+"
    return {"[": "(?:", "]": ")?"}.get(piece, re.escape(piece))
