"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def collect_rows(table):
    """Collect a DataFrame or Arrow table as tuples, converting timestamps to naive UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [tuple(map(_normalize_value, row)) for row in table]


def collect_column(df, name=None):
    """Collect a column's values in row order, defaulting to the first column."""
    return [row[0] for row in collect_rows(df.select(name) if name else df)]


def assert_rows_equal(actual, wanted, tolerance=1e-9):
    """Assert that the rows match in any order. The tolerance applies only to doubles."""
    actual, wanted = (
        Counter(map(_to_hashable, collect_rows(table))) for table in (actual, wanted)
    )
    assert actual.total() == wanted.total()
    unmatched = (
        sorted(diff.elements(), key=_sort_key)
        for diff in (actual - wanted, wanted - actual)
    )
    for actual_row, expected_row in zip(*unmatched, strict=True):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, wanted {expected_row}"


def assert_table_equal(actual, wanted):
    """Assert that a DataFrame has the same column names, types and rows as an Arrow table."""
    assert (
        actual.schema.simpleString() == from_arrow_schema(wanted.schema).simpleString()
    )
    assert_rows_equal(actual, wanted)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _to_hashable(row):
    """Make a row hashable by recursively converting lists and structs to tuples."""
    values = row.values() if isinstance(row, dict) else row
    return tuple(
        [
            _to_hashable(value) if type(value) in (list, dict) else value
            for value in values
        ]
    )


def _sort_key(row):
    exact_keys = [
        repr(value) for value in row if not isinstance(value, float | tuple | None)
    ]
    float_keys = [
        f"{value + 0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_keys, float_keys, repr(row)


def _is_close(actual, wanted, tolerance):
    if isinstance(actual, tuple) and isinstance(wanted, tuple):
        return len(actual) == len(wanted) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, wanted)
        )
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(
            actual, wanted, rel_tol=1e-10, abs_tol=tolerance
        )
    return actual == wanted
