"""Test the CSV export, workbook and inbox queries against reference parsers."""

import re
from decimal import Decimal

import pytest

from tests.support import plain_files, plain_lines
from tests.support.compare import assert_rows_equal
from tests.support.plain_files import EXPORT_COLUMNS
from tillcast.plans import files, streams


@pytest.fixture(scope="module")
def sheet_lines(data_dir):
    return plain_files.read_workbook_lines(data_dir)


@pytest.fixture(scope="module")
def inbox(data_dir):
    file_bodies = plain_files.read_file_bodies(data_dir, "inbox_files")
    return [
        (path, *plain_files.parse_inbox_file(path, body))
        for path, body in file_bodies.items()
    ]


def infer_narrowest_type(values):
    def fits_signed_int(text, bits):
        limit = 2 ** (bits - 1)
        return re.fullmatch(" *[+-]?[0-9]+ *", text) and -limit <= int(text) < limit

    type_checks = {
        "int": lambda text: fits_signed_int(text, 32),
        "bigint": lambda text: fits_signed_int(text, 64),
        "double": plain_lines.is_number,
        "timestamp": plain_lines.timestamp,
    }
    return next(
        (
            dtype
            for dtype, check in type_checks.items()
            if values and all(map(check, values))
        ),
        "string",
    )


def test_read_csv_files(result_of, data_dir):
    assert_rows_equal(
        result_of(files.read_csv_files), plain_files.read_csv_lines(data_dir)
    )


def test_infer_csv_types(result_of, data_dir):
    columns = {}
    for path, *values in plain_files.read_csv_lines(data_dir):
        for name, value in zip(EXPORT_COLUMNS, values):
            columns.setdefault((path, name), []).append(value)
    expected_rows = [
        (
            *key,
            infer_narrowest_type(list(filter(None, values))),
            len(values),
            values.count(None),
        )
        for key, values in columns.items()
    ]
    assert_rows_equal(result_of(files.infer_csv_types), expected_rows)


def test_read_named_sheet(result_of, data_dir):
    expected_rows = plain_files.read_workbook_lines(data_dir, "Adjustments")
    assert_rows_equal(result_of(files.read_named_sheet), expected_rows)


def test_workbooks_to_parquet(result_of, sheet_lines):
    assert_rows_equal(result_of(files.workbooks_to_parquet), sheet_lines)


def test_workbooks_to_csv(result_of, sheet_lines):
    assert_rows_equal(
        result_of(files.workbooks_to_csv), [line[2:] for line in sheet_lines]
    )


def test_workbooks_to_typed_parquet_preserves_headers_and_values(
    spark, data_dir, sheet_lines
):
    typed_df = files.workbooks_to_typed_parquet(spark, data_dir)
    sheets = map(
        plain_files.sheet_rows,
        plain_files.read_file_bodies(data_dir, "workbook_files").values(),
    )
    headers = {name.lower() for rows in sheets if rows for name in rows[1] if name}
    assert set(typed_df.columns) == {"file_path", "row_no", *headers}
    assert dict(typed_df.dtypes)["store_id"] == "bigint"

    parsers_by_type = {
        "string": str,
        "bigint": int,
        "double": float,
        "timestamp": plain_lines.timestamp,
    }
    parsers = [
        parsers_by_type[dtype] for _, dtype in typed_df.select(EXPORT_COLUMNS).dtypes
    ]
    expected_rows = [
        (
            path,
            row_no,
            *[value and parse(value) for parse, value in zip(parsers, values)],
        )
        for path, row_no, *values in sheet_lines
    ]
    lines_df = typed_df.select("file_path", "row_no", *EXPORT_COLUMNS)
    assert_rows_equal(lines_df.dropna(how="all", subset=EXPORT_COLUMNS), expected_rows)


def read_wholesale_lines(data_dir, *columns):
    for path, body in plain_files.read_file_bodies(data_dir, "order_workbooks").items():
        for row_no, *values in plain_files.extract_export_lines(
            plain_files.sheet_rows(body) or {}, columns
        ):
            if any(values):
                yield path, row_no, *values


def test_wholesale_orders_infers_types_and_preserves_leading_zeros(spark, data_dir):
    parsers = {
        "order date": plain_lines.timestamp,
        "net price": float,
        "postal code": str,
    }
    typed_df = files.wholesale_orders(spark, data_dir).select(
        "file_path", "row_no", *parsers
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "int",
        "timestamp",
        "double",
        "string",
    ]
    expected_rows = [
        (
            path,
            row_no,
            *[value and parse(value) for parse, value in zip(parsers.values(), values)],
        )
        for path, row_no, *values in read_wholesale_lines(data_dir, *parsers)
    ]
    assert_rows_equal(typed_df.dropna(how="all", subset=list(parsers)), expected_rows)


def test_wholesale_daily_series(result_of, data_dir):
    lines = read_wholesale_lines(
        data_dir, "order id", "order date", "units sold", "net price"
    )
    daily_rows = plain_lines.daily_features(
        plain_lines.transactions(line[2:] for line in lines)
    )
    assert_rows_equal(
        result_of(files.wholesale_daily_series),
        [[*row.values()][:4] for row in daily_rows],
    )


def test_inbox_column_roles(result_of, inbox):
    expected_rows = [
        (path, file_format, *roles, status)
        for path, file_format, roles, status, _ in inbox
    ]
    assert_rows_equal(result_of(files.inbox_column_roles), expected_rows)


def test_load_mixed_inbox(result_of, inbox):
    expected_rows = [(path, *line) for path, *_, lines in inbox for line in lines]
    assert_rows_equal(result_of(files.load_mixed_inbox), expected_rows)


def test_stream_inbox_ingest(result_of, inbox):
    expected_rows = []
    for path, file_format, _, status, lines in inbox:
        dates = sorted(line[1].date() for line in lines) or [None]
        revenue = sum((line[4] for line in lines), Decimal("0.0000"))
        expected_rows.append(
            (path, file_format, status, len(lines), revenue, dates[0], dates[-1])
        )
    assert_rows_equal(result_of(streams.stream_inbox_ingest), expected_rows)
