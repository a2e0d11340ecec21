"""Tests for column role resolution, line cleaning and data quality reports."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from tests.support.compare import assert_rows_equal, collect_column, collect_rows
from tests.support.inputs import STORE_KEYS, day, make_df, make_sale
from tillcast.operators.cleaning import (
    TRANSACTION_COLUMNS,
    clean_lines,
    get_rejected_lines,
)
from tillcast.operators.quality import (
    summarize_feed_quality,
    repeated_lines,
    revenue_revisions,
)
from tillcast.operators.roles import Roles, MissingColumnError, resolve_roles
from tillcast.sources.tables import SALES_SCHEMA

NOON = "2024-01-30 12:00:00"
TEXT_FEED_SCHEMA = (
    "InvoiceNo string, InvoiceDate string, Quantity string, UnitPrice string"
)


def make_lines_with_arrival_date(spark, *lines):
    """Build a raw DataFrame with ``loaded_at`` from (line, arrival day) pairs."""
    rows = [
        (*line, datetime.fromisoformat(str(day(arrival_day))))
        for line, arrival_day in lines
    ]
    return make_df(spark, rows, f"{SALES_SCHEMA}, loaded_at timestamp_ntz")


@pytest.mark.parametrize(
    ("columns", "roles"),
    [
        (
            "DATE string, OrderDate string, units int, Amount double, price int",
            "DATE units Amount",
        ),
        (
            "date date, lane smallint, tax decimal(4,2), a int, b double, c bigint",
            "date a b",
        ),
        ("date date, a float, b bigint, qty string", "date qty b"),
        ("date date, a float, b bigint, price string", "date a price"),
    ],
)
def test_resolves_roles_by_name_then_by_type(spark, columns, roles):
    schema = StructType.fromDDL(f"{columns}, InvoiceNo string")
    assert resolve_roles(schema) == Roles(*roles.split(), "InvoiceNo")


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ("invoiceno string, `Order Date` date, qty int, price double", "No date"),
        ("invoiceno string, date date, qty int, cost decimal(10,2)", "No price"),
        ("invoiceno string, date date, pieces smallint, price double", "No quantity"),
        (
            "invoiceno string, date date, id bigint, qty int",
            "both the quantity and the price",
        ),
        ("date date, qty int, price double", "No invoice"),
    ],
)
def test_rejects_schema_missing_required_columns(spark, columns, complaint):
    with pytest.raises(MissingColumnError, match=complaint):
        resolve_roles(StructType.fromDDL(columns))


def test_explicit_roles_accept_arbitrary_column_names(spark):
    raw_df = make_df(
        spark,
        [(7, date(2024, 1, 5), 2, 1.5, "kept", {"tags": ["x"]})],
        """`No.` int, `Order Date` date, `n``s` int, `Unit.Cost` double, Quantity string,
        extra struct<tags: array<string>>""",
    )
    cleaned_df = clean_lines(raw_df, Roles("order date", "n`s", "Unit.Cost", "No."))
    assert cleaned_df.columns == [*TRANSACTION_COLUMNS, "source_Quantity", "extra"]
    assert collect_rows(cleaned_df) == [
        ("7", datetime(2024, 1, 5), 2, 1.5, 3, "kept", {"tags": ["x"]})
    ]
    with pytest.raises(MissingColumnError, match="Shipped"):
        clean_lines(raw_df, Roles(date="Shipped"))


def test_each_line_is_valid_or_rejected_by_first_failed_rule(spark):
    valid_totals = {
        ("cut", NOON, "2.7", "20.00"): 40,
        ("return", NOON, "-3", "5"): -15,
        ("free", NOON, "6", None): 0,
        ("nearly free", NOON, "6", "-0.00004"): 0,
        (None, "01/30/2024 12:00", "1", "3"): 3,
        ("huge", NOON, str(2**63 - 1), "9" * 14): (2**63 - 1) * (10**14 - 1),
    }
    rejections = {
        ("a", "soon", "0", "-1"): "no_date",
        ("b", NOON, "many", "-1"): "zero_quantity",
        ("c", NOON, "2", "-0.00005"): "negative_price",
        (None, None, None, None): "no_date",
    }
    raw_df = make_df(spark, [*valid_totals, *rejections] * 2, TEXT_FEED_SCHEMA)
    assert sorted(collect_column(clean_lines(raw_df), "line_total")) == sorted(
        [*valid_totals.values()] * 2
    )
    assert_rows_equal(
        get_rejected_lines(raw_df),
        [(*line, reason) for line, reason in rejections.items()] * 2,
    )


def test_feed_quality_counts_by_arrival_month(spark):
    lines = [
        make_sale(1, 0, None, None, -1),
        make_sale(1, 2, None, ""),
        make_sale(1, -2, None),
    ]
    raw_df = make_lines_with_arrival_date(
        spark, *[(line, 31) for line in lines], (make_sale(1, 2, None, quantity=0), 32)
    )
    expected = [
        (None, day(1), 3, 2, 0, 0, 1, 1, 1, 1),
        (None, day(32), 1, 0, 0, 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(summarize_feed_quality(raw_df, STORE_KEYS), expected)


def test_duplicates_are_matched_on_cleaned_values(spark):
    duplicates = [
        (make_sale(1, price, None, None), n)
        for n, price in enumerate(["5", "5.00", "5e0"], 1)
    ]
    raw_df = make_lines_with_arrival_date(
        spark, *duplicates, (make_sale(1, 5, None), 1), (make_sale(2, 5), 2)
    )
    assert collect_rows(repeated_lines(clean_lines(raw_df), STORE_KEYS)) == [
        (None, day(1), 4, 20, 2, 10)
    ]


def test_cumulative_revenue_is_rounded_after_summing(spark):
    raw_df = make_lines_with_arrival_date(
        spark, (make_sale(5, "0.004"), 4), (make_sale(5, "0.004"), 9)
    )
    assert sorted(collect_rows(revenue_revisions(clean_lines(raw_df)))) == [
        (day(5), day(4), -1, 1, Decimal("0.004"), 0.0),
        (day(5), day(9), 4, 1, Decimal("0.004"), 0.01),
    ]
