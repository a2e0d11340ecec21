"""Parse and validate raw sales lines of any schema into typed transactions, without a shuffle."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tillcast.functions.evaluation import evaluate_once
from tillcast.functions.names import quoted_col, quoted
from tillcast.functions.numbers import AMOUNT_TYPE, to_price, to_quantity
from tillcast.functions.times import as_utc, to_instant
from tillcast.operators.roles import Roles, resolve_roles
from tillcast.runtime import cached

TRANSACTION_COLUMNS = ("invoice_no", "ts", "quantity", "unit_price", "line_total")
# Rejection reasons and their SQL conditions; the first matching rule applies.
REJECTION_RULES = {
    "no_date": "_ts IS NULL",
    "zero_quantity": "_quantity = 0",
    "negative_price": "_unit_price < 0",
}


def clean_lines(
    raw: DataFrame, roles: Roles = Roles(), extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the lines with a valid timestamp, a non-zero quantity and a non-negative price.

    Product returns, zero-price lines and duplicates are kept. The result has ``invoice_no``,
    ``ts``, ``quantity``, ``unit_price`` and the exact ``line_total``, followed by the remaining
    source columns.
    """
    return _filter_valid(validate_lines(raw, roles, extra_formats))


def validate_lines(
    raw: DataFrame, roles: Roles = Roles(), extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse every line into a transaction with a ``rejected_for`` reason, null for valid lines."""
    roles = resolve_roles(raw.schema, roles)
    return _to_validated_transactions(
        _with_parsed_columns(raw, roles, extra_formats), raw.schema, roles
    )


def get_rejected_lines(
    raw: DataFrame, roles: Roles = Roles(), extra_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the raw lines that :func:`clean_lines` rejects, with the first matching ``reason``."""
    return _filter_rejected(
        _with_parsed_columns(raw, resolve_roles(raw.schema, roles), extra_formats),
        raw.schema,
    )


@contextmanager
def clean_and_dropped_lines(
    raw: DataFrame, roles: Roles = Roles(), extra_formats: Sequence[str] = ()
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the results of :func:`clean_lines` and :func:`get_rejected_lines`.

    The parsed input is cached inside the ``with`` block, so it is only parsed once.
    """
    roles = resolve_roles(raw.schema, roles)
    with cached(_with_parsed_columns(raw, roles, extra_formats)) as parsed_df:
        yield _filter_valid(
            _to_validated_transactions(parsed_df, raw.schema, roles)
        ), _filter_rejected(parsed_df, raw.schema)


def _to_validated_transactions(
    parsed_df: DataFrame, source_schema: StructType, roles: Roles
) -> DataFrame:
    extra_fields = [
        field for field in source_schema if field.name not in astuple(roles)
    ]
    return parsed_df.select(
        expr(f"string({quoted(roles.invoice)}) AS invoice_no"),
        expr("_ts AS ts"),
        expr("_quantity AS quantity"),
        expr("_unit_price AS unit_price"),
        expr(f"cast(_quantity * _unit_price AS {AMOUNT_TYPE}) AS line_total"),
        *[
            _passthrough_column(field, (*TRANSACTION_COLUMNS, "rejected_for"))
            for field in extra_fields
        ],
        _rejection_reason().alias("rejected_for"),
    )


def _filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("rejected_for IS NULL").drop("rejected_for")


def _filter_rejected(parsed_df: DataFrame, source_schema: StructType) -> DataFrame:
    source_cols = [_passthrough_column(field, ("reason",)) for field in source_schema]
    return parsed_df.select(*source_cols, _rejection_reason().alias("reason")).where(
        "reason IS NOT NULL"
    )


def _with_parsed_columns(
    raw: DataFrame, roles: Roles, extra_formats: Sequence[str]
) -> DataFrame:
    parsed_cols = evaluate_once(
        _ts=to_instant(raw.schema[roles.date], extra_formats),
        _quantity=to_quantity(raw.schema[roles.quantity]),
        _unit_price=to_price(raw.schema[roles.price]),
    )
    return raw.select("*", parsed_cols)


def _rejection_reason() -> Column:
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_RULES.items()
    )
    return expr(f"CASE {cases} END")


def _passthrough_column(field: StructField, reserved_names: Sequence[str]) -> Column:
    """Select a source column, prefixing ``source_`` on a name collision.

    Timestamps without a time zone are interpreted as UTC.
    """
    name = field.name
    column = (
        as_utc(name)
        if isinstance(field.dataType, TimestampNTZType)
        else quoted_col(name)
    )
    return column.alias(f"source_{name}" if name.lower() in reserved_names else name)
