"""Resolve a feed's date, quantity, price and invoice columns from its schema."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

# Lower-case column names recognised for each role.
ROLE_ALIASES = {
    "date": ("invoicedate", "orderdate", "date", "transactiondate"),
    "quantity": ("quantity", "qty", "units"),
    "price": ("unitprice", "price", "amount"),
    "invoice": ("invoiceno",),
}
# Column types accepted as a fallback for quantity or price when no alias matches.
NUMERIC_TYPES = ("int", "bigint", "float", "double")


class MissingColumnError(ValueError):
    """Raised when a feed is missing a required column."""


@dataclass(frozen=True)
class Roles:
    """The column name for each role. Roles left as None are inferred from the schema."""

    date: str | None = None
    quantity: str | None = None
    price: str | None = None
    invoice: str | None = None


def resolve_column(columns: Sequence[str], name: str) -> str:
    """Look up a required column case-insensitively and return its name in the feed."""
    matched_col = _find_first_matching_column(columns, [name.lower()])
    if matched_col is None:
        raise MissingColumnError(f"No column {name!r} among {list(columns)}.")
    return matched_col


def resolve_roles_by_name(columns: Sequence[str], overrides: Roles = Roles()) -> Roles:
    """Resolve each role to its override, or else to the first column that matches an alias."""
    resolved = {}
    for role, aliases in ROLE_ALIASES.items():
        override = getattr(overrides, role)
        resolved[role] = (
            resolve_column(columns, override)
            if override
            else _find_first_matching_column(columns, aliases)
        )
    return Roles(**resolved)


def resolve_roles(schema: StructType, overrides: Roles = Roles()) -> Roles:
    """Resolve all four roles, or raise :class:`MissingColumnError` before any row is read.

    Name matches take precedence. Given at least two numeric columns, an unmatched quantity
    falls back to the first and an unmatched price to the second.
    """
    by_name = resolve_roles_by_name(schema.names, overrides)
    numeric_cols = [
        field.name for field in schema if field.dataType.simpleString() in NUMERIC_TYPES
    ]
    fallback_quantity, fallback_price = (
        numeric_cols[:2] if len(numeric_cols) >= 2 else (None, None)
    )
    roles = Roles(
        by_name.date,
        by_name.quantity or fallback_quantity,
        by_name.price or fallback_price,
        by_name.invoice,
    )
    for role, aliases in ROLE_ALIASES.items():
        if getattr(roles, role) is None:
            raise MissingColumnError(
                f"No {role} column among {schema.names}; known names: {aliases}."
            )
    if roles.quantity == roles.price:
        raise MissingColumnError(
            f"Column {roles.price!r} would be both the quantity and the price."
        )
    return roles


def _find_first_matching_column(
    columns: Sequence[str], aliases: Sequence[str]
) -> str | None:
    for column in columns:
        if column.lower() in aliases:
            return column
    return None
