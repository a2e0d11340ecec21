"""Parse quantities and prices from string or numeric columns."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from tillcast.functions.names import quoted

PRICE_TYPE = "decimal(18,4)"
AMOUNT_TYPE = "decimal(38,4)"

_MANTISSA = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)"
NUMBER_PATTERN = _MANTISSA + r"(?:[eE][+-]?+\d++)?+"
# Five-digit exponents are out of range for every type, and expanding one would stall a task.
_DECIMAL_CASTABLE_PATTERN = rf"^ *+{_MANTISSA}(?:[eE][+-]?+0*\d{{1,4}})? *+\z"


def is_number(text: Column) -> Column:
    """Match ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(rf"^ *+{NUMBER_PATTERN} *+\z")


def is_finite(col_name: str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(col_name) < float("inf")


def nan_to_null(col_name: str) -> Column:
    """Replace NaN values with null."""
    return nanvl(col_name, lit(None))


def to_revenue(amount: Column | str) -> Column:
    """Round an exact amount to two decimal places (half away from zero) and cast to double."""
    return F.round(amount, 2).cast("double")


def to_quantity(field: StructField) -> Column:
    """Cast to bigint, truncating toward zero. Null, invalid and out-of-range values become 0."""
    col_sql = quoted(field.name)
    if isinstance(field.dataType, FloatType | DoubleType):
        quantity_sql = f"if({col_sql} >= -pow(2, 63) AND {col_sql} < pow(2, 63), bigint({col_sql}), NULL)"
    elif isinstance(field.dataType, NumericType):
        quantity_sql = f"try_cast({col_sql} AS bigint)"
    else:
        quantity_sql = _integer_part_sql(f"string({col_sql})")
    return expr(f"coalesce({quantity_sql}, 0)")


def to_price(field: StructField) -> Column:
    """Cast to a decimal with scale 4, rounding half away from zero.

    Null, invalid and out-of-range values become 0.
    """
    col_sql = quoted(field.name)
    if isinstance(field.dataType, IntegralType | DecimalType | DoubleType):
        price_sql = f"try_cast({col_sql} AS {PRICE_TYPE})"
    else:
        # Floats are also cast via string to get their shortest decimal representation.
        text_sql = f"string({col_sql})"
        is_castable = f"{_contains_only_sql(text_sql, '.' + digits)} OR {text_sql} RLIKE r'{_DECIMAL_CASTABLE_PATTERN}'"
        price_sql = f"if({is_castable}, try_cast({text_sql} AS {PRICE_TYPE}), NULL)"
    return expr(f"coalesce({price_sql}, 0)")


def _contains_only_sql(text_sql: str, allowed_chars: str) -> str:
    """Build a cheap SQL check for allowed characters so that most values skip the regex."""
    return f"trim(LEADING '{allowed_chars}' FROM {text_sql}) = ''"


def _integer_part_sql(text_sql: str) -> str:
    # The decimal cast has scale 19, so a longer run of nines would round up the integer part.
    # A digit after 19 nines cannot belong to a bigint, and zeroing it prevents that carry.
    without_carry = rf"regexp_replace({text_sql}, r'((?:9\.?){{19}})\d', r'$1\0')"
    return f"""
        CASE
            WHEN {_contains_only_sql(text_sql, digits)} THEN try_cast({text_sql} AS bigint)
            WHEN {text_sql} RLIKE r'{_DECIMAL_CASTABLE_PATTERN}'
                THEN try_cast(try_cast({without_carry} AS decimal(38,19)) AS bigint)
        END"""
