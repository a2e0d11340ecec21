"""Format and parse the ``[p0,p1]`` strings in result files, where p1 is the growth probability."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from tillcast.functions.numbers import NUMBER_PATTERN

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]*+"
# Spark cannot parse a signed NaN, so its sign is excluded from the capture group.
_SINGLE_NUMBER_PATTERN = rf"(?i)^{_WHITESPACE_PATTERN}(?:[+-](?=nan))?({NUMBER_PATTERN}|nan|[+-]?inf(?:inity)?){_WHITESPACE_PATTERN}\z"


def format_probability(prob_growth: Column) -> Column:
    """Format the growth probability as ``[p0,p1]``, preserving the full precision of p1."""
    pair = concat_ws(",", (1 - prob_growth).cast("string"), prob_growth.cast("string"))
    return when(prob_growth.isNotNull(), concat(lit("["), pair, lit("]")))


def parse_probability(text: Column) -> Column:
    """Parse a plain number or the last item of a bracketed list, returning null if invalid.

    ``nan`` and ``inf`` are accepted, and the range is not validated.
    """
    is_list = text.contains("[") & text.contains(",")
    last_item = substring_index(btrim(text, lit("[]")), ",", -1)
    number_text = when(is_list, last_item).otherwise(text)
    return regexp_extract(number_text, _SINGLE_NUMBER_PATTERN, 1).try_cast("double")
