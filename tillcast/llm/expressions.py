"""String and array column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    zip_with,
)

_PREFIX_SUM_BLOCK_SIZE = 128


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def exclusive_prefix_sums(numbers: Column) -> Column:
    """Return the sum of the preceding elements at each position of a numeric array.

    Appending to an array copies it, so the sums are computed in blocks.
    """

    def exclusive_scan(items: Column, initial: Column) -> Column:
        def append_sum(acc: Column, item: Column) -> Column:
            return array_append(acc, element_at(acc, -1) + item)

        return F.slice(aggregate(items, array(initial), append_sum), 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(items), lit(1)), lit(_PREFIX_SUM_BLOCK_SIZE)
        )
        return transform(
            starts, lambda start: F.slice(items, start, _PREFIX_SUM_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        zero = lit(0).cast("long")
        totals = transform(
            blocks, lambda block: aggregate(block, zero, lambda acc, x: acc + x)
        )
        return flatten(zip_with(blocks, exclusive_scan(totals, zero), exclusive_scan))

    return let(let(numbers, split_into_blocks), scan_blocks)
