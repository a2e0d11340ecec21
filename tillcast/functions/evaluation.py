"""Prevent Spark from evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def evaluate_once(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so downstream operators reuse their computed values.

    Predicate pushdown inlines a projection's expressions into every filter that references them.
    A single-row generator prevents this, while filters on other columns are still pushed down.
    """
    return inline(
        array(struct(*[column.alias(name) for name, column in columns.items()]))
    )
