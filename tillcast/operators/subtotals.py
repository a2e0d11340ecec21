"""Compute per-group subtotals and overall totals in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import grouping, when


def aggregate_with_totals(
    df: DataFrame, group_col: str, common_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``common_keys``, both per ``group_col`` and across all groups.

    ``scope`` is the group column's name or ``all``, distinguishing a null group from the total.
    """
    grouped = df.groupingSets(
        [[group_col, *common_keys], list(common_keys)], group_col, *common_keys
    )
    scope = when(grouping(group_col) == 1, "all").otherwise(group_col).alias("scope")
    totals = grouped.agg(*aggregates, scope)
    return totals.select("scope", *totals.columns[:-1])
