"""Approximate invoice counts that shuffle one HyperLogLog sketch per group, not every invoice."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    xxhash64,
)

from tillcast.operators.series import (
    group_by_day,
    fill_gaps,
    net_quantity,
    net_revenue,
    rebalance_series,
)
from tillcast.operators.subtotals import aggregate_with_totals


def build_approx_series(
    lines: DataFrame, keys: Sequence[str] = (), relative_error: float = 0.015
) -> DataFrame:
    """Build gap-free daily series with exact revenue and units, plus ``approx_transactions``.

    The estimate depends only on the set of invoices, not on row order or duplicates.
    """
    approx_invoice_count = approx_count_distinct(_invoice_hash(), relative_error)
    daily = group_by_day(lines, keys).agg(
        net_revenue(), net_quantity(), approx_invoice_count.alias("approx_transactions")
    )
    return fill_gaps(rebalance_series(daily, keys, lines), keys)


def build_daily_sketches(
    lines: DataFrame, keys: Sequence[str] = (), precision: int = 14
) -> DataFrame:
    """Compute ``line_count`` and an invoice sketch of ``2 ** precision`` registers per series and day."""
    return group_by_day(lines, keys).agg(
        count("*").alias("line_count"),
        hll_sketch_agg(_invoice_hash(), precision).alias("invoices"),
    )


def rollup_sketches(
    daily_sketches: DataFrame, group_col: str, period: str = "month"
) -> DataFrame:
    """Roll up line and estimated invoice counts by week, month, quarter or year, per group and overall."""
    period_start_col = f"{period}_start"
    return aggregate_with_totals(
        daily_sketches.withColumn(period_start_col, trunc("date", period)),
        group_col,
        [period_start_col],
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("invoices")).alias("approx_transactions"),
    )


def _invoice_hash() -> Column:
    # Sketches ignore nulls and empty strings; hashing makes each count as a distinct value.
    return xxhash64("invoice_no")
