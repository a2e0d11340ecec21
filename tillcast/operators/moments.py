"""Means and covariances: sufficient statistics for correlation and linear regression.

They are computed in one pass with partial aggregation, so groups can be any size. Covariances
are accumulated around running means for numerical stability on large, low-variance values.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    collect_list,
    count,
    covar_pop,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tillcast.functions.names import quoted_col


def compute_moments(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``row_count`` and per-column ``lows``, ``highs`` and ``means``.

    ``covariance`` is a square matrix in row-major order. Use ``lows`` and ``highs`` to detect
    constant columns, since rounding error can leave their variance slightly above zero.
    """
    values = [quoted_col(name).cast("double") for name in columns]
    # One group per column keeps the aggregate narrow enough for whole-stage codegen.
    exploded_df = df.select("*", posexplode(array(*values)).alias("_place", "_value"))
    agg_exprs = {
        "lows": F.min("_value"),
        "highs": F.max("_value"),
        "means": avg("_value"),
        "covariance": array(*(covar_pop("_value", other) for other in values)),
    }
    stats_df = exploded_df.groupBy(*keys, "_place").agg(
        count("*").alias("row_count"),
        *(expr.alias(name) for name, expr in agg_exprs.items()),
    )
    sorted_stats = sort_array(collect_list(struct("_place", *agg_exprs)))
    return stats_df.groupBy(*keys).agg(
        coalesce(F.max("row_count"), lit(0)).alias("row_count"),
        *(sorted_stats[name].alias(name) for name in agg_exprs),
    )


def compute_correlations(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Compute pairwise Pearson correlations in name order; null if either column is constant."""
    names = sorted(columns)
    pairs = ", ".join(
        f"struct({a}, {b})" for a, b in combinations(range(len(names)), 2)
    )

    def covariance_sql(row: str, column: str) -> str:
        return f"get(get(covariance, {row}), {column})"

    variance_product = f"{covariance_sql('a', 'a')} * {covariance_sql('b', 'b')}"
    both_non_constant = (
        f"lows[a] < highs[a] AND lows[b] < highs[b] AND {variance_product} > 0"
    )
    correlation = (
        f"greatest(-1, least(1, {covariance_sql('a', 'b')} / sqrt({variance_product})))"
    )
    return (
        compute_moments(df, names)
        .select(
            "*", lit(names).alias("names"), F.expr(f"inline(array({pairs})) AS (a, b)")
        )
        .selectExpr(
            "names[a] AS column_a",
            "names[b] AS column_b",
            f"if(row_count > 1 AND {both_non_constant}, {correlation}, NULL) AS correlation",
        )
    )
