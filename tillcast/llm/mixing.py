"""Sample a training mixture with target token proportions per domain, language and source.

A token budget is allocated top-down through a tree, in proportion to sibling weights. Each node
is capped at the capacity of its documents, and any excess is redistributed to its siblings. A
parent falls short only when all its children are saturated, which keeps shortfalls as local as
possible. Each leaf then samples its documents in a seeded order per epoch until its budget is
exhausted.

Uses only native Spark expressions, operating on IDs and token counts.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    create_map,
    element_at,
    expr,
    floor,
    least,
    lit,
    md5,
    regexp_count,
    sqrt,
    substring,
    try_element_at,
    when,
)

from tillcast.llm.joins import deduplicate_by_id, salted_join
from tillcast.runtime import materialize_as_parquet

_WEIGHT_UNITS = 10**6
_RANK_HEX_DIGITS = 13


@dataclass(frozen=True)
class Level:
    """One level of the mixture tree: the ``column`` that names its nodes, and their weights.

    ``weights`` is keyed by node name, such as ``"en"``, or by full path, such as
    ``("web", "en")``, with paths taking precedence. Unlisted and null-named nodes use the
    ``default`` weight. Weights are relative to siblings and rounded to six decimal places. A
    weight of 0 excludes the node and its subtree.
    """

    column: str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path``, scaled to an integer."""

        def lookup_weight(key: Column, key_type: type) -> Column:
            entries = [
                lit(item)
                for name, weight in self.weights.items()
                if isinstance(name, key_type)
                for item in (list(name) if key_type is tuple else name, float(weight))
            ]
            return try_element_at(create_map(*entries), key) if entries else lit(None)

        weight_by_name = lookup_weight(element_at(path, -1), str)
        weight = coalesce(
            lookup_weight(path, tuple), weight_by_name, lit(float(self.default))
        )
        return F.round(weight * _WEIGHT_UNITS).cast("long")


class Mixture(NamedTuple):
    """The sampled documents and budget allocation returned by :func:`mix_sources`.

    ``draws`` has one row per sampled document and epoch: ``doc_id``, the leaf ``path``,
    ``epoch``, ``token_offset`` in the leaf's token stream, ``n_tokens`` and ``taken_tokens``. The
    last two differ only for a leaf's final document, which is truncated to fit the budget exactly.

    ``leaves`` has each leaf's ``path``, ``documents``, ``tokens`` and ``budget``.
    """

    draws: DataFrame
    leaves: DataFrame


def count_words(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, as an approximation of the token count."""
    return regexp_count(text, lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: float = 1.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> Mixture:
    """Sample ``total_tokens`` (default: the corpus total) from ``docs`` using the level weights.

    ``docs`` must have ``doc_id`` and each level's column. ``tokens`` is the per-document token
    count and defaults to the word count of the full ``text``. Each leaf is sampled for at most
    ``max_epochs`` epochs; if that cannot fill the budget, all available capacity is used. Sampling
    is determined by the seed and IDs, regardless of row order or partitioning.

    Null is a valid node name in a level's column. Documents with no tokens, including null and
    empty texts, and rows with a null ID are never sampled. Rows are deduplicated by ID, keeping
    the greatest path, then the highest token count. Empty input returns no rows.
    """
    if not levels or not 0 < max_epochs < math.inf or (total_tokens or 0) < 0:
        raise ValueError(
            "A mixture needs a level, some epochs and a budget that is not negative."
        )
    path = array(*(col(level.column).cast("string") for level in levels))
    n_tokens = (count_words() if tokens is None else tokens).cast("long")
    token_counts = materialize_as_parquet(
        docs.select("doc_id", path.alias("path"), n_tokens.alias("n_tokens")), "tokens"
    )
    token_counts = deduplicate_by_id(token_counts).where("n_tokens > 0")
    leaf_aggs = count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    leaves = materialize_as_parquet(
        token_counts.groupBy("path").agg(*leaf_aggs), "leaves"
    )
    budgets = _allocate_leaf_budgets(leaves, levels, total_tokens, max_epochs)
    leaves = materialize_as_parquet(
        leaves.join(budgets, "path", "left").fillna(0, ["budget"]), "budgets"
    )
    return Mixture(
        _sample_within_budget(token_counts, leaves.where("budget > 0"), seed), leaves
    )


def _allocate_leaf_budgets(
    leaves: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None,
    max_epochs: float,
) -> DataFrame:
    """Allocate the token budget top-down. A node's capacity is the sum over its leaves."""
    path_prefixes = [F.slice("path", 1, depth) for depth in range(len(levels) + 1)]
    weights = [level.weight(path) for level, path in zip(levels, path_prefixes[1:])]
    capacity = floor(col("tokens") * lit(max_epochs).cast("decimal(15,6)")).cast("long")
    eligible_leaves = leaves.where(array_min(array(*weights)) > 0)
    total_budget = (
        F.sum("tokens") if total_tokens is None else lit(total_tokens).cast("long")
    )
    budgets = leaves.groupBy(path_prefixes[0].alias("path")).agg(
        total_budget.alias("budget")
    )
    for parent_path, node_path, weight in zip(
        path_prefixes, path_prefixes[1:], weights
    ):
        nodes = eligible_leaves.groupBy(node_path.alias("path")).agg(
            F.sum(capacity).alias("capacity")
        )
        nodes = nodes.withColumns({"parent": parent_path, "weight": weight})
        budgets = _allocate_to_children(
            nodes.join(budgets.toDF("parent", "offered"), "parent")
        )
    return budgets


def _allocate_to_children(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``offered`` budget among its children, capping each at its capacity.

    Uses weighted water-filling. In ascending order of capacity-to-weight ratio, a child is
    saturated if its share of the remaining budget covers its capacity. Unsaturated children split
    the remainder by weight, with rounding that preserves the total.
    """
    parent_window = Window.partitionBy("parent").orderBy(
        col("capacity") / col("weight"), "path"
    )
    running_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sibling_window = parent_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capacity = col("capacity")
    weight = col("weight")
    is_full = col("is_full")

    def prorate(amount: Column, numerator: Column, denominator: Column) -> Column:
        product = amount.cast("decimal(19,0)") * numerator.cast("decimal(18,0)")
        return call_function("div", product, denominator)

    remaining_budget = col("offered") - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(sibling_window) - F.sum(weight).over(running_window) + weight
    )
    nodes = nodes.withColumn(
        "is_full", capacity <= prorate(remaining_budget, weight, remaining_weight)
    )

    remainder = col("offered") - F.sum(when(is_full, capacity).otherwise(0)).over(
        sibling_window
    )
    unsaturated_weight = F.sum(when(~is_full, weight))
    running_weight = unsaturated_weight.over(running_window)
    total_weight = unsaturated_weight.over(sibling_window)
    allocation = prorate(remainder, running_weight, total_weight) - prorate(
        remainder, running_weight - weight, total_weight
    )
    budget = when(is_full, capacity).otherwise(least(allocation, capacity))
    return nodes.select("path", budget.alias("budget"))


def _sample_within_budget(
    token_counts: DataFrame, leaves: DataFrame, seed: int
) -> DataFrame:
    """Select, across epochs, the documents whose start offset is within their leaf's budget.

    The seeded ordering of a leaf's n documents is split into about sqrt(n) ranges. Offsets are
    prefix sums within each range and then across range totals, so no task sorts an entire leaf.
    """
    seeded_hash = md5(concat_ws(":", lit(seed), "epoch", "doc_id"))
    rank = conv(substring(seeded_hash, 1, _RANK_HEX_DIGITS), 16, 10).cast("long")
    n_ranges = ceil(sqrt("documents"))
    candidates = (
        salted_join(token_counts, leaves, ["path"], "doc_id")
        .withColumn("epoch", expr("explode(sequence(0, int((budget - 1) div tokens)))"))
        .withColumn("rank", rank)
        .withColumn("range", floor(col("rank") / 16**_RANK_HEX_DIGITS * n_ranges))
    )

    def sum_preceding_tokens(*order_by: str, partition_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum("n_tokens").over(window), lit(0))

    epoch_keys = ["path", "epoch"]
    range_keys = ["path", "epoch", "range"]
    range_totals = candidates.groupBy(*range_keys).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    range_starts = range_totals.select(
        *range_keys,
        sum_preceding_tokens("range", partition_by=epoch_keys).alias("range_start"),
    )
    offset_in_epoch = col("range_start") + sum_preceding_tokens(
        "rank", "doc_id", partition_by=range_keys
    )
    return (
        candidates.join(range_starts, range_keys)
        .withColumn("token_offset", col("epoch") * col("tokens") + offset_in_epoch)
        .where("token_offset < budget")
        .withColumn("taken_tokens", expr("least(n_tokens, budget - token_offset)"))
        .select("doc_id", "path", "epoch", "token_offset", "n_tokens", "taken_tokens")
    )
