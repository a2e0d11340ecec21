"""Find cliques of guaranteed near-duplicates without pairwise comparisons.

A family is the set of rows with the same anchor, and its core is the set of shingles found in a
majority of those rows. Two rows containing i and j of the core's c shingles share at least
i + j - c. Each row can therefore be checked independently for its half of the required overlap,
and all rows that pass form a clique.

The bound holds for any shingle set, so a poorly chosen core costs time but never loses a match.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    least,
    size,
    struct,
)

from tillcast.llm.joins import bloom_prefilter, salted_join
from tillcast.runtime import materialize_as_parquet


def find_clique_members(
    matrix_rows: DataFrame, threshold: Fraction, family_size_cutoff: int
) -> DataFrame:
    """Find the rows close to the core of a family with more than ``family_size_cutoff`` rows.

    Returns ``doc_id``, ``clique`` (the smallest id in the clique) and ``clique_copies`` (the total
    number of documents the clique's rows represent).
    """
    families = matrix_rows.groupBy("anchor").agg(
        count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max(size("shared")).alias("most_shared"),
    )
    families = materialize_as_parquet(families, "families")
    large_families = families.where(col("members") > family_size_cutoff)
    if large_families.isEmpty():
        return matrix_rows.selectExpr(
            "doc_id", "doc_id AS clique", "copies AS clique_copies"
        ).limit(0)
    cores = materialize_as_parquet(
        _compute_family_cores(matrix_rows, large_families), "cores"
    )
    anchor_cores = _assign_home_families(families, cores, threshold).join(
        cores.select("home", "core"), "home"
    )
    core_overlap = size(array_intersect("shared", "core"))
    is_member = _meets_core_overlap(core_overlap, size("core"), col("size"), threshold)
    clique_rows = (
        _join_on_anchor(matrix_rows, anchor_cores)
        .where(is_member)
        .select("doc_id", "copies", "home")
    )
    clique_rows = materialize_as_parquet(clique_rows, "clique-rows")
    clique_aggs = F.min("doc_id").alias("clique"), F.sum("copies").alias(
        "clique_copies"
    )
    members = salted_join(
        clique_rows, clique_rows.groupBy("home").agg(*clique_aggs), ["home"], "doc_id"
    )
    return materialize_as_parquet(
        members.select("doc_id", "clique", "clique_copies"), "cliques"
    )


def _compute_family_cores(matrix_rows: DataFrame, families: DataFrame) -> DataFrame:
    """Compute each family's ``core``, keyed by its anchor as ``home``.

    A core is always less than twice the size of the family's average row.
    """
    return (
        _join_on_anchor(matrix_rows, families.select("anchor", "members"))
        .select(
            col("anchor").alias("home"), "members", explode("shared").alias("shingle")
        )
        .groupBy("home", "members", "shingle")
        .count()
        .where("2 * count > members")
        .groupBy("home", "members")
        .agg(collect_list("shingle").alias("core"))
    )


def _assign_home_families(
    families: DataFrame, cores: DataFrame, threshold: Fraction
) -> DataFrame:
    """Map each ``anchor`` to the largest family (``home``) with a compatible core containing it.

    A core is compatible if its size allows the required overlap. This recovers near-duplicates
    that have a different anchor because an edit removed their family's anchor shingle.
    """
    candidate = struct("members", "home", size("core").alias("size")).alias("offer")
    candidates = cores.select(candidate, "core").select(
        "offer", explode("core").alias("anchor")
    )
    max_overlap = least("most_shared", "offer.size")
    return (
        candidates.join(families, "anchor")
        .where(
            _meets_core_overlap(
                max_overlap, col("offer.size"), col("least_size"), threshold
            )
        )
        .groupBy("anchor")
        .agg(F.max("offer")["home"].alias("home"))
    )


def _meets_core_overlap(
    core_overlap: Column, core_size: Column, row_size: Column, threshold: Fraction
) -> Column:
    """Check one row's half of the Jaccard condition ``overlap * (1 + t) >= t * (sum of sizes)``."""
    twice_contribution = 2 * core_overlap.cast("long") - core_size
    denominator = threshold.denominator
    numerator = threshold.numerator
    return twice_contribution * (denominator + numerator) >= 2 * numerator * row_size


def _join_on_anchor(matrix_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    return salted_join(
        bloom_prefilter(matrix_rows, lookup, "anchor"), lookup, ["anchor"], "doc_id"
    )
