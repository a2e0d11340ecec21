"""Exact Jaccard self-join on word shingles, computed as a blocked sparse matrix product.

If A is the binary document-shingle matrix, A times its transpose gives all pairwise overlaps. The
rows of A are partitioned into bounded blocks that co-locate near-duplicates, and the product is
computed one block pair at a time. Size and prefix filters prune the block pairs that cannot
contain a link (a pair of rows that meets the threshold), with no false negatives.

Tasks emit per-row link counts and component labels, never individual pairs. Exact duplicates
collapse into one row, and near-duplicates within a clique (see :mod:`~tillcast.llm.cliques`) need
no product. Only the non-clique rows of a near-duplicate group are multiplied with all its blocks:
at worst (n / BLOCK_ROWS)^2 / 2 products, distributed across the cluster.
"""

from collections.abc import Iterator
from dataclasses import fields
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
)

from tillcast.llm.blocks import Block, propagate_min_labels
from tillcast.llm.cliques import find_clique_members
from tillcast.llm.components import connected_components
from tillcast.llm.incidence import build_incidence_matrix, min_required_overlap
from tillcast.llm.joins import salted_join, prepare_texts, join_on_ids
from tillcast.runtime import register_module_by_value, materialize_as_parquet

register_module_by_value(__name__)

# Approximate block size limits in rows and entries; whichever is reached first applies.
BLOCK_ROWS = 256
BLOCK_ENTRIES = 1 << 18
# Extend prefixes by one shingle per this many of the required overlap, to prune chance matches.
_SHINGLES_PER_WITNESS = 32
_BLOCKS_PER_BATCH = 64

_BLOCK_FIELDS = [field.name for field in fields(Block)]
_BLOCK_SCHEMA = """
    doc_ids array<long>, sizes array<long>, copies array<long>, lengths array<int>,
    columns array<long>, entries array<int>, labels array<long>, links array<long>,
    prefix array<long>, witnesses long, in_clique boolean"""
_LINK_SCHEMA = "doc_id long, label long, links long, linked_label long"


def jaccard_classes(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) by the Jaccard similarity of their shingle sets.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's set contains every run
    of ``shingle_words`` consecutive words in its full text, compared by 64-bit hash; a shorter
    text is a single shingle. Documents are linked if their similarity is at least ``threshold``,
    which is rounded to six decimal places and compared in integer arithmetic so that ties link.
    The result has one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum
    id in its connected component) and ``n_links``, which includes exact duplicates.

    Null, empty or blank texts have no shingles and no links. Rows with a null id are dropped.
    Rows with the same id are deduplicated, keeping the lexicographically greatest text. Empty
    input returns no rows.
    """
    ratio = Fraction(f"{threshold:.6f}")
    if shingle_words < 1 or not 0 < ratio <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    documents, rows = build_incidence_matrix(prepare_texts(docs), shingle_words, ratio)
    grouped_rows = _group_into_blocks(
        rows, find_clique_members(rows, ratio, BLOCK_ROWS)
    )
    blocks = grouped_rows.mapInArrow(partial(_self_join_blocks, ratio), _BLOCK_SCHEMA)
    blocks = materialize_as_parquet(blocks, "matrix-blocks").withColumn(
        "block", array_min("doc_ids")
    )
    pairs = _with_rows(
        materialize_as_parquet(_find_candidate_pairs(blocks, ratio), "block-pairs"),
        blocks,
    )
    cross_block_links = materialize_as_parquet(
        pairs.mapInArrow(partial(_multiply_block_pairs, ratio), _LINK_SCHEMA), "links"
    )

    intra_block_links = blocks.select(inline(arrays_zip("doc_ids", "labels", "links")))
    links = intra_block_links.union(cross_block_links.drop("linked_label")).toDF(
        "row_id", "node", "links"
    )
    components = connected_components(cross_block_links.select("label", "linked_label"))
    row_components = links.groupBy("row_id", "node").agg(F.sum("links").alias("links"))
    row_components = salted_join(row_components, components, ["node"], "row_id", "left")
    return salted_join(
        documents, row_components, ["row_id"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, node, row_id) AS component_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
    )


def _group_into_blocks(rows: DataFrame, cliques: DataFrame) -> DataFrame:
    """Group rows into size-bounded blocks by clique, or by anchor for rows outside a clique."""
    block_fraction = greatest(size("shared") / BLOCK_ENTRIES, lit(1 / BLOCK_ROWS))
    rows = rows.withColumn("share", block_fraction).join(cliques, "doc_id", "left")
    rows = rows.withColumn("anchor", coalesce("clique", "anchor"))
    block_counts = rows.groupBy("anchor").agg(ceil(F.sum("share")).alias("blocks"))
    large_groups = materialize_as_parquet(
        block_counts.where("blocks > 1"), "large-families"
    )
    block_idx = pmod(F.hash("doc_id"), coalesce("blocks", lit(1))).alias("part")
    return (
        salted_join(rows, large_groups, ["anchor"], "doc_id", "left")
        .groupBy("anchor", "clique", "clique_copies", block_idx)
        .agg(collect_list(struct("doc_id", "size", "copies", "shared")).alias("rows"))
        .select(
            "rows.doc_id",
            "rows.size",
            "rows.copies",
            "rows.shared",
            "clique",
            "clique_copies",
        )
    )


def _self_join_blocks(
    ratio: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCKS_PER_BATCH):
            chunk = batch.slice(start, _BLOCKS_PER_BATCH).to_struct_array()
            yield pa.RecordBatch.from_pylist(
                [_self_join_block(rows, ratio) for rows in chunk]
            )


def _self_join_block(rows: pa.StructScalar, ratio: Fraction) -> dict:
    """Dictionary-encode a block, find the links among its rows, and compute its prefix.

    All rows use the same shingle order. If a row with m shingles needs an overlap of n, at most
    m - n can be unmatched, so its first w matches fall within its first m - n + w shingles.
    Those shingles form its prefix.
    """
    doc_ids, sizes, copies = (
        rows[name].values.to_numpy() for name in ("doc_id", "size", "copies")
    )
    shared = rows["shared"].values
    shingles = shared.flatten().to_numpy()
    lengths = shared.value_lengths().to_numpy()
    columns, entries = np.unique(shingles, return_inverse=True)
    block = Block(doc_ids, sizes, copies, lengths, columns, entries.astype(np.int32))
    if in_clique := rows["clique"].is_valid:
        labels = np.full_like(doc_ids, rows["clique"].as_py())
        link_counts = rows["clique_copies"].as_py() - copies
    else:
        adjacency = block.links(block, ratio)
        labels = propagate_min_labels(doc_ids, *np.nonzero(adjacency))
        link_counts = adjacency @ copies

    min_overlap = min_required_overlap(sizes, ratio)
    min_prefix_overlap = 1 + min_overlap // _SHINGLES_PER_WITNESS
    prefix_ends = np.cumsum(lengths) - min_overlap + min_prefix_overlap
    in_prefix = np.zeros(len(columns), bool)
    in_prefix[entries[np.arange(len(entries)) < prefix_ends.repeat(lengths)]] = True
    return vars(block) | {
        "labels": labels,
        "links": link_counts,
        "prefix": columns[in_prefix],
        "witnesses": min_prefix_overlap.min(),
        "in_clique": in_clique,
    }


def _find_candidate_pairs(blocks: DataFrame, ratio: Fraction) -> DataFrame:
    """Find the block pairs that may contain a link by joining only their prefixes.

    Size filter: the overlap of two rows cannot exceed either row's shared shingle count, which
    bounds their similarity. Prefix filter: the prefixes of two linked rows overlap by at least
    the smaller of their required prefix overlaps (``witnesses``).
    """
    block_stats = struct(
        "block",
        "witnesses",
        when(col("in_clique"), array_min("labels")).alias("clique"),
        array_min("sizes").alias("least_size"),
        array_max("lengths").cast("long").alias("most_shared"),
    )
    prefixes = blocks.select("in_clique", block_stats.alias("side"), "prefix")
    postings = prefixes.select("in_clique", "side", explode("prefix").alias("shingle"))
    max_overlap = least("a.most_shared", "b.most_shared")
    min_union = col("a.least_size") + col("b.least_size") - max_overlap
    return (
        _join_postings(postings)
        .where(max_overlap * ratio.denominator >= min_union * ratio.numerator)
        .groupBy(
            col("a.block").alias("left_block"), col("b.block").alias("right_block")
        )
        .agg(expr("count(*) >= min(least(a.witnesses, b.witnesses)) AS has_witnesses"))
        .where("has_witnesses")
        .drop("has_witnesses")
    )


def _join_postings(postings: DataFrame) -> DataFrame:
    """Pair blocks ``a`` and ``b`` once per common ``shingle``, excluding same-clique pairs."""
    a, b = (postings.withColumnRenamed("side", name) for name in "ab")
    non_clique_pairs = (
        a.where("NOT in_clique")
        .join(b.hint("merge"), "shingle")
        .where("a.block < b.block OR b.clique IS NOT NULL")
    )
    # Join to the other cliques' ids before their blocks to avoid generating same-clique pairs.
    clique_postings = b.where("in_clique").withColumn("other", col("b.clique"))
    cross_clique_pairs = (
        a.where("in_clique")
        .join(clique_postings.select("shingle", "other").distinct(), "shingle")
        .where("a.clique < other")
        .join(clique_postings.hint("merge"), ["shingle", "other"])
    )
    return non_clique_pairs.select("a", "b").union(cross_clique_pairs.select("a", "b"))


def _with_rows(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Look up each pair's blocks as ``left`` and ``right``, dropping unpaired ones pre-shuffle."""
    paired_ids = pairs.select(
        explode(array("left_block", "right_block")).alias("block")
    ).distinct()
    block_data = join_on_ids(blocks, paired_ids, "block").select(
        "block", struct(*_BLOCK_FIELDS, "labels")
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            block_data.toDF(f"{side}_block", side).hint("merge"), f"{side}_block"
        )
    return pairs.select("left", "right")


def _multiply_block_pairs(
    ratio: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and minimum reachable label for each row with a cross-block link."""
    for batch in batches:
        for pair in zip(batch["left"], batch["right"]):
            left, right = (
                Block(*(side[name].values.to_numpy() for name in _BLOCK_FIELDS))
                for side in pair
            )
            adjacency = left.links(right, ratio)
            left_rows, right_rows = np.nonzero(adjacency)
            labels = np.concatenate([side["labels"].values.to_numpy() for side in pair])
            rows = {
                "doc_id": np.concatenate([left.doc_ids, right.doc_ids]),
                "label": labels,
                "links": np.concatenate(
                    [adjacency @ right.copies, left.copies @ adjacency]
                ),
                "linked_label": propagate_min_labels(
                    labels, left_rows, right_rows + len(left.sizes)
                ),
            }
            yield pa.record_batch(rows).filter(rows["links"] > 0)
