"""Build the sparse document-shingle incidence matrix, pruned for the similarity join.

Documents with identical shingle sets are deduplicated into one row. The matrix is then transposed
once to count column frequencies. Columns that occur in a single row contribute to no overlap and
are dropped, as are rows with too few shared shingles to reach the threshold with any other row.

Entries are packed into arrays, one record per text slice and bucket, to avoid Spark's per-row
overhead. An entry's bucket depends only on the entry, so task retries partition it the same way.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tillcast.llm.hashing import RaggedArray, hash_ngrams, iter_slices, hash_words
from tillcast.llm.joins import salted_join, exclude_ids
from tillcast.runtime import (
    register_module_by_value,
    get_shuffle_partitions,
    materialize_as_parquet,
)

register_module_by_value(__name__)

ENTRIES_PER_BUCKET = 1_000_000
# Shingles in at least this many documents are spread across all buckets to avoid skew. The list
# is broadcast, so it is capped to the most frequent ones; the rest are each counted in one bucket.
HOT_SHINGLE_DOCUMENTS = 1024
MAX_HOT_SHINGLES = 250_000
_MIN_SLICE_FREQUENCY = 4
_HOT_LEVEL = 64

_SHINGLE_STATS_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shingle long, documents long"
)
_PACKET_SCHEMA = "bucket long, doc_id array<long>, shingle array<long>"
_ROW_SCHEMA = "doc_id long, size long, copies long, anchor long, shared array<long>"

Ids = TypeVar("Ids", Column, np.ndarray)


class IncidenceMatrix(NamedTuple):
    """Per-document metadata and the pruned matrix rows.

    ``documents`` has every ``doc_id``, its ``n_shingles``, the number of documents with the same
    set (``copies``) and their minimum id (``row_id``). Empty sets never count as duplicates.

    ``rows`` has ``doc_id``, ``size`` and ``copies`` for each candidate set, its ``shared``
    shingles ordered from rare to frequent, and an ``anchor`` that near-duplicates tend to share.
    """

    documents: DataFrame
    rows: DataFrame


def build_incidence_matrix(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> IncidenceMatrix:
    """Build the matrix for ``texts``, which must have a unique ``doc_id`` and non-null ``text``."""
    spark = texts.sparkSession
    shingle_stats = materialize_as_parquet(
        texts.mapInArrow(
            partial(_compute_shingle_stats, shingle_words), _SHINGLE_STATS_SCHEMA
        ),
        "shingles",
    )
    documents = materialize_as_parquet(
        _with_duplicate_counts(shingle_stats.where("doc_id IS NOT NULL")),
        "shingle-sets",
    )
    distinct_sets = documents.where("doc_id = row_id AND n_shingles > 0")
    num_entries = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(
        math.ceil(num_entries / ENTRIES_PER_BUCKET), get_shuffle_partitions(spark)
    )
    hot_shingles = spark.sparkContext.broadcast(_collect_hot_shingles(shingle_stats))

    def bucket_by_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, shingles in _iter_shingle_sets(batches, shingle_words):
            yield _pack_by_column(doc_ids, shingles, hot_shingles.value, num_buckets)

    def bucket_by_row(packets: pa.Table) -> pa.Table:
        return pa.table(_pack_by_row(packets, hot_shingles.value, num_buckets))

    def build_rows(packets: pa.Table, set_stats: pa.Table) -> pa.Table:
        return _build_matrix_rows(packets, set_stats.sort_by("doc_id"), threshold)

    distinct_texts = exclude_ids(texts, documents.where("doc_id <> row_id"))
    column_buckets = distinct_texts.mapInArrow(
        bucket_by_column, _PACKET_SCHEMA
    ).groupBy("bucket")
    shared_entries = column_buckets.applyInArrow(
        bucket_by_row, f"{_PACKET_SCHEMA}, level array<byte>"
    )
    bucket = _row_bucket(col("doc_id"), num_buckets).alias("bucket")
    set_stats = distinct_sets.select(bucket, "doc_id", "n_shingles", "copies")
    cogrouped = shared_entries.groupBy("bucket").cogroup(set_stats.groupBy("bucket"))
    return IncidenceMatrix(
        documents,
        materialize_as_parquet(
            cogrouped.applyInArrow(build_rows, _ROW_SCHEMA), "matrix-rows"
        ),
    )


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap that a set of each size needs to reach ``threshold``."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def _with_duplicate_counts(set_stats: DataFrame) -> DataFrame:
    set_stats = set_stats.select("doc_id", "n_shingles", "digest")
    by_digest = set_stats.where("n_shingles > 0").groupBy("digest")
    duplicates = by_digest.agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    ).where("n > 1")
    return salted_join(set_stats, duplicates, ["digest"], "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(n, 1) AS copies",
        "coalesce(first, doc_id) AS row_id",
    )


def _collect_hot_shingles(shingle_stats: DataFrame) -> pa.Table:
    totals = (
        shingle_stats.where("doc_id IS NULL")
        .groupBy("shingle")
        .agg(F.sum("documents").alias("n"))
    )
    hot_shingles = totals.where(col("n") >= HOT_SHINGLE_DOCUMENTS)
    return hot_shingles.orderBy(desc("n"), "shingle").limit(MAX_HOT_SHINGLES).toArrow()


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            shingle_sets = hash_ngrams(
                hash_words(batch["text"][row_slice]), shingle_words
            ).distinct()
            yield batch["doc_id"][row_slice].to_numpy(), RaggedArray(
                shingle_sets.values.view(np.int64), shingle_sets.bounds
            )


def _compute_shingle_stats(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's set size and digest, plus counts of each slice's frequent shingles."""
    for doc_ids, shingle_sets in _iter_shingle_sets(batches, shingle_words):
        digests = [
            xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets.lists()
        ]
        shingles, counts = np.unique(shingle_sets.values, return_counts=True)
        is_frequent = counts >= _MIN_SLICE_FREQUENCY
        tables = [
            pa.table(
                {"doc_id": doc_ids, "n_shingles": shingle_sets.sizes, "digest": digests}
            ),
            pa.table(
                {"shingle": shingles[is_frequent], "documents": counts[is_frequent]}
            ),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _pack_by_column(
    doc_ids: np.ndarray,
    shingle_sets: RaggedArray,
    hot_shingles: pa.Table,
    num_buckets: int,
) -> pa.RecordBatch:
    entry_doc_ids = doc_ids.repeat(shingle_sets.sizes)
    bucket = shingle_sets.values % num_buckets
    is_hot = pc.is_in(shingle_sets.values, hot_shingles["shingle"]).to_numpy(
        zero_copy_only=False
    )
    bucket[is_hot] = _row_bucket(entry_doc_ids[is_hot], num_buckets)
    return _pack_by_bucket(bucket, doc_id=entry_doc_ids, shingle=shingle_sets.values)


def _pack_by_row(
    packets: pa.Table, hot_shingles: pa.Table, num_buckets: int
) -> pa.RecordBatch:
    """Repack the entries of a bucket's shared columns by row. ``level`` grows with frequency."""
    entry_doc_ids, shingles = _unpack_fields(packets, "doc_id", "shingle")
    sorted_shingles = np.sort(shingles)
    repeated, repeat_counts = np.unique(
        sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]],
        return_counts=True,
    )
    # A bucket holds only part of a hot column, so the broadcast list goes first to take precedence.
    columns = np.concatenate([hot_shingles["shingle"].to_numpy(), repeated])
    levels = np.concatenate(
        [_HOT_LEVEL + np.log2(hot_shingles["n"].to_numpy()), np.log2(repeat_counts + 1)]
    )
    column_idx = pc.index_in(shingles, pa.array(columns)).fill_null(-1).to_numpy()
    shared_idx = np.flatnonzero(column_idx >= 0)
    return _pack_by_bucket(
        _row_bucket(entry_doc_ids[shared_idx], num_buckets),
        doc_id=entry_doc_ids[shared_idx],
        shingle=shingles[shared_idx],
        level=levels.astype(np.int8)[column_idx[shared_idx]],
    )


def _build_matrix_rows(
    packets: pa.Table, set_stats: pa.Table, threshold: Fraction
) -> pa.Table:
    entry_doc_ids, shingles, levels = _unpack_fields(
        packets, "doc_id", "shingle", "level"
    )
    row_idx = np.searchsorted(set_stats["doc_id"].to_numpy(), entry_doc_ids)
    lengths = np.bincount(row_idx, minlength=set_stats.num_rows)
    is_candidate = lengths >= min_required_overlap(
        set_stats["n_shingles"].to_numpy(), threshold
    )
    entry_idx = np.flatnonzero(is_candidate[row_idx])
    entry_idx = entry_idx[
        np.lexsort((shingles[entry_idx], levels[entry_idx], row_idx[entry_idx]))
    ]
    shingles = shingles[entry_idx]
    levels = levels[entry_idx]
    lengths = lengths[is_candidate]
    offsets = np.concatenate([[0], np.cumsum(lengths)])

    # Shingles near a row's median frequency identify its near-duplicate group, whereas rarer
    # ones come from edits and more frequent ones from boilerplate.
    is_near_median = (
        np.abs(levels - levels[offsets[:-1] + lengths // 2].repeat(lengths)) <= 1
    )
    anchor_candidates = np.where(is_near_median, shingles, np.iinfo(np.int64).max)
    set_stats = set_stats.filter(is_candidate)
    return pa.table(
        {
            "doc_id": set_stats["doc_id"],
            "size": set_stats["n_shingles"],
            "copies": set_stats["copies"],
            "anchor": np.minimum.reduceat(anchor_candidates, offsets[:-1]),
            "shared": pa.ListArray.from_arrays(offsets, shingles),
        }
    )


def _row_bucket(doc_ids: Ids, num_buckets: int) -> Ids:
    """Hash ids to buckets with one Park-Miller step. Spark and NumPy give identical results."""
    modulus, multiplier = 2**31 - 1, 48271
    return (doc_ids % modulus + modulus) * multiplier % modulus % num_buckets


def _pack_by_bucket(bucket: np.ndarray, **fields: np.ndarray) -> pa.RecordBatch:
    """Group entries into one row per bucket, with a list column for each field."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    offsets = np.append(starts, len(order))
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, field[order])
        for name, field in fields.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]], **list_columns})


def _unpack_fields(packets: pa.Table, *fields: str) -> list[np.ndarray]:
    return [pc.list_flatten(packets[name]).to_numpy() for name in fields]
