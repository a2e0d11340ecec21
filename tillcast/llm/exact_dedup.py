"""Incremental exact deduplication for a corpus that grows in batches.

Each completed batch becomes an immutable snapshot: the digests of the texts it added, plus binary
fuse filters over them. A new batch is first grouped by digest. Its distinct digests are then
tested against the filters, so only likely duplicates are looked up in a snapshot. Texts with
matching digests are compared byte by byte, so a hash collision never merges different texts.

Texts are equal if they are identical after lowercasing A-Z.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    sequence,
    sha2,
    substring,
)

from tillcast.llm.expressions import ascii_lower
from tillcast.llm.fuse_filter import FuseFilter
from tillcast.llm.joins import salted_join, prepare_texts, join_on_ids
from tillcast.runtime import (
    new_scratch_path,
    register_module_by_value,
    materialize_as_parquet,
)

register_module_by_value(__name__)

DIGESTS_PER_FILTER = 500_000
_DIGEST_HEX_DIGITS = 15
_ENTRY_SCHEMA = "digest long, doc_id long"
_FILTER_SCHEMA = "shard long, shards long, seed long, segment_length long, slots binary"


@dataclass(frozen=True)
class Snapshot:
    """A folder written by :func:`seal_snapshot`, and the ``docs`` that hold its texts."""

    folder: str
    docs: DataFrame

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter the distinct ``digests`` to those that may be in the snapshot.

        There are no false negatives, and the false positive rate is 1/256. Filters are not
        broadcast. Each is replicated only to the tasks that probe its shard, using enough tasks
        that each handles about ``DIGESTS_PER_FILTER`` digests.
        """
        filters = self._read("filters", _FILTER_SCHEMA)
        if (layout := filters.select("shards").first()) is None:
            return digests.select("digest").limit(0)
        num_tasks = layout.shards * _num_shards(digests.count() / layout.shards)
        shard_task_ids = sequence("shard", lit(num_tasks - 1), "shards")
        task_digests = digests.select(
            "digest", pmod("digest", lit(num_tasks)).alias("task")
        )
        task_filters = filters.withColumn("task", explode(shard_task_ids))
        cogrouped = task_digests.groupBy("task").cogroup(task_filters.groupBy("task"))
        return cogrouped.applyInArrow(_filter_candidate_digests, "digest long")

    def look_up(self, digests: DataFrame) -> DataFrame:
        """Return ``digest`` and ``doc_id`` for the snapshot documents matching ``digests``."""
        return self._read("entries", _ENTRY_SCHEMA).join(self.screen(digests), "digest")

    def _read(self, table: str, columns: str) -> DataFrame:
        return self.docs.sparkSession.read.schema(columns).parquet(
            f"{self.folder}/{table}"
        )


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by text and mark the largest id per group as kept.

    The input is split into ``batches`` id ranges, processed highest first, and each is resolved
    against the snapshots of earlier batches. The batch count does not affect the result. Returns
    one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Null texts are treated as empty strings, and texts are compared in full regardless of length.
    Rows with a null id are dropped, and duplicate ids keep the greatest text. Empty input returns
    no rows.
    """
    if batches < 1:
        raise ValueError(f"There must be at least one batch, not {batches}.")
    texts = prepare_texts(docs)
    snapshots = []
    resolved = []
    *earlier_batches, last_batch = (
        texts.where(in_range) for in_range in _id_ranges(texts, batches)
    )
    for batch in earlier_batches:
        resolved.append(_resolve(batch, snapshots))
        folder = new_scratch_path(docs.sparkSession, "snapshot")
        snapshots.append(seal_snapshot(batch, resolved[-1], folder))
    members = reduce(DataFrame.unionByName, resolved, _resolve(last_batch, snapshots))
    duplicate_counts = members.where("doc_id <> keep_id").groupBy("keep_id").count()
    return salted_join(
        members, duplicate_counts, ["keep_id"], "doc_id", "left"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "coalesce(count, 0) + 1 AS group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
    )


def resolve_batch(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` and ``text_sha256`` for each document in a batch of new ids.

    ``keep_id`` is the id of the snapshot document with the same text, falling back to the batch's
    largest id with that text. Nulls and duplicate ids are handled as in :func:`exact_duplicates`.
    """
    return _resolve(prepare_texts(batch), snapshots)


def seal_snapshot(batch: DataFrame, resolved: DataFrame, folder: str) -> Snapshot:
    """Write a snapshot of the new texts in a ``resolved`` batch. ``folder`` must be new."""
    entries = resolved.where("doc_id = keep_id").select(_digest(), "doc_id")
    num_shards = max(
        _num_shards(entries.count()), batch.sparkSession.sparkContext.defaultParallelism
    )

    def build_filter(key: tuple, shard: pa.Table) -> pa.Table:
        fields = asdict(FuseFilter.of(shard["digest"].to_numpy()))
        return pa.Table.from_pylist(
            [{"shard": key[0].as_py(), "shards": num_shards, **fields}]
        )

    entries.write.parquet(f"{folder}/entries")
    sharded_digests = entries.select(
        "digest", pmod("digest", lit(num_shards)).alias("shard")
    )
    filters = sharded_digests.groupBy("shard").applyInArrow(
        build_filter, _FILTER_SCHEMA
    )
    filters.write.parquet(f"{folder}/filters")
    return Snapshot(folder, batch)


def _resolve(texts: DataFrame, snapshots: Sequence[Snapshot]) -> DataFrame:
    hashed = texts.select("doc_id", sha2(_normalized_text(), 256).alias("text_sha256"))
    hashed = materialize_as_parquet(hashed, "digests").select("*", _digest())
    groups = hashed.groupBy("digest").agg(
        F.max("doc_id").alias("newest"), count("*").alias("n")
    )
    groups = materialize_as_parquet(groups, "digest-groups")
    snapshot_matches = [
        materialize_as_parquet(snapshot.look_up(groups), "known-digests")
        for snapshot in snapshots
    ]

    keep_candidates = [
        groups.where("n > 1").select("digest", "newest", _null_id().alias("sealed"))
    ]
    keep_candidates += [
        entries.select("digest", _null_id(), "doc_id") for entries in snapshot_matches
    ]
    keep_ids = (
        reduce(DataFrame.union, keep_candidates).groupBy("digest").agg(_keep_id_agg())
    )
    members = materialize_as_parquet(
        salted_join(hashed, keep_ids, ["digest"], "doc_id", "left"), "copies"
    )

    candidate_docs = join_on_ids(
        texts, members.where("keep_id IS NOT NULL").select("doc_id", "digest")
    )
    snapshot_docs = [
        join_on_ids(
            snapshot.docs.selectExpr("bigint(doc_id) AS doc_id", "text"), entries
        )
        for snapshot, entries in zip(snapshots, snapshot_matches)
    ]
    verified = _resolve_hash_collisions(members, candidate_docs, snapshot_docs)
    return verified.selectExpr(
        "doc_id", "coalesce(keep_id, doc_id) AS keep_id", "text_sha256"
    )


def _resolve_hash_collisions(
    members: DataFrame, candidate_docs: DataFrame, snapshot_docs: Sequence[DataFrame]
) -> DataFrame:
    """Compare texts that share a digest and assign each distinct text its own ``keep_id``.

    Equal texts are combined map-side, so a large group shuffles only one copy per task.
    """
    text = _normalized_text().alias("text")
    batch_texts = candidate_docs.select(
        "digest", text, col("doc_id").alias("newest"), _null_id().alias("sealed")
    )
    snapshot_texts = [
        df.select("digest", text, _null_id(), "doc_id") for df in snapshot_docs
    ]
    variants = (
        reduce(DataFrame.union, snapshot_texts, batch_texts)
        .groupBy("digest", "text")
        .agg(_keep_id_agg())
    )
    variant_count = count("*").over(Window.partitionBy("digest"))
    collisions = materialize_as_parquet(
        variants.withColumn("n", variant_count).where("n > 1").drop("n"), "collisions"
    )
    if collisions.isEmpty():
        return members
    corrected = salted_join(batch_texts, collisions, ["digest", "text"], "newest")
    corrected = corrected.selectExpr("newest AS doc_id", "keep_id AS corrected_id")
    keep_id = coalesce("corrected_id", "keep_id")
    return members.join(corrected, "doc_id", "left").withColumn("keep_id", keep_id)


def _filter_candidate_digests(digests: pa.Table, filters: pa.Table) -> pa.Table:
    digests = digests.select(["digest"])
    if not filters.num_rows:
        return digests.slice(0, 0)
    (fields,) = filters.select(["seed", "segment_length", "slots"]).to_pylist()
    return digests.filter(
        FuseFilter(**fields).may_contain(digests["digest"].to_numpy())
    )


def _id_ranges(texts: DataFrame, batches: int) -> list[Column]:
    """Return predicates that split the ids into ranges of roughly equal size, highest first."""
    fractions = [i / batches for i in range(batches)]
    quantiles = texts.agg(percentile_approx("doc_id", fractions, 1000)).first()[0] or []
    above_cutoffs = [
        col("doc_id") > cutoff for cutoff in sorted(set(quantiles[1:]), reverse=True)
    ]
    return [
        ~higher & lower
        for higher, lower in pairwise([lit(False), *above_cutoffs, lit(True)])
    ]


def _num_shards(digests: float) -> int:
    return max(math.ceil(digests / DIGESTS_PER_FILTER), 1)


def _normalized_text() -> Column:
    return ascii_lower(coalesce("text", lit("")))


def _digest() -> Column:
    hex_prefix = substring("text_sha256", 1, _DIGEST_HEX_DIGITS)
    return conv(hex_prefix, 16, 10).cast("long").alias("digest")


def _keep_id_agg() -> Column:
    """Aggregate ``keep_id``. Snapshots are immutable, so their ids take priority over batch ids."""
    return coalesce(F.max("sealed"), F.max("newest")).alias("keep_id")


def _null_id() -> Column:
    return lit(None).cast("long")
