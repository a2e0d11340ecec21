"""Test exact deduplication, snapshots and their fuse filters."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    lowercase_ascii,
    random_text,
    table,
    texts_by_id,
)
from tests.support.compare import assert_rows_equal, assert_table_equal
from tillcast.llm import exact_dedup, queries, sql
from tillcast.llm.exact_dedup import (
    Snapshot,
    exact_duplicates,
    resolve_batch,
    seal_snapshot,
)
from tillcast.llm.fuse_filter import FuseFilter

LONG_TEXT = random_text(100_000, seed=1)
ROWS = [
    *EDGE_CASE_DOCS,
    *(
        (n, "The Dominant text" if n % 3 == 0 else f"text {n % 170}")
        for n in range(600)
    ),
    (1000, "THE DOMINANT TEXT"),
    (1001, "the dominant text "),
    (1002, LONG_TEXT),
    (1003, LONG_TEXT.upper()),
    (1004, LONG_TEXT + "."),
]


def reference_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        groups[lowercase_ascii(text)].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    keys = np.random.default_rng(count).integers(-(2**63), 2**63 - 1, count + 100_000)
    members, non_members = keys[:count], keys[count:]
    fuse_filter = FuseFilter.of(np.concatenate([members, members]))
    assert fuse_filter.may_contain(members).all()
    assert fuse_filter.may_contain(non_members).mean() < 0.006
    assert fuse_filter == FuseFilter.of(members[::-1])
    assert count < 200_000 or len(fuse_filter.slots) < 1.2 * count


@pytest.mark.parametrize("batches", [1, 3])
def test_groups_match_reference_regardless_of_batch_count(spark, batches):
    assert_rows_equal(
        exact_duplicates(table(spark, ROWS), batches), reference_groups(ROWS)
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_DIGEST_HEX_DIGITS", 2)
    assert_rows_equal(exact_duplicates(table(spark, ROWS)), reference_groups(ROWS))


def test_snapshot_is_immutable_and_takes_precedence_over_later_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_FILTER", 100)
    first_batch = table(spark, [(n, f"old {n}") for n in range(300)])
    snapshot_dir = str(tmp_path / "first")
    resolved = resolve_batch(first_batch)
    seal_snapshot(first_batch, resolved, snapshot_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        seal_snapshot(first_batch, resolved, snapshot_dir)

    snapshot = Snapshot(snapshot_dir, first_batch)
    assert snapshot.screen(spark.range(5000).toDF("digest")).count() < 50
    new_rows = [
        (500, "OLD 7"),
        (501, "old 7"),
        (502, "new"),
        (503, "New"),
        (504, "other"),
    ]
    actual = resolve_batch(table(spark, new_rows), [snapshot]).select(
        "doc_id", "keep_id"
    )
    assert_rows_equal(actual, [(500, 7), (501, 7), (502, 503), (503, 503), (504, 504)])


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicates(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir, database):
    expected = database.sql(sql.EXACT_DUPLICATE_GROUPS).to_arrow_table()
    assert_table_equal(queries.exact_duplicate_groups(spark, data_dir), expected)
