"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    lowercase_ascii,
    random_text,
    table,
    texts_by_id,
    random_words,
)
from tests.support.compare import assert_rows_equal, assert_table_equal
from tillcast.llm import queries, sql
from tillcast.llm.decontamination import benchmark_overlap

ITEMS_SCHEMA = "item_id long, text string"


def reference_overlap(docs, items):
    def tokenize(text):
        return tuple(re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text)))

    item_ids_by_window = defaultdict(set)
    for item_id, item in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(item) - 12, min(len(item), 1))):
            item_ids_by_window[item[start : start + 13]].add(item_id)
    for doc_id, text in texts_by_id(docs).items():
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for length in set(map(len, item_ids_by_window)):
            for start in range(len(tokens) - length + 1):
                if (window := tokens[start : start + length]) in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window] - {None}
        starts, ends = (
            [
                pos
                for pos in sorted(matched_positions)
                if pos + step not in matched_positions
            ]
            for step in (-1, 1)
        )
        spans = [{"start": start, "end": end + 1} for start, end in zip(starts, ends)]
        yield doc_id, len(tokens), len(matched_positions), spans, sorted(
            matched_ids
        ), 0 < len(matched_positions) >= len(tokens) / 20


@pytest.mark.parametrize("gram_words", [1, 5, 13])
def test_finds_all_matching_windows_with_tied_hashes(spark, gram_words):
    rng = random.Random(gram_words)
    items = [
        (n, random_text(rng.randint(8, 30), f"item {n}", vocabulary=2))
        for n in range(25)
    ]
    items.append((25, "w0 " * 20))
    docs = [(n, random_text(rng.randint(1, 200), n, vocabulary=2)) for n in range(150)]
    docs.append((150, "w0 " * 100))
    actual = benchmark_overlap(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), gram_words=gram_words
    )
    assert_rows_equal(actual, reference_overlap(docs, items))


def test_handles_varied_item_lengths_and_edge_case_rows(spark):
    items = [(length, random_text(length, f"item {length}")) for length in range(20)]
    items += [
        (5, "Second, TEXT!"),
        (None, "repeated row"),
        (30, None),
        (31, "ünïcode 😀"),
        items[9],
    ]
    docs = list(EDGE_CASE_DOCS)
    for n, (_, item) in enumerate(items[:20]):
        truncated_item = " ".join(item.split()[:-1])
        docs += [
            (100 + n, item),
            (
                200 + n,
                f"{random_text(n, n)} {item.upper().replace(' ', '_-')}; {random_text(3, -n)} {item}",
            ),
            (300 + n, f"{random_text(30, n)} {truncated_item}"),
        ]
    actual = benchmark_overlap(table(spark, docs), table(spark, items, ITEMS_SCHEMA))
    assert_rows_equal(actual, reference_overlap(docs, items))


def test_flags_five_percent_overlap_and_scans_long_texts_in_full(spark):
    item = random_words(13, "item")
    docs = [(n, " ".join(random_words(n, n) + item)) for n in (247, 248, 200_000)]
    actual = collect_by_id(
        benchmark_overlap(
            table(spark, docs), table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
        )
    )
    assert [actual[n].contaminated for n in (247, 248, 200_000)] == [True, False, False]
    assert actual[200_000].spans == [(200_000, 200_013)]


def test_handles_empty_inputs(spark):
    docs = [(1, "some words")]
    items = [(1, "some words")]
    assert (
        benchmark_overlap(table(spark, []), table(spark, items, ITEMS_SCHEMA)).count()
        == 0
    )
    actual = benchmark_overlap(table(spark, docs), table(spark, [], ITEMS_SCHEMA))
    assert_rows_equal(actual, [(1, 2, 0, [], [], False)])


def test_query_matches_reference_sql(spark, data_dir, database):
    expected = database.sql(sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    assert_table_equal(queries.benchmark_contamination(spark, data_dir), expected)
