"""Test the Jaccard similarity join and connected components against an all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    lowercase_ascii,
    random_text,
    table,
    texts_by_id,
    random_words,
)
from tests.support.compare import assert_rows_equal, assert_table_equal
from tillcast.llm import incidence, jaccard, queries, sql
from tillcast.llm.components import connected_components
from tillcast.llm.jaccard import jaccard_classes


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_classes(rows, shingle_words, threshold):
    def build_shingles(text):
        tokens = lowercase_ascii(text).encode().split()
        starts = range(max(len(tokens) - shingle_words + 1, min(len(tokens), 1)))
        return {tuple(tokens[start : start + shingle_words]) for start in starts}

    def is_similar(a, b):
        overlap = len(a & b)
        return overlap and Fraction(overlap, len(a) + len(b) - overlap) >= Fraction(
            str(threshold)
        )

    shingles = {
        doc_id: build_shingles(text) for doc_id, text in texts_by_id(rows).items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if is_similar(shingles[a], shingles[b])
    ]
    component_ids = reference_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def make_near_duplicate_corpus(seed):
    """Generate edited copies, overlapping excerpts, shared boilerplate and coincidental matches."""
    rng = random.Random(seed)

    def apply_random_edits(original, n_edits):
        words = list(original)
        for _ in range(n_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(
                rng.randint(0, 1), rng.random()
            )
        return " ".join(words)

    cluster_specs = [(120, 150), (8, 10), (30, 20), (60, 20), (400, 20)]
    texts = [
        apply_random_edits(
            random_words(length, length), rng.randint(0, 1 + length // 40)
        )
        for length, n_copies in cluster_specs
        for _ in range(n_copies)
    ]
    source_words = random_words(400, "story")
    boilerplate = random_text(60, "banner")
    texts += [" ".join(source_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{boilerplate} {random_text(rng.randint(0, 25), n)}" for n in range(40)]
    texts += [random_text(rng.randint(1, 30), n, vocabulary=2) for n in range(60)]
    texts += [text.upper().replace(" ", "\n\x0b ") for text in rng.sample(texts, 15)]
    return list(zip(rng.sample(range(10**12), len(texts)), texts)) + EDGE_CASE_DOCS


@pytest.mark.parametrize(("length", "threshold"), [(5, 0.8), (4, 0.85), (2, 0.5)])
def test_finds_all_similar_pairs_across_small_blocks(
    spark, monkeypatch, length, threshold
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 8)
    monkeypatch.setattr(incidence, "HOT_SHINGLE_DOCUMENTS", 30)
    monkeypatch.setattr(incidence, "MAX_HOT_SHINGLES", 100)
    rows = make_near_duplicate_corpus(seed=length)
    actual = jaccard_classes(table(spark, rows).repartition(3), length, threshold)
    assert_rows_equal(actual, reference_classes(rows, length, threshold))


def make_single_edit_copies(original, n_copies, seed):
    """Generate copies that each replace one word with a unique token, cycling through positions."""
    positions = (n % len(original) for n in range(n_copies))
    return [
        " ".join([*original[:pos], f"{seed}{n}", *original[pos + 1 :]])
        for n, pos in enumerate(positions)
    ]


@pytest.fixture
def products(monkeypatch):
    """Record the number of block pairs multiplied by each join."""
    pair_counts = []
    original_with_rows = jaccard._with_rows

    def with_rows_spy(pairs, blocks):
        pair_counts.append(pairs.count())
        return original_with_rows(pairs, blocks)

    monkeypatch.setattr(jaccard, "_with_rows", with_rows_spy)
    return pair_counts


def test_large_near_duplicate_clique_skips_block_multiplication(spark, products):
    rows = list(
        enumerate(make_single_edit_copies(random_words(150, "page"), 3000, "edit"))
    )
    actual = jaccard_classes(table(spark, rows))
    assert_rows_equal(actual, [(doc_id, 146, 0, 2999) for doc_id, _ in rows])
    assert products == [0]


def test_links_cliques_to_each_other_and_to_non_clique_documents(
    spark, monkeypatch, products
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 8)
    source_words = random_words(200, "story")
    # With two edits, similarity equals the threshold at 94 words and falls below it at 93.
    excerpts = [source_words[start : start + 94] for start in range(0, 100, 8)] + [
        random_words(93, "short")
    ]
    texts = [
        text
        for n, excerpt in enumerate(excerpts)
        for text in make_single_edit_copies(excerpt, 25, f"e{n}x")
    ]
    texts += texts[::20]
    rows = list(zip(random.Random(0).sample(range(10**6), len(texts)), texts))
    assert_rows_equal(
        jaccard_classes(table(spark, rows)), reference_classes(rows, 5, 0.8)
    )
    assert products[0] > 0


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    short_doc = random_words(14, "short")
    long_doc = random_words(150_000, "long")
    rows = [
        (1, " ".join(short_doc)),
        (2, " ".join(short_doc[:12])),
        (3, " ".join(short_doc[3:])),
        (4, " ".join(long_doc)),
        (5, " ".join(long_doc[:140_000] + random_words(10_000, "end"))),
        (6, " ".join(long_doc[:120_000] + random_words(30_000, "other end"))),
    ]
    actual = jaccard_classes(table(spark, rows))
    assert_rows_equal(actual, reference_classes(rows, 5, 0.8))
    assert [row.component_id for row in actual.orderBy("doc_id").collect()] == [
        1,
        1,
        3,
        4,
        4,
        6,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ")]])
def test_empty_or_blank_input_has_no_similar_pairs(spark, rows):
    assert_rows_equal(
        jaccard_classes(table(spark, rows)), [(n, 0, n, 0) for n, _ in rows]
    )


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(1000), 100)
    edges = [
        *pairwise(chain),
        *((5000, n) for n in range(2000, 2400)),
        (7000, 7001),
        (7001, 7000),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        table(spark, edges, "a long, b long").select("a", "b")
    )
    assert_rows_equal(actual, expected.items())


def test_query_matches_reference_sql(spark, data_dir, database):
    expected = database.sql(sql.NEAR_DUPLICATE_CLASSES).to_arrow_table()
    assert_table_equal(queries.near_duplicate_classes(spark, data_dir), expected)
