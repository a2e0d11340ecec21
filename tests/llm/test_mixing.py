"""Test mixing against reference budgets (iterative redistribution) and draws (full leaf sort)."""

import hashlib
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import random_text, table
from tests.support.compare import assert_rows_equal
from tillcast.llm import queries, recipe
from tillcast.llm.mixing import Level, mix_sources

SIZED_DOCS_SCHEMA = (
    "doc_id long, domain string, lang string, source string, tokens long"
)
LEVELS = (
    Level("domain", {"web": 1, "books": 3, "spam": 0}),
    Level("lang", {"en": 2, ("web", "en"): 0.5}),
    Level("source", {"a": 4}),
)


def reference_budgets(capacities, levels, budget, parent=()):
    """Allocate the budget by weight, capping children at capacity and redistributing the excess."""
    depth = len(parent)
    if depth == len(levels):
        return {parent: budget}
    level, child_caps = levels[depth], Counter()
    for path, capacity in capacities.items():
        if path[:depth] == parent:
            child_caps[path[: depth + 1]] += capacity
    weights = {
        n: level.weights.get(n, level.weights.get(n[-1], level.default))
        for n in child_caps
    }
    allocated, pending = {}, {node for node in child_caps if weights[node]}
    while pending:
        rate = (budget - sum(allocated.values())) / sum(
            weights[node] for node in pending
        )
        resolved = {
            node for node in pending if child_caps[node] <= rate * weights[node]
        } or pending
        allocated |= {
            node: min(child_caps[node], rate * weights[node]) for node in resolved
        }
        pending = pending - resolved
    subtree_budgets = (
        reference_budgets(capacities, levels, share, node)
        for node, share in allocated.items()
    )
    return {path: share for shares in subtree_budgets for path, share in shares.items()}


def reference_draws(token_counts, path, budget, seed):
    offset = 0
    for epoch in itertools.count():
        sort_keys = {
            n: hashlib.md5(f"{seed}:{epoch}:{n}".encode()).digest()
            for n in token_counts
        }
        for doc_id in sorted(token_counts, key=sort_keys.get):
            if offset >= budget:
                return
            taken_tokens = min(token_counts[doc_id], budget - offset)
            yield doc_id, list(path), epoch, offset, token_counts[doc_id], taken_tokens
            offset += token_counts[doc_id]


def collect_budgets(mixture):
    return {tuple(leaf.path): leaf.budget for leaf in mixture.leaves.collect()}


def test_budgets_and_draws_match_reference(spark):
    rng = random.Random(0)
    leaves = defaultdict(dict)
    rows = []
    for doc_id in range(1500):
        options = (["web", "web", "books", "spam", None], ["en", "de", None], "abbbbc")
        path = (
            ("web", "en", "b") if doc_id % 3 == 0 else tuple(map(rng.choice, options))
        )
        leaves[path][doc_id] = rng.choice([1, 10, 10, 500])
        rows.append((doc_id, *path, leaves[path][doc_id]))
    docs_df = table(spark, rows, SIZED_DOCS_SCHEMA).repartition(5)
    mixture = mix_sources(
        docs_df, LEVELS, 100_000, max_epochs=2.5, seed=7, tokens=col("tokens")
    )

    budgets = collect_budgets(mixture)
    capacities = {
        path: int(2.5 * sum(sizes.values())) for path, sizes in leaves.items()
    }
    expected = dict.fromkeys(leaves, 0) | reference_budgets(capacities, LEVELS, 100_000)
    assert budgets == pytest.approx(expected, abs=3)
    assert sum(budgets.values()) == 100_000
    assert (
        0 < sum(budgets[path] == capacities[path] for path in leaves) < len(leaves) / 2
    )
    expected_draws = (
        reference_draws(sizes, path, budgets[path], 7) for path, sizes in leaves.items()
    )
    assert_rows_equal(mixture.draws, itertools.chain(*expected_draws))


@pytest.mark.parametrize(
    ("total", "wanted"),
    [
        (400, [10, 90, 100, 200]),
        (800, [10, 100, 290, 400]),
        (1200, [10, 100, 300, 790]),
    ],
)
def test_shortfall_is_redistributed_to_siblings_first(spark, total, wanted):
    rows = [
        (1, "web", "en", "a", 10),
        (2, "web", "en", "b", 100),
        (3, "web", "de", "a", 300),
        (4, "books", "en", "a", 1000),
    ]
    levels = [Level(name) for name in ("domain", "lang", "source")]
    mixture = mix_sources(
        table(spark, rows, SIZED_DOCS_SCHEMA), levels, total, tokens=col("tokens")
    )
    budgets = collect_budgets(mixture)
    assert [budgets[row[1:4]] for row in rows] == wanted


def test_handles_edge_case_rows_and_budget_exceeding_capacity(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "two words", None),
        (3, "two words", None),
        (None, "no id", "a"),
        (4, random_text(100_000, 0), "a"),
    ]
    schema = "doc_id long, text string, source string"
    levels = [Level("source")]
    draws_df = mix_sources(table(spark, rows, schema), levels, 10**15).draws
    assert_rows_equal(
        draws_df, [(3, [None], 0, 0, 2, 2), (4, ["a"], 0, 0, 100_000, 100_000)]
    )
    assert mix_sources(table(spark, [], schema), levels).draws.count() == 0


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        Level("lang", {"en": -1})


def test_source_mixture_matches_reference_budgets(spark, data_dir, database):
    domains = {
        source: name
        for name, sources in recipe.DOMAIN_SOURCES.items()
        for source in sources
    }
    token_counts, taken_tokens = Counter(), Counter()
    for text, lang, source in database.sql(
        "SELECT text, lang, source FROM documents"
    ).fetchall():
        token_counts[domains.get(source, "web"), lang, source] += len(
            (text or "").encode().split()
        )
    for row in queries.source_mixture(spark, data_dir).collect():
        taken_tokens[row.domain, row.lang, row.source] += row.taken_tokens
    capacities = {
        path: recipe.MAX_EPOCHS * count for path, count in token_counts.items() if count
    }
    assert taken_tokens == pytest.approx(
        reference_budgets(capacities, recipe.MIXTURE, token_counts.total()), abs=3
    )
    assert taken_tokens.total() == token_counts.total()
