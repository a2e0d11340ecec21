"""Test the quality classifier on held-out documents."""

import random
import zlib

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    random_text,
    table,
    texts_by_id,
    random_words,
)
from tillcast.llm import queries
from tillcast.llm.quality import fit_quality_model, score_quality
from tillcast.llm.text_profile import PROFILE_METRICS, text_profile


def is_junk(doc_id):
    return doc_id % 10 < 3


def make_synthetic_text(doc_id):
    # Junk documents are prose that is deliberately corrupted for the test.
    words = random_words(
        random.Random(doc_id).randint(30, 300), doc_id, vocabulary=3000
    )
    junk_variants = [
        " ### ".join(words),
        " ".join(words[:3] * 30),
        "!! ".join(words).upper(),
    ]
    return junk_variants[doc_id % 10] if is_junk(doc_id) else " ".join(words)


CORPUS = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(3000)]
TRUSTED = [(doc_id,) for doc_id in range(0, 3000, 3) if not is_junk(doc_id)]


def collect_scores(spark, docs, trusted, **options):
    scores_df = score_quality(
        table(spark, docs), table(spark, trusted, "doc_id long"), **options
    )
    return {doc_id: row.score for doc_id, row in collect_by_id(scores_df).items()}


def test_detects_junk_without_negative_labels_or_holdout_leakage(spark):
    options = {"held_out": col("doc_id") >= 2000, "max_training_rows": 1000}
    scores = collect_scores(spark, CORPUS, TRUSTED, **options)
    assert sum((scores[n] < 0.3) == is_junk(n) for n in range(2000, 3000)) >= 990
    noisy_trusted = TRUSTED + [(n,) for n in range(2000, 3000)]
    assert collect_scores(
        spark, CORPUS[::-1], noisy_trusted, **options
    ) == pytest.approx(scores)


def test_prior_matches_fraction_of_clean_documents(spark):
    profiles_df = table(spark, CORPUS).select(
        "doc_id", text_profile("text").alias("profile")
    )
    positives_df = profiles_df.where("doc_id % 3 = 0 AND doc_id % 10 >= 3")
    assert fit_quality_model(positives_df, profiles_df).prior == pytest.approx(
        0.7, abs=0.03
    )


def test_text_profile_computes_metrics_over_full_text(spark):
    docs_df = table(spark, [(1, "Go go GO, é 7#\nend\nend"), (2, None), (3, "x")])
    profiles = collect_by_id(docs_df.select("doc_id", text_profile("text")))
    metrics = dict(zip(PROFILE_METRICS, profiles[1][1]))
    counts = {"letters": 13, "capitals": 3, "digits": 1, "symbols": 1, "line_breaks": 2}
    assert {name: metrics[name] * (22 + 20) for name in counts} == pytest.approx(counts)
    assert (metrics["stutters"], metrics["top_word"]) == pytest.approx((2 / 11, 1 / 11))
    assert metrics["repeated_lines"] == pytest.approx(1 / 7)


def test_scores_edge_case_rows(spark):
    clean_prefix = random_text(20_000, 0, vocabulary=3000)
    docs = [
        *CORPUS[:600],
        *EDGE_CASE_DOCS,
        (5000, clean_prefix + " $$$" * 200_000),
        (5001, CORPUS[5][1]),
    ]
    scores = collect_scores(spark, docs, [*TRUSTED, *TRUSTED, (None,)])
    assert scores.keys() == texts_by_id(docs).keys()
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[-7], scores[5001]) == (scores[-6], scores[5])
    assert scores[5000] < 0.3


def test_scores_default_to_half_without_training_data(spark):
    assert collect_scores(spark, CORPUS[:2], []) == {0: 0.5, 1: 0.5}
    assert collect_scores(spark, [], TRUSTED) == {}


def test_quality_scores_are_accurate_on_held_out_labels(spark, data_dir, database):
    result_df = queries.quality_scores(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    rows_by_id = collect_by_id(result_df)
    assert [(len(rows_by_id),)] == database.sql(
        "SELECT count(*) FROM documents"
    ).fetchall()
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    labels = database.sql(
        "SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL"
    ).fetchall()
    is_correct = [
        rows_by_id[n].predicted == label
        for n, label in labels
        if rows_by_id[n].held_out
    ]
    assert is_correct.count(False) <= 2 + len(is_correct) // 100
