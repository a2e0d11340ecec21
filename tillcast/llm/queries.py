"""Queries that apply the operators to the standard text tables, given ``(spark, data_dir)``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.llm.chat import format_chats, parse_turns, extract_loss_text
from tillcast.llm.decontamination import benchmark_overlap
from tillcast.llm.exact_dedup import exact_duplicates
from tillcast.llm.jaccard import jaccard_classes
from tillcast.llm.line_dedup import drop_site_boilerplate
from tillcast.llm.recipe import (
    MIN_QUALITY,
    sample_mixture,
    is_held_out,
    score_documents,
)
from tillcast.llm.secret_scan import STRONG_DETECTORS, WEAK_DETECTORS, scan_secrets
from tillcast.llm.web import extract_visible_text
from tillcast.sources.tables import read_table


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    scores = score_documents(*tables)
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring ASCII case."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count.

    Documents are linked if their four-word shingles have at least 85% Jaccard similarity.
    """
    docs = read_table(spark, data_dir, "documents")
    return jaccard_classes(docs, shingle_words=4, threshold=0.85)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential ``spans``, with counts and a digest of strong findings.

    A strong finding spans the full match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    strong_kinds = [detector.kind for detector in STRONG_DETECTORS]
    whole_match_detectors = [
        replace(detector, whole_match=True) for detector in STRONG_DETECTORS
    ]
    return scan_secrets(
        read_table(spark, data_dir, "documents"),
        [*whole_match_detectors, *WEAK_DETECTORS],
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return benchmark_overlap(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents sampled by the standard recipe, with their epochs and token offsets."""
    return sample_mixture(read_table(spark, data_dir, "documents"))


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text with site boilerplate removed."""
    pages = read_table(spark, data_dir, "pages")
    return drop_site_boilerplate(
        pages.select("page_id", "url", extract_visible_text("html").alias("text"))
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return sizes and digests of the re-parsed turns and loss text."""
    transcript = col("text")
    parsed_cols = evaluate_once(
        turns=parse_turns(transcript),
        trained=extract_loss_text(transcript, col("loss_spans")),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    chats = format_chats(turns).select("conv_id", "n_messages", "text", parsed_cols)
    return chats.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(transcript).cast("long").alias("formatted_chars"),
        "n_messages",
    )
