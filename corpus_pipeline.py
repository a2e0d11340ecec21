"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the standard tables, and runs
on the full output of the previous stage. All but the last return the columns of ``documents``.

Every stage ignores extra columns, drops rows with a null ``doc_id``, and deduplicates by
``doc_id``, keeping the greatest row. Null text is treated as empty but stays null in the output.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.llm.decontamination import benchmark_overlap
from tillcast.llm.exact_dedup import exact_duplicates
from tillcast.llm.jaccard import jaccard_classes
from tillcast.llm.joins import deduplicate_by_id, exclude_ids
from tillcast.llm.recipe import MIN_QUALITY, sample_mixture, score_documents
from tillcast.runtime import materialize_as_parquet
from tillcast.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality classifier score is below ``MIN_QUALITY``."""
    scores = score_documents(docs, read_table(spark, sf_dir, "labels"))
    return _exclude_documents(docs, scores.where(col("score") < MIN_QUALITY))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the largest ID in each group."""
    return _exclude_documents(docs, exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    clusters = jaccard_classes(docs, shingle_words=5, threshold=0.8)
    return _exclude_documents(docs, clusters.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    overlap = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_documents(docs, overlap.where("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document and epoch sampled by the recipe, with its position."""
    docs = _deduplicate_documents(docs)
    return docs.join(sample_mixture(docs).drop("lang", "source"), "doc_id")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_id(docs.select(DOCUMENT_COLUMNS))


def _exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    return exclude_ids(
        _deduplicate_documents(docs),
        materialize_as_parquet(excluded.select("doc_id"), "dropped"),
    )
