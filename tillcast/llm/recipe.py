"""The standard training corpus recipe: quality criteria and mixture weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from tillcast.llm.mixing import Level, mix_sources
from tillcast.llm.quality import score_quality

MIN_QUALITY = 0.3
FOLDS = 5

# Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10"),
}
MIXTURE = (
    Level("domain", {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}),
    Level("lang", {"en": 3}),
    Level("source"),
)
MAX_EPOCHS = 2


def is_held_out() -> Column:
    """Flag the fifth of documents held out from classifier training, by ``doc_id`` hash."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs``, using ``labels`` rows with ``quality`` 1 as positives and ignoring others."""
    return score_quality(docs, labels.where(col("quality") == 1), is_held_out())


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Sample as many tokens as ``docs`` contains, weighted by domain, ``lang`` and ``source``."""
    domain_cases = (
        when(col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    )
    domain = coalesce(*domain_cases, lit("web")).alias("domain")
    docs_with_domain = docs.select("doc_id", "text", domain, "lang", "source")
    draws = mix_sources(docs_with_domain, MIXTURE, max_epochs=MAX_EPOCHS).draws
    level_cols = (
        col("path")[depth].alias(level.column) for depth, level in enumerate(MIXTURE)
    )
    return draws.select(
        "doc_id", *level_cols, "epoch", "token_offset", "n_tokens", "taken_tokens"
    )
