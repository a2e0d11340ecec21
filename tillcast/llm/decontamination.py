"""Detect benchmark text in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each sliding window of words is kept as a fingerprint. Two texts that
share a full window both keep its minimum hash, so joining on fingerprints finds every shared
window while checking only about one position in five. Each match is then extended to the
surrounding windows, which are compared word for word.

Uses only native Spark expressions and reads each document once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.llm.expressions import ascii_lower, find_matches
from tillcast.llm.joins import (
    bloom_prefilter,
    salted_join,
    with_bloom_flag,
    prepare_texts,
)
from tillcast.runtime import materialize_as_parquet

# A word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 13,
    gram_words: int = 5,
    contamination_threshold: float = 0.05,
) -> DataFrame:
    """Measure how much of each document overlaps with benchmark items.

    ``docs`` has ``doc_id`` and ``text``; ``items`` has ``item_id`` and ``text``. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. ASCII case,
    punctuation and whitespace are ignored. A document word is a hit if it falls within any
    occurrence of a window. ``gram_words`` affects only performance, never the result.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, the contiguous ``spans`` of
    hits (zero-based, end exclusive), the sorted matching ``item_ids``, and ``contaminated``, which
    is true if there are hits and their fraction of all words reaches ``contamination_threshold``.

    Null and empty texts have no words, and long texts are not truncated. Documents with a null id
    are dropped, and duplicate ids keep the greatest text. Items with a null id produce hits but
    are not listed; duplicate item ids are listed once. Empty ``items`` produces no hits, and empty
    ``docs`` returns no rows.
    """
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and k-grams need at least one word.")
    windows = materialize_as_parquet(
        _item_windows(items, window_words, gram_words), "benchmark-windows"
    )
    prefix_lengths = sorted(windows.agg(collect_set("lead")).first()[0]) or [
        window_words
    ]
    fingerprints = with_bloom_flag(
        _winnow(prepare_texts(docs), prefix_lengths, gram_words), windows, "fingerprint"
    )
    # Each candidate match carries the words of every window in which it can be the minimum hash.
    context = F.slice("words", col("start") + 1, col("width") + window_words - 1)
    is_first = (col("start") == 0) & (col("lead") == prefix_lengths[0])
    seeds = fingerprints.where(is_first | col("maybe_wanted")).select(
        "doc_id",
        when(is_first, F.size("words").cast("long")).alias("n_words"),
        "fingerprint",
        "start",
        "width",
        when(col("maybe_wanted"), context).alias("context"),
    )
    seeds = materialize_as_parquet(seeds, "fingerprint-hits")
    matches = _merge_spans(
        _extend_seeds(seeds.where("context IS NOT NULL").drop("n_words"), windows)
    )

    n_hit = coalesce("n_hit", lit(0))
    min_hits = col("n_words") * lit(contamination_threshold).cast("decimal(10,9)")
    word_counts = seeds.where("n_words IS NOT NULL").select("doc_id", "n_words")
    return word_counts.join(matches, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & (n_hit >= min_hits)).alias("contaminated"),
    )


def _tokenize() -> Column:
    return evaluate_once(
        words=find_matches(ascii_lower(col("text").cast("string")), WORD_PATTERN)
    )


def _gram_hashes(words_col: str, gram_words: int) -> Column:
    """Hash the k-gram starting at each word, with k capped at the row's ``lead``."""
    length = least("lead", lit(gram_words))
    return transform(
        words_col, lambda _, i: xxhash64("lead", F.slice(words_col, i + 1, length))
    )


def _winnow_width(gram_words: int) -> Column:
    """Return the number of k-grams in ``lead`` words."""
    return greatest(col("lead") - gram_words + 1, lit(1))


def _item_windows(items: DataFrame, window_words: int, gram_words: int) -> DataFrame:
    """Return each ``window`` of each item, with the ``fingerprint`` of its first ``lead`` words.

    Short items need a narrower sliding window. The prefix length ``lead`` is ``window_words``
    halved until it fits the item, so documents are winnowed at only a few window sizes.
    """
    length = least(F.size("words"), lit(window_words))
    prefix_lengths = [
        window_words >> shift for shift in range(window_words.bit_length())
    ]
    prefix_length = coalesce(
        *(when(F.size("window") >= size, size) for size in prefix_lengths)
    )
    starts = sequence(lit(1), F.size("words") - length + 1)
    windows = array_distinct(
        transform(starts, lambda start: F.slice("words", start, length))
    )
    return (
        items.select("item_id", _tokenize())
        .where(length > 0)
        .select("item_id", explode(windows).alias("window"))
        .withColumn("lead", prefix_length)
        .select(
            "item_id",
            "lead",
            array_min(
                F.slice(
                    _gram_hashes("window", gram_words), 1, _winnow_width(gram_words)
                )
            ),
            F.size("window"),
            array_join("window", " "),
        )
        .toDF("item_id", "lead", "fingerprint", "length", "window")
    )


def _winnow(
    texts: DataFrame, prefix_lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return each ``fingerprint`` with the ``start`` of the first window where it is the minimum.

    The minimum can move only when the hash leaving or entering the window is no greater than
    every retained hash. Every text gets a row at position 0, even if it has no words. Within a
    single whole-stage codegen stage, the arrays are passed along without being copied.
    """
    start, width = col("start"), col("width")
    retained_min = array_min(F.slice("grams", start + 1, width - 1))
    boundary_min = least(get("grams", start - 1), get("grams", start + width - 1))
    last_start = greatest(F.size("words") - col("lead"), lit(0))
    return (
        texts.select("doc_id", _tokenize())
        .withColumn("lead", explode(lit(list(prefix_lengths))))
        .withColumns(
            {
                "grams": _gram_hashes("words", gram_words),
                "width": _winnow_width(gram_words),
            }
        )
        .withColumn("start", explode(sequence(lit(0), last_start)))
        .where((start == 0) | (width == 1) | (boundary_min <= retained_min))
        .withColumn("fingerprint", array_min(F.slice("grams", start + 1, width)))
        .drop("grams")
    )


def _extend_seeds(seeds: DataFrame, windows: DataFrame) -> DataFrame:
    """Find exact occurrences of item windows around each matching document fingerprint.

    The join to items includes the full window text in its key, so a common phrase never causes a
    cross product of the documents and items that contain it.
    """
    lengths = windows.select("fingerprint", "length").distinct()
    doc_windows = (
        salted_join(seeds, lengths, ["fingerprint"], "doc_id")
        .withColumn("shift", explode(sequence(lit(0), col("width") - 1)))
        .where("shift + length <= size(context)")
        .selectExpr(
            "doc_id",
            "start + shift AS start",
            "start + shift + length AS end",
            "fingerprint",
            "array_join(slice(context, shift + 1, length), ' ') AS window",
        )
    )
    item_windows = windows.select("fingerprint", "window", "item_id")
    candidates = materialize_as_parquet(
        bloom_prefilter(doc_windows, item_windows, "window"), "windows"
    )
    matches = salted_join(candidates, item_windows, ["fingerprint", "window"], "doc_id")
    return matches.select("doc_id", "start", "end", "item_id")


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent occurrences into spans."""
    window_spec = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        occurrences.withColumn(
            "opens", coalesce(col("start") > prev_max_end, lit(True))
        )
        .withColumn("start", F.max(when(col("opens"), col("start"))).over(window_spec))
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"), collect_set("item_id").alias("item_ids"))
    )
    return spans.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )
