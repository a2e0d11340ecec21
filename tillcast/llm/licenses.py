"""Detect the license of each file in a collection of repositories.

A file's notice is matched to license templates by TF-IDF cosine similarity. A file without a
recognized notice inherits from the nearest ancestor directory that has a license file.
Everything runs as native Spark expressions. Only the paragraphs from a file's first to its last
licensing keyword are shuffled, and each distinct notice is scored once.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline,
    lit,
    log,
    max_by,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zip_with,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.llm.expressions import ascii_lower, let, find_matches
from tillcast.llm.joins import salted_join
from tillcast.llm.license_templates import COMMON_LICENSES, PROPRIETARY, TITLES
from tillcast.runtime import materialize_as_parquet

UNRECOGNIZED = "NOASSERTION"
# Limits the size of the broadcast template vectors, which have at most one entry per character.
MAX_TEMPLATE_CHARACTERS = 4_000_000

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:[-_][^/]*|\.(?:md|txt|rst|lesser))?\z"
)
# Keywords that mark a line or comment as part of a notice, in lower, title or upper case.
_NOTICE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "public domain",
)
# A notice's closing disclaimer may contain none of the keywords above.
_RUN_KEYWORDS = (*_NOTICE_KEYWORDS, "warrant", "damage")
# Keyword lines at most this far apart are also grouped into one candidate notice.
_NEARBY_LINES = 8
# An opening or closing delimiter of a docstring or block comment.
_BLOCK_BREAK = r"\"{3}|'{3}|/\*|\*/|<!--|-->"
# A line containing only whitespace and comment markers.
_PARAGRAPH_BREAK = r"\n[ \t\r#/*;-]*+\n"
# A line break that is not followed by a comment line.
_PASSAGE_BREAK = r"\n(?![ \t]*+(?:#|//|\*|--|;))"
_TOKEN_PATTERN = r"[0-9][0-9.]*[0-9]|[0-9]|[a-z]+"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = COMMON_LICENSES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Detect the license of each row in ``files`` (``repo``, ``path``, ``text``).

    A license file, such as LICENSE or COPYING.txt, is matched on its full text, and also on its
    title if that is in ``TITLES`` (licenses with no full-text template). In other files, notices
    are located by passages: lines and comment blocks with licensing keywords, anywhere in the
    file. The candidates are those passages concatenated, all paragraphs from the first to the
    last of them, and each run of nearby ones with the lines between; the highest score wins. If
    none matches, the best individual passage is used. "All rights reserved" precedes many
    licenses, so it only counts when no other license matches the file.
    ``templates`` maps each license to its texts; its SPDX tag line is added automatically.

    The result has one row per input row: ``repo``, ``path``, ``license``, ``cosine``,
    ``license_path`` (the file declaring the license) and ``origin``: "header", "license_file",
    "inherited" or "none", in which case the previous three columns are null. A license file that
    matches no template is NOASSERTION, which is inherited instead of any ancestor's license.

    Among a notice's templates, and among a directory's license files, the highest score wins,
    with ties broken by license name, then path. Null or empty text has no notice. Files with a
    null ``repo`` are treated as one repository, and files with a null ``path`` inherit nothing.
    Duplicate rows are preserved, and empty input returns no rows.
    """
    template_vectors = _build_template_vectors(files.sparkSession, templates)
    path = col("path").cast("string")
    text = col("text").cast("string")
    is_license_file = coalesce(path.rlike(_LICENSE_FILE_PATTERN), lit(False))
    license_file_candidates = _to_candidates(
        array(text, _extract_title(text)), is_passage=False
    )
    candidates = when(is_license_file, license_file_candidates).otherwise(
        _header_candidates(text)
    )
    notices = files.select(
        "repo",
        "path",
        struct("repo", _directory_parts(path).alias("name")).alias("directory"),
        is_license_file.alias("is_license_file"),
        candidates.alias("readings"),
    )
    digest = unhex(sha2(to_json("readings"), 256))
    notices = materialize_as_parquet(notices, "notices").withColumn("digest", digest)
    distinct_notices = (
        notices.where("size(readings) > 0").select("digest", "readings").distinct()
    )
    matches = _match_templates(distinct_notices, template_vectors, min_cosine)
    file_licenses = salted_join(
        notices.drop("readings"), matches, ["digest"], "path", "left"
    )
    file_licenses = materialize_as_parquet(file_licenses.drop("digest"), "licenses")

    license_info = struct(
        (-coalesce("cosine", lit(0.0))).alias("rank"),
        coalesce("license", lit(UNRECOGNIZED)).alias("license"),
        col("cosine"),
        col("path").alias("license_path"),
    )
    directory_licenses = (
        file_licenses.where("is_license_file")
        .groupBy("directory")
        .agg(F.min(license_info).alias("above"))
    )
    inherited_licenses = _inherit_licenses(
        file_licenses.select("directory").distinct(), directory_licenses
    )
    declares_license = col("is_license_file") | col("license").isNotNull()
    origin = (
        when(col("is_license_file"), "license_file")
        .when(declares_license, "header")
        .when(col("above").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        salted_join(file_licenses, inherited_licenses, ["directory"], "path", "left")
        .withColumn(
            "found", when(declares_license, license_info).otherwise(col("above"))
        )
        .withColumn("origin", origin)
        .select(
            "repo",
            "path",
            "found.license",
            "found.cosine",
            "found.license_path",
            "origin",
        )
    )


def _extract_title(text: Column) -> Column:
    """Return the first standalone heading that matches ``TITLES``, or an empty string."""
    titles_pattern = "|".join(
        r"\W++".join(re.findall(r"\w+", title)) for title in TITLES.values()
    )
    heading_pattern = rf"(?:Creative Commons )?({titles_pattern})(?: Public License)?"
    return regexp_extract(text, rf"(?im)^[ \t#*]*+{heading_pattern}[ \t#*]*+$", 1)


def _header_candidates(text: Column) -> Column:
    """Return each candidate notice's ``text``, with ``is_passage`` set for individual passages."""

    def build_candidates(passages: Column) -> Column:
        combined = array(array_join(passages, "\n"), _extract_keyword_span(text))
        full_notices = array_distinct(concat(combined, _extract_notice_runs(text)))
        candidates = concat(
            _to_candidates(full_notices, is_passage=False),
            _to_candidates(array_distinct(passages), is_passage=True),
        )
        return when(size(passages) > 0, candidates).otherwise(array())

    return let(
        F.filter(
            split(text, _PASSAGE_BREAK), lambda p: _has_keyword(p, _NOTICE_KEYWORDS)
        ),
        build_candidates,
    )


def _to_candidates(texts: Column, is_passage: bool) -> Column:
    passage_flag = lit(is_passage).alias("is_passage")
    return transform(texts, lambda text: struct(text.alias("text"), passage_flag))


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    # Substring search is much faster than a regex. Dropping the first letter covers both its cases.
    variants = {
        to_case(keyword)[1:]
        for keyword in keywords
        for to_case in (str.lower, str.title, str.upper)
    }
    return greatest(*(text.contains(variant) for variant in sorted(variants)))


def _keyword_positions(segments: Column) -> Column:
    """Return the 1-based positions of segments with a keyword that can start or end a notice."""
    return array_compact(
        transform(segments, lambda s, i: when(_has_keyword(s, _RUN_KEYWORDS), i + 1))
    )


def _join_slice(segments: Column, start: Column, end: Column) -> Column:
    return array_join(F.slice(segments, start, end - start + 1), "\n")


def _extract_keyword_span(text: Column) -> Column:
    """Return all paragraphs from the first keyword match to the last, inclusive."""

    def join_span(paragraphs: Column) -> Column:
        keyword_positions = _keyword_positions(paragraphs)
        return let(
            keyword_positions,
            lambda positions: _join_slice(
                paragraphs, array_min(positions), array_max(positions)
            ),
        )

    return let(split(text, _PARAGRAPH_BREAK), join_span)


def _extract_notice_runs(text: Column) -> Column:
    """Extract each notice separately so unrelated keywords in the file do not dilute its score.

    Line-level runs catch notices that are not separated from surrounding text by a blank line.
    """

    def extract_block_runs(block: Column) -> Column:
        paragraph_runs = let(
            split(block, _PARAGRAPH_BREAK),
            lambda paragraphs: _find_keyword_runs(paragraphs, 1),
        )
        line_runs = let(
            split(block, "\n"), lambda lines: _find_keyword_runs(lines, _NEARBY_LINES)
        )
        return concat(paragraph_runs, line_runs)

    blocks = F.filter(
        split(text, _BLOCK_BREAK), lambda block: _has_keyword(block, _NOTICE_KEYWORDS)
    )
    return flatten(transform(blocks, extract_block_runs))


def _find_keyword_runs(segments: Column, max_gap: int) -> Column:
    """Return maximal runs of segments whose successive keywords are at most ``max_gap`` apart."""

    def build_runs(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: (i == 0) | (pos - get(positions, i - 1) > max_gap)
        )
        last_idx = size(positions) - 1
        ends = F.filter(
            positions,
            lambda pos, i: (i == last_idx) | (get(positions, i + 1) - pos > max_gap),
        )
        return zip_with(
            starts, ends, lambda start, end: _join_slice(segments, start, end)
        )

    return let(_keyword_positions(segments), build_runs)


def _directory_parts(path: Column) -> Column:
    """Return the directory components of a file path, starting at the repository root."""
    dir_parts = let(split(path, "/"), lambda parts: F.slice(parts, 1, size(parts) - 1))
    return F.filter(dir_parts, lambda name: ~name.isin("", "."))


def _term_counts(df: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram ``term``."""
    next_tokens = F.slice("tokens", 2, size("tokens"))
    space = lit(" ")
    bigrams = array_compact(
        zip_with("tokens", next_tokens, lambda a, b: concat(a, space, b))
    )
    return (
        df.select(
            *keys,
            evaluate_once(tokens=find_matches(ascii_lower(text_col), _TOKEN_PATTERN)),
        )
        .select(*keys, explode(concat("tokens", bigrams)).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _build_template_vectors(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each ``term`` with its ``idf`` and ``weights`` in the L2-normalized template vectors.

    Terms used by fewer licenses get higher weights. IDF is computed from the templates alone, so
    a file's result never depends on which other files are scanned.
    """
    texts = [
        [name, text]
        for name, license_texts in templates.items()
        for text in (*license_texts, f"SPDX-License-Identifier: {name}")
    ]
    if not 0 < sum(len(text) for _, text in texts) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    exploded_df = spark.range(1, numPartitions=1).select(posexplode(lit(texts)))
    templates_df = exploded_df.selectExpr(
        "pos AS template", "col[0] AS license", "col[1] AS text"
    )
    licenses_per_term = size(collect_set("license").over(Window.partitionBy("term")))
    tfidf = col("tf") * col("idf")
    normalized_tfidf = tfidf / sqrt(
        F.sum(tfidf**2).over(Window.partitionBy("template"))
    )
    return (
        _term_counts(templates_df, ["template", "license"], "text")
        .withColumn("idf", 1 + log(len(templates) / licenses_per_term))
        .withColumn("weight", normalized_tfidf)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("weights"))
    )


def _match_templates(
    notices: DataFrame, template_vectors: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each notice's best ``license`` and ``cosine``, using a sparse dot product.

    Full-notice candidates take precedence over individual passages. Out-of-vocabulary terms,
    such as names and years, contribute to a candidate's norm with the minimum IDF.
    """
    candidates = (
        notices.repartition("digest")
        .select("digest", posexplode("readings").alias("reading", "read"))
        .select("digest", "reading", "read.*")
    )
    keys = ["digest", "reading", "is_passage"]
    tfidf = col("tf") * coalesce("idf", lit(1.0))
    normalized_tfidf = tfidf / sqrt(F.sum(tfidf**2).over(Window.partitionBy(*keys)))
    similarities = (
        _term_counts(candidates, keys, "text")
        .join(broadcast(template_vectors), "term", "left")
        .withColumn("value", normalized_tfidf)
        .select(*keys, "value", inline("weights"))
        .groupBy(*keys, "template", "license")
        .agg(F.round(F.sum(col("value") * col("weight")), 6).alias("cosine"))
        .where(col("cosine") >= min_cosine)
    )
    is_proprietary = col("license") == PROPRIETARY
    sort_key = struct(is_proprietary, "is_passage", -col("cosine"), "license", "cosine")
    best_matches = similarities.groupBy("digest").agg(F.min(sort_key).alias("best"))
    return best_matches.select("digest", "best.license", "best.cosine")


def _inherit_licenses(
    directories: DataFrame, directory_licenses: DataFrame
) -> DataFrame:
    """Resolve each directory's license (``above``) from itself or its nearest licensed ancestor."""
    depths = sequence(lit(0), size("directory.name"))
    ancestor_parts = F.slice("directory.name", 1, col("depth"))
    ancestor = struct("directory.repo", ancestor_parts.alias("name"))
    ancestors = (
        directories.where("directory.name IS NOT NULL")
        .withColumn("depth", explode(depths))
        .withColumn("ancestor", ancestor)
    )
    ancestor_licenses = salted_join(
        ancestors,
        directory_licenses.toDF("ancestor", "above"),
        ["ancestor"],
        "directory",
    )
    return ancestor_licenses.groupBy("directory").agg(
        max_by("above", "depth").alias("above")
    )
