"""Detect credentials in text and link their components.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns
are reliable on their own. Weak patterns, such as usernames, short passwords and hostnames, are
common in ordinary text, so they are reported only when a complementary match occurs nearby in
the same scope.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    inline,
    lit,
    sort_array,
    struct,
)

from tillcast.llm.joins import prepare_texts
from tillcast.runtime import register_module_by_value, materialize_as_parquet

register_module_by_value(__name__)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one credential ``role``. The pattern must work in both Python and RE2.

    Matches are leftmost and non-overlapping. The reported span is that of the capture ``group``,
    and a match is dropped if the group is shorter than ``min_length`` characters. With
    ``whole_match``, the length filter still applies to the group, but the span is the full match.
    """

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1
    weak: bool = False
    whole_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", SECRET, r"[0-9a-f]{16,}"),
)
WEAK_DETECTORS = (
    Detector(
        "login",
        IDENTIFIER,
        rf"(?i)(user(?:_?name)?|login|(?:client|account|key)_?id){_ASSIGNMENT_PATTERN}([\w.@+-]{{3,}})",
        group=2,
        weak=True,
    ),
    Detector(
        "passphrase",
        SECRET,
        rf"""(?i)(pass(?:word|wd)?|pwd|secret|token|key){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        group=2,
        weak=True,
    ),
    Detector("base64", SECRET, r"[A-Za-z0-9+/]{40,}={0,2}", weak=True),
    Detector("url_password", SECRET, r"://[^\s/:@]+:([^\s/@]+)@", group=1, weak=True),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:://(?:[^\s/@]+@)?|(?:host|server|endpoint){_ASSIGNMENT_PATTERN})"
        r"(localhost(?::\d+)?|[a-z0-9-]+\.[a-z0-9.-]*[a-z0-9](?::\d+)?)",
        group=1,
        weak=True,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

# A scope ends at a blank line or before a config section header.
_SCOPE_BOUNDARY_PATTERN = re.compile(
    r"\n(?=[ \t\r]*\n|\[[^\[\]\n]+\][ \t\r]*$)", re.MULTILINE
)
_MATCH_SCHEMA = "doc_id long, scope int, start int, detector int, end int"


def scan_secrets(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, reach: int = 200
) -> DataFrame:
    """Scan the full text of each document (``doc_id``, ``text``) and return its ``findings``.

    A secret pairs with an identifier or endpoint if they share a scope, do not overlap and are at
    most ``reach`` characters apart. Strong matches are always reported. A weak match is reported
    only if it is paired and is not contained in a strong match.

    A finding has ``kind``, ``role``, ``start`` and ``end`` (zero-based code point offsets, end
    exclusive) and the ``partner_start`` of the nearest paired match, if any, with ties going to
    the earlier one. Findings are sorted by start offset, then by their order in ``detectors``.

    Null or empty text has no findings. Rows with a null ID are dropped, and rows are deduplicated
    by ID, keeping the greatest text. Empty input returns no rows.
    """
    if not detectors or reach < 1:
        raise ValueError(
            "A scan needs a detector, and a reach of at least one character."
        )

    def get_detector_field(field: str) -> Column:
        return lit([getattr(detector, field) for detector in detectors])[
            col("detector")
        ]

    texts = prepare_texts(docs)
    matches = materialize_as_parquet(
        texts.mapInArrow(partial(_find_matches, detectors), _MATCH_SCHEMA),
        "secret-parts",
    )
    partners = _join_nearest_matches(
        matches.withColumn("is_secret", get_detector_field("role") == SECRET), reach
    )
    finding = struct(
        get_detector_field("kind").alias("kind"),
        get_detector_field("role").alias("role"),
        "start",
        "end",
        "partner_start",
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", finding.alias("finding")))
    )
    findings_by_doc = (
        matches.join(partners, ["doc_id", "start", "detector"], "left")
        .where(~get_detector_field("weak") | col("partner_start").isNotNull())
        .groupBy("doc_id")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    all_docs = texts.select("doc_id").join(findings_by_doc, "doc_id", "left")
    return all_docs.withColumn("findings", coalesce("findings", array()))


def _find_matches(
    detectors: Sequence[Detector], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield match batches, prefiltering with Arrow so Python runs only patterns found in a text."""
    column_names = [column.split()[0] for column in _MATCH_SCHEMA.split(",")]
    for batch in batches:
        masks = [
            pc.match_substring_regex(batch["text"], detector.pattern)
            for detector in detectors
        ]
        has_match = np.column_stack(
            [mask.to_numpy(zero_copy_only=False) for mask in masks]
        )
        matches = [
            (batch["doc_id"][row].as_py(), *match)
            for row in np.flatnonzero(has_match.any(axis=1))
            for match in _find_matches_in_text(
                batch["text"][row].as_py(), detectors, has_match[row]
            )
        ]
        if matches:
            doc_ids, *match_columns = np.array(matches, np.int64).T
            yield pa.record_batch(
                [doc_ids, *(column.astype(np.int32) for column in match_columns)],
                column_names,
            )


def _find_matches_in_text(
    text: str, detectors: Sequence[Detector], has_match: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    span_groups = [
        0 if detector.whole_match else detector.group for detector in detectors
    ]
    spans = [
        (
            match.start(span_groups[index]),
            detector.weak,
            index,
            match.end(span_groups[index]),
        )
        for index, detector in enumerate(detectors)
        if has_match[index]
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group] or "") >= detector.min_length
    ]
    scope_starts = [match.end() for match in _SCOPE_BOUNDARY_PATTERN.finditer(text)]
    max_strong_end = 0
    for start, is_weak, index, end in sorted(spans):
        if not is_weak:
            max_strong_end = max(max_strong_end, end)
        if not is_weak or end > max_strong_end:
            yield bisect_right(scope_starts, start), start, index, end


def _join_nearest_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Find each match's nearest complementary match within ``reach``, using an interval join.

    Offsets are binned by ``reach``, so each match probes only two bins, regardless of how many
    matches its document has.
    """
    match_struct = struct("start", "end", "detector", "is_secret")
    probe_bins = array(*(floor(col("end") / reach) + offset for offset in (0, 1)))
    left_matches = matches.select(
        "doc_id", "scope", explode(probe_bins).alias("bin"), match_struct.alias("a")
    )
    start_bin = floor(col("start") / reach).alias("bin")
    right_matches = matches.select(
        "doc_id", "scope", start_bin, match_struct.alias("b")
    )
    gap = col("b.start") - col("a.end")
    symmetric_pairs = array(
        *(
            struct(
                f"{side}.start",
                f"{side}.detector",
                struct(gap, f"{other_side}.start").alias("to"),
            )
            for side, other_side in ("ab", "ba")
        )
    )
    return (
        left_matches.join(right_matches, ["doc_id", "scope", "bin"])
        .where(gap.between(0, reach) & (col("a.is_secret") != col("b.is_secret")))
        .select("doc_id", inline(symmetric_pairs))
        .groupBy("doc_id", "start", "detector")
        .agg(F.min("to")["start"].alias("partner_start"))
    )
