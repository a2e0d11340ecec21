"""Test credential detection and linking. All credentials here are fake test data."""

import hashlib
import random
import re

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    collect_by_id,
    random_text,
    table,
    texts_by_id,
)
from tests.support.compare import assert_rows_equal
from tillcast.llm import queries
from tillcast.llm.secret_scan import DETECTORS, SECRET, scan_secrets

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "Made/Up+Key" * 4
ASSIGNMENT = (
    r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
STRONG_PATTERNS = [
    ("assign", ASSIGNMENT, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
]


def reference_findings(text, max_gap):
    candidates = [
        (match.start(detector.group), index, match.end(detector.group), detector)
        for index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if len(match[detector.group]) >= detector.min_length
    ]
    strong_spans = [
        (start, end) for start, _, end, detector in candidates if not detector.weak
    ]
    suppressed = [
        c
        for c in candidates
        if c[3].weak and any(a <= c[0] and c[2] <= b for a, b in strong_spans)
    ]
    candidates = [candidate for candidate in candidates if candidate not in suppressed]
    for start, _, end, detector in sorted(candidates):
        links = [
            (gap, other_start)
            for other_start, _, other_end, other in candidates
            if (detector.role == SECRET) != (other.role == SECRET)
            and 0 <= (gap := max(other_start - end, start - other_end)) <= max_gap
            and not re.search(
                r"\n *\n", text[min(start, other_start) : max(start, other_start)]
            )
        ]
        if links or not detector.weak:
            yield detector.kind, detector.role, start, end, min(
                links, default=(0, None)
            )[1]


def collect_matched_texts(spark, texts):
    rows_by_id = collect_by_id(scan_secrets(table(spark, list(enumerate(texts)))))
    return [
        [text[f.start : f.end] for f in rows_by_id[n].findings]
        for n, text in enumerate(texts)
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        "password: hunter2": [],
        f"see https://db.example.com as user=anna, {ACCESS_ID}": [ACCESS_ID],
        "😀 user=anna\npassword: hunter2": ["anna", "hunter2"],
        "user=anna\n\npassword: hunter2": [],
        "[one]\nuser=anna\n[two]\npassword: hunter2": [],
        f"user=anna{' ' * 196}pwd=hunter2": ["anna", "hunter2"],
        f"user=anna{' ' * 197}pwd=hunter2": [],
        f"{RANDOM_KEY} {ACCESS_ID}": [RANDOM_KEY, ACCESS_ID],
        "postgres://anna:hunter2@db.example.com:5432/shop": [
            "hunter2",
            "db.example.com:5432",
        ],
        "token=token: made-up-value-1": [],
        "to\N{KELVIN SIGN}en=made-up-value-1": [],
        f"{random_text(200_000, 0)} API_KEY = 'made-up-value-1'": ["made-up-value-1"],
    }
    assert collect_matched_texts(spark, cases) == list(cases.values())


def test_links_match_all_pairs_reference(spark):
    rng = random.Random(0)
    fragments = [
        ACCESS_ID,
        RANDOM_KEY,
        "user=bob",
        "pwd=abcd",
        "host: a.example",
        "0f" * 8,
        "0f" * 40,
    ]
    fragments += [
        "token=" + "0f" * 9,
        "Secret: short",
        "\n\n",
        "é😀",
        "and",
        "x" * 25,
        "\n",
    ]
    docs = [
        (n, " ".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(300)
    ]
    docs += [(300, "user=bob pwd=abcd " * 300), *EDGE_CASE_DOCS]
    rows_by_id = collect_by_id(scan_secrets(table(spark, docs), reach=30))
    expected = {
        n: list(reference_findings(text, 30)) for n, text in texts_by_id(docs).items()
    }
    assert {doc_id: row.findings for doc_id, row in rows_by_id.items()} == expected


def test_empty_input_has_no_findings(spark):
    assert scan_secrets(table(spark, [])).count() == 0


def test_secret_findings_include_all_strong_matches(spark, data_dir, database):
    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), index, f"{kind}:{match.start()}:{match.end()}")
            for index, (kind, pattern, min_length) in enumerate(STRONG_PATTERNS)
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        counts = (sum(span[1] == index for span in spans) for index in range(3))
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest(),
        )

    docs = database.sql("SELECT doc_id, text FROM documents").fetchall()
    findings_df = queries.secret_findings(spark, data_dir)
    assert findings_df.columns == [
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    ]
    assert_rows_equal(
        findings_df.drop("spans"), [build_expected_row(*doc) for doc in docs]
    )
    assert findings_df.where("regexp_count(spans, 'hex:') <> n_hex").isEmpty()


def test_secret_findings_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        f'😀 Token = "{"0f" * 8}"': (1, 0, 1, "assign:2:27,hex:11:27"),
        f"apikey:{ACCESS_ID}": (1, 1, 0, "assign:0:27,access:7:27"),
        "password = twelve-chars": (1, 0, 0, "assign:0:23"),
        "password = eleven-char": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    table(spark, list(enumerate(cases))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_rows = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_rows_equal(queries.secret_findings(spark, str(tmp_path)), expected_rows)
