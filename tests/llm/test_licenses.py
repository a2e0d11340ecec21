"""Test license matching and inheritance. All repositories are synthetic."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import collect_by_id, random_text, table
from tests.support.compare import assert_rows_equal
from tillcast.llm.license_templates import COMMON_LICENSES, FULL_TEXTS
from tillcast.llm.licenses import scan_licenses

FILES_SCHEMA = "repo string, path string, text string"
MIT = COMMON_LICENSES["MIT"][0]
APACHE = COMMON_LICENSES["Apache-2.0"][0]


def reference_best_match(notice, templates):
    def count_terms(text):
        tokens = re.findall(r"\d[\d.]*\d|\d|[a-z]+", text.lower())
        return Counter([*tokens, *pairwise(tokens)])

    texts = [(name, text) for name, variants in templates.items() for text in variants]
    texts += [(name, f"SPDX-License-Identifier: {name}") for name in templates]
    doc_freq = Counter(
        term
        for _, term in {(name, term) for name, t in texts for term in count_terms(t)}
    )

    def compute_normalized_tfidf(text):
        idf = {term: 1 + math.log(len(templates) / n) for term, n in doc_freq.items()}
        vector = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return {
            term: value / math.hypot(*vector.values()) for term, value in vector.items()
        }

    notice_vector = compute_normalized_tfidf(notice)
    template_vectors = [(name, compute_normalized_tfidf(text)) for name, text in texts]
    return max(
        (sum(notice_vector.get(term, 0) * v[term] for term in v), name)
        for name, v in template_vectors
    )


def test_detects_common_licenses_from_header_or_spdx_tag(spark):
    def make_source_file(notice):
        wrapped = textwrap.fill(" ".join(notice.split()), 70)
        return (
            textwrap.indent(f"Copyright 2031 Example Ltd\n{wrapped}", "# ")
            + "\nimport os\n"
        )

    rows = []
    for name, (notice, *_) in COMMON_LICENSES.items():
        rows.append((name, "header.py", make_source_file(notice)))
        rows.append(
            (name, "tag.c", f"int x;\n\n// SPDX-License-Identifier: {name}\nint y;")
        )
    actual = scan_licenses(table(spark, rows, FILES_SCHEMA)).select(
        "repo", "license", "origin"
    )
    assert_rows_equal(actual, [(name, name, "header") for name, *_ in rows])


def test_cosine_similarity_matches_reference(spark):
    notices = [
        MIT[:300],
        APACHE[100:] + " by Example Ltd",
        "the GNU General Public License 3",
    ]
    files = table(
        spark, [(notice, "LICENSE", notice) for notice in notices], FILES_SCHEMA
    )
    for notice, row in collect_by_id(scan_licenses(files, min_cosine=0)).items():
        cosine, name = reference_best_match(notice, COMMON_LICENSES)
        assert (row.license, row.cosine) == (name, pytest.approx(cosine, abs=1e-6))


def test_inherits_nearest_license_file_and_preserves_edge_case_rows(spark):
    text_with_late_notice = f"{random_text(100_000, 0)}\nReleased under the MIT License.\n{random_text(10, 1)}"
    cases = [
        ("a", "LICENSE", MIT, "MIT", "LICENSE"),
        ("a", "./src/deep/x.py", "print(1)", "MIT", "LICENSE"),
        ("a", "vendor/Licence.txt", APACHE, "Apache-2.0", "vendor/Licence.txt"),
        ("a", "vendor/lib/y.py", None, "Apache-2.0", "vendor/Licence.txt"),
        (
            "a",
            "vendor/license.py",
            "check the licence key",
            "Apache-2.0",
            "vendor/Licence.txt",
        ),
        ("a", "vendor/long.txt", text_with_late_notice, "MIT", "vendor/long.txt"),
        ("a", "vendored/z.py", "", "MIT", "LICENSE"),
        ("a", "closed/COPYING", None, "NOASSERTION", "closed/COPYING"),
        ("a", "closed/w.py", "", "NOASSERTION", "closed/COPYING"),
        ("a", None, "no path", None, None),
        ("b", "src/x.py", "print(1)", None, None),
        (None, "LICENSE-MIT", MIT, "MIT", "LICENSE-MIT"),
        (None, "LICENSE-APACHE", APACHE, "Apache-2.0", "LICENSE-APACHE"),
        *[(None, "twice.py", "", "Apache-2.0", "LICENSE-APACHE")] * 2,
        *(("a", f"many/{n % 150}/{n}.py", "", "MIT", "LICENSE") for n in range(400)),
    ]
    actual = scan_licenses(table(spark, [case[:3] for case in cases], FILES_SCHEMA))
    expected = [
        (repo, path, name, license_path) for repo, path, _, name, license_path in cases
    ]
    assert_rows_equal(
        actual.select("repo", "path", "license", "license_path"), expected
    )
    origin_counts = dict(actual.groupBy("origin").count().collect())
    assert origin_counts == {
        "license_file": 5,
        "header": 1,
        "none": 2,
        "inherited": 407,
    }


def test_falls_back_to_passage_only_for_source_files_without_full_notice_match(spark):
    code = "\n".join(f"check_permission({random_text(6, n)})" for n in range(40))
    cases = [
        ("diluted", "x.c", f"// SPDX-License-Identifier: MIT\n{code}", "MIT"),
        ("no notice", "x.c", code, None),
        (
            "whole",
            "x.txt",
            f"All rights reserved.\n{' '.join(APACHE.split())}",
            "Apache-2.0",
        ),
        (
            "own terms",
            "LICENSE",
            f"All rights reserved.\n\n{random_text(300, 0)}",
            "NOASSERTION",
        ),
    ]
    actual = scan_licenses(table(spark, [case[:3] for case in cases], FILES_SCHEMA))
    assert_rows_equal(
        actual.select("repo", "license"), [(case[0], case[3]) for case in cases]
    )


def test_scores_full_wrapped_notice_across_header_styles(spark):
    def wrap_notice(notice):
        paragraphs = re.split(
            r" (?=\d\. |TH\w+ SOFTWARE IS|The above)", " ".join(notice.split())
        )
        wrapped = "\n\n".join(textwrap.fill(paragraph, 70) for paragraph in paragraphs)
        return f"Copyright (c) 2031 Example Ltd\nAll rights reserved.\n\n{wrapped}"

    bsd = re.sub(r"COPYRIGHT HOLDERS?", "AUTHORS", COMMON_LICENSES["BSD-3-Clause"][0])
    notices = {
        "MIT": wrap_notice(MIT.replace("MIT License.", "")),
        "BSD-3-Clause": wrap_notice(bsd),
    }
    code = "\n".join(random_text(8, n) for n in range(400))
    layouts = {
        "docstring.py": f'"""@\n"""\n{code}',
        "block.c": f"/*\n@\n*/\ncheck_permission()\n{code}",
        "page.html": f"{code}\n<!--\n@\n-->\n{code}",
        "plain.txt": f"@\n\n{code}",
        "stray cue.txt": f"@\n\n{code}\n\nAsk for permission.",
        "no blank lines.txt": f"{code}\n@\n{code}\nAsk for permission.",
    }
    rows = [
        (name, path, layout.replace("@", notice).replace("\n", line_ending))
        for name, notice in notices.items()
        for path, layout in layouts.items()
        for line_ending in ("\n", "\r\n")
    ]
    actual = scan_licenses(table(spark, rows, FILES_SCHEMA)).collect()
    assert [(row.license, row.origin) for row in actual] == [
        (row.repo, "header") for row in actual
    ]
    assert len(actual) == len(rows)
    full_notice_scores = {
        name: reference_best_match(notice, COMMON_LICENSES)[0]
        for name, notice in notices.items()
    }
    for row in actual:
        assert row.cosine >= (
            0.85
            if row.path == "no blank lines.txt"
            else full_notice_scores[row.repo] - 1e-6
        )


def test_notice_includes_inner_paragraphs_without_license_keywords(spark):
    clauses = "\n\n".join(random_text(12, n) for n in range(30))
    terms = f"Copyright Example Ltd\n\n{clauses}\n\nThis licence ends here."
    rows = [
        ("a", "x.txt", f"{random_text(900, 40)}\n\n{terms}\n\n{random_text(900, 41)}")
    ]
    actual = scan_licenses(
        table(spark, rows, FILES_SCHEMA), {"LicenseRef-Example": [terms]}
    )
    assert_rows_equal(actual.select("license", "cosine"), [("LicenseRef-Example", 1.0)])


def test_all_rights_reserved_is_proprietary_only_without_license_grant(spark):
    proprietary_source = (
        "Copyright (c) Example\nAll rights reserved.\n\n" + "x = 1\n" * 20
    )
    rows = [
        ("closed", "x.py", proprietary_source),
        ("open", "x.py", f"{proprietary_source}\nUnder the MIT License."),
    ]
    actual = scan_licenses(table(spark, rows, FILES_SCHEMA)).select("repo", "license")
    assert_rows_equal(actual, [("closed", "LicenseRef-Proprietary"), ("open", "MIT")])


def test_full_text_of_long_license_is_detected_and_inherited(spark):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    names += ["GPL-1.0", "LGPL-2.0", "MPL-1.1"]
    rows = [
        (name, "COPYING", f"Copyright 2031 Example\n\n{FULL_TEXTS[name]}")
        for name in names
    ]
    rows += [(name, "src/x.py", "print(1)") for name in names]
    actual = scan_licenses(table(spark, rows, FILES_SCHEMA)).where("cosine > 0.99")
    expected = [(name, name, "COPYING") for name, *_ in rows]
    assert_rows_equal(actual.select("repo", "license", "license_path"), expected)


def test_detects_license_by_title_without_full_template(spark):
    # The license terms under these titles are synthetic.
    agpl_title = (
        "  GNU AFFERO GENERAL PUBLIC LICENSE\r\n     Version 3, 19 November 2007\r\n"
    )
    gnu_terms = FULL_TEXTS["GPL-3.0"].split("\n", 2)[2]
    terms = random_text(2000, 0)
    texts = {
        "AGPL-3.0": agpl_title + gnu_terms,
        "CC-BY-4.0": f"# Creative Commons Attribution 4.0 International Public License\n{terms}",
        "CC-BY-SA-4.0": f"Attribution-ShareAlike 4.0 International\n\n{terms}",
        "CC-BY-NC-4.0": f"Example Ltd\n\nAttribution-NonCommercial 4.0 International\n\n{terms}",
        "CC-BY-ND-4.0": f"Attribution-NoDerivatives 4.0 International\n\n{terms}",
        "NOASSERTION": f"Attribution-NonCommercial-ShareAlike 4.0 International\n\n{terms}",
        "MIT": f"{MIT}\nThe logo is under Attribution 4.0 International",
    }
    files = table(
        spark, [(name, "LICENSE", text) for name, text in texts.items()], FILES_SCHEMA
    )
    assert_rows_equal(
        scan_licenses(files).select("repo", "license"), [(name, name) for name in texts]
    )


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(table(spark, [], FILES_SCHEMA)).count() == 0
