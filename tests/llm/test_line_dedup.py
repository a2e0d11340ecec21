"""Test site boilerplate removal against a pure-Python line-frequency reference."""

import random
import re
from collections import Counter
from urllib.parse import urlsplit

from tests.llm.corpus import collect_by_id, table
from tests.support.compare import assert_rows_equal, collect_column, collect_rows
from tillcast.llm import queries
from tillcast.llm.line_dedup import drop_site_boilerplate
from tillcast.llm.web import extract_visible_text
from tillcast.sources.tables import read_table

PAGES_SCHEMA = "page_id long, url string, text string"


def reference_line_dedup(rows):
    pages = {
        page_id: (urlsplit(url or "").hostname, text or "")
        for page_id, url, text in rows
    }
    pages.pop(None, None)
    pages_per_host = Counter(host for host, _ in pages.values())
    line_counts = Counter()
    for host, text in pages.values():
        line_counts.update({(host, line.strip(" \t\r")) for line in text.split("\n")})

    def should_keep_line(host, line):
        count = line_counts[host, line.strip(" \t\r")]
        return not (
            host
            and line.strip(" \t\r")
            and count >= 3
            and 5 * count > pages_per_host[host]
        )

    for page_id, (host, text) in pages.items():
        lines = text.split("\n") if text else []
        content_lines = [line for line in lines if should_keep_line(host, line)]
        yield page_id, host, "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


def test_detects_boilerplate_per_host(spark):
    rng = random.Random(0)
    urls = ["https://big.example.com/a"] * 6 + [
        "HTTP://me@Big.Example.com:81?x",
        None,
        "no host",
    ]
    urls += [f"https://site{n}.example.org/" for n in range(12)]
    lines = [
        "Home",
        " Home\r",
        "home",
        "",
        " ",
        "© é",
        *(f"line {n}" for n in range(14)),
    ]
    rows = [
        (n, rng.choice(urls), "\n".join(rng.choices(lines, k=rng.randint(0, 9))))
        for n in range(900)
    ]
    long_page = "\n".join(["Home", *map(str, range(100_000)), "Home"])
    rows += [
        (900, urls[0], None),
        (901, urls[0], long_page),
        (None, urls[0], "Home"),
        *rows[:5],
    ]
    assert_rows_equal(
        drop_site_boilerplate(table(spark, rows, PAGES_SCHEMA)),
        reference_line_dedup(rows),
    )


def test_keeps_lines_at_ratio_threshold_or_below_min_page_count(spark):
    def make_site_pages(host, n_pages, n_with_menu):
        return [
            (f"http://{host}/", "menu" if n < n_with_menu else "")
            for n in range(n_pages)
        ]

    pages = [
        *make_site_pages("tie", 15, 3),
        *make_site_pages("above", 14, 3),
        *make_site_pages("tiny", 2, 2),
    ]
    actual = drop_site_boilerplate(
        table(spark, [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA)
    )
    assert_rows_equal(
        actual.groupBy("host").sum("n_dropped"), [("tie", 0), ("above", 3), ("tiny", 0)]
    )
    assert drop_site_boilerplate(table(spark, [], PAGES_SCHEMA)).count() == 0


def test_visible_text_has_one_line_per_html_block(spark):
    expected_by_html = {
        '<title>T</title><SCRIPT>a="</p>"</script><p>x <b>y</b><br>1 < 2<!-- z -->': "x y\n1 < 2",
        "<ul><li>&amp;lt; &copy;</li> <li>b</li></ul><style>never closed": "&lt; ©\nb",
        "": "",
        None: None,
    }
    pages = table(spark, [(html,) for html in expected_by_html], "html string")
    assert collect_column(pages.select(extract_visible_text("html"))) == list(
        expected_by_html.values()
    )


def test_query_matches_reference(spark, data_dir):
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_visible_text("html")
    )
    actual = collect_by_id(queries.pages_without_boilerplate(spark, data_dir)).values()
    assert_rows_equal(actual, reference_line_dedup(collect_rows(pages)))
    assert not any(re.search(r"</?[a-z]+>|track\(", page.text) for page in actual)
