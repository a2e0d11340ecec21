"""Tests for CSV reading and writing, per-file headers and column type inference."""

import csv
import io
import random

import pytest

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.inputs import (
    SALES_HEADER,
    STORE_KEYS,
    make_bundle,
    to_csv_text,
    make_df,
    make_sale,
)
from tests.support.plans import explain_plan
from tillcast.jobs.intake import read_transactions
from tillcast.operators.inference import infer_column_types, with_inferred_types
from tillcast.sources.csv_folders import CsvFolder
from tillcast.sources.csv_text import parse_csv_blocks
from tillcast.sources.files import BLOCK_ROWS, find_unreadable_files
from tillcast.sources.headers import blocks_to_table
from tillcast.sources.results import read_csv, write_csv


def make_edge_case_rows(count):
    """Generate synthetic three-field rows that exercise CSV quoting and encoding edge cases."""
    rng, tokens = random.Random(5), [*'a ,"\\\n\r#\t', "\r\n", '""', "é", "🎁"]
    return [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(5))) or None for _ in range(3)
        )
        for _ in range(count)
    ]


def serialize_csv(rows, header=("a", "b", "c"), **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *rows])
    return buffer.getvalue()


def decode_csv_bodies(spark, bodies, columns=("a", "b", "c")):
    return blocks_to_table(parse_csv_blocks(make_bundle(spark, bodies)), columns).drop(
        "row_no"
    )


def write_csv_folder(tmp_path, *contents):
    for index, content in enumerate(contents):
        body = content.encode() if isinstance(content, str) else content
        (tmp_path / f"export {index}.csv").write_bytes(body)
    return str(tmp_path)


@pytest.mark.parametrize(
    "dialect", [{}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}]
)
def test_decoding_preserves_arbitrary_text(spark, tmp_path, dialect):
    rows = make_edge_case_rows(2 * BLOCK_ROWS + 1)
    text = "\ufeff" + serialize_csv(rows, **dialect)
    assert_rows_equal(decode_csv_bodies(spark, {"f": text}).drop("file_path"), rows)
    assert_rows_equal(CsvFolder(spark, write_csv_folder(tmp_path, text)).table(), rows)


def test_write_read_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rows = [*make_edge_case_rows(3000), ("", None, "null")]
    df = make_df(spark, rows, "a string, b string, c string")
    write_csv(df, str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), df.schema), rows)


def test_each_file_is_parsed_with_its_own_header(spark):
    bodies = {
        "reordered": "\n\nC,x,A,a\r\n1,2,3,4\r\n\r\nC,x,A,a\n",
        "ragged": 'a,b,c\n1\n1,"",3,4\n ,,\n,\nlast,line',
        "only header": "a,b,c\n",
        "empty": "",
    }
    assert_rows_equal(
        decode_csv_bodies(spark, bodies),
        [
            ("reordered", "3", None, "1"),
            ("reordered", "A", None, "C"),
            ("ragged", "1", None, None),
            ("ragged", "1", None, "3"),
            ("ragged", " ", None, None),
            ("ragged", None, None, None),
            ("ragged", "last", "line", None),
        ],
    )


def test_malformed_file_does_not_affect_other_files(spark):
    # The unclosed quote and the invalid UTF-8 bytes are deliberate corruption.
    bodies = {
        "open quote": 'a,b\n"1,2\n3,4\n',
        "binary": b"a\n\xff\xfe",
        "good": "a\n1\n",
    }
    df = decode_csv_bodies(spark, bodies).where("file_path <> 'open quote'")
    assert collect_rows(df) == [("good", "1", None, None)]
    assert (
        find_unreadable_files(parse_csv_blocks(make_bundle(spark, bodies)))
        .first()
        .file_path
        == "binary"
    )


def test_parses_very_long_fields(spark):
    row = ('"\n,' * 300_000, "x" * 1_000_000, None)
    assert collect_rows(decode_csv_bodies(spark, {"f": serialize_csv([row])})) == [
        ("f", *row)
    ]


def test_folder_with_different_headers_keeps_all_columns(spark, tmp_path):
    folder = write_csv_folder(
        tmp_path, "A,b.c,a,\n1,2,3,4\n", "a,,B.C\n5,6,7\n", "a\n", ""
    )
    df = CsvFolder(spark, folder).table()
    assert sorted(df.columns) == ["a", "a_2", "b.c", "column_2", "column_4"]
    assert_rows_equal(
        df.select("a", "`b.c`", "a_2"), [("1", "2", "3"), ("5", "7", None)]
    )


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_splits"), [(2**27, 99), (1500, 99), (4000, 0)]
)
def test_folder_rows_are_independent_of_split_size(
    spark, tmp_path, configure, monkeypatch, split_bytes, broadcast_splits
):
    monkeypatch.setattr(
        "tillcast.sources.csv_folders._MAX_BROADCAST_SPLITS", broadcast_splits
    )
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    rows = [
        *make_edge_case_rows(600),
        ("long", "line\r\n" * 1000, "x" * 4000),
        *make_edge_case_rows(100),
    ]
    reordered = serialize_csv(
        [row[::-1] for row in rows], ("C", "B", "A"), quoting=csv.QUOTE_ALL
    )
    # The last two files are deliberately malformed, with a Latin-1 byte and an unclosed quote.
    texts = (
        "\ufeff" + serialize_csv(rows),
        "\n" * 2000 + reordered,
        'a,b\n5" disk,1\n2,3',
    )
    malformed = (
        serialize_csv(rows[:300]).encode() + b"caf\xe9",
        serialize_csv(rows[:300]) + '1,"2\n3',
    )
    folder = CsvFolder(spark, write_csv_folder(tmp_path, *texts, *malformed))

    configure("spark.sql.files.maxPartitionBytes", 5000)
    df = folder.table(["B", "a", "other"])
    expected = [(b, a, None) for a, b, _ in rows] * 2
    assert_rows_equal(df, [*expected, ("1", '5" disk', None), ("3", "2", None)])
    errors = [(path[-5:], error) for path, error in collect_rows(folder.unreadable())]
    assert errors == [
        ("3.csv", "The text is not UTF-8."),
        ("4.csv", "A quote is never closed."),
    ]


def test_large_file_is_partitioned_without_shuffle(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "4k")
    rows = [(str(n), 'say "hi", twice', None) for n in range(2000)]
    df = CsvFolder(spark, write_csv_folder(tmp_path, serialize_csv(rows))).table()
    assert df.rdd.getNumPartitions() > 10
    assert "Exchange" not in explain_plan(df)
    assert_rows_equal(df, rows)


def test_folder_with_keys_is_parsed_only_once(spark, tmp_path):
    sales = [(*make_sale(1, 5, store), "a,\nb") for store in (10, "02", None)]
    folder = write_csv_folder(tmp_path, serialize_csv(sales, [*SALES_HEADER, "note"]))
    lines_df = read_transactions(
        spark, folder, str(tmp_path / "_staging"), keys=STORE_KEYS
    )
    assert "MapInArrow" not in explain_plan(lines_df)
    assert_rows_equal(
        lines_df.select("store_id", "note"),
        [(store, "a,\nb") for store in (10, 2, None)],
    )


def test_infers_first_type_that_fits_all_values(spark):
    cases = {
        "int": [[" +7 ", "-2147483648", "2147483647", "0" * 30, None]],
        "bigint": [["1", "2147483648"], ["-2147483649"], [str(-(2**63))]],
        "double": [["1", "2."], [str(2**63)], ["1e99999"]],
        "timestamp": [["01/29/2024 09:15", "2024-01-30T23:59:59"]],
        "string": [
            ["1", "NaN"],
            ["1", "01/29/2024 09:15"],
            ["2024-01-30"],
            ["true"],
            [None],
        ],
    }
    columns = [
        (dtype, texts) for dtype, examples in cases.items() for texts in examples
    ]
    rows = [
        (file_id, text) for file_id, (_, texts) in enumerate(columns) for text in texts
    ]
    expected = [
        (n, "v", dtype, len(v), v.count(None)) for n, (dtype, v) in enumerate(columns)
    ]
    assert_rows_equal(
        infer_column_types(make_df(spark, rows, "file int, v string"), ["v"], ["file"]),
        expected,
    )


def test_casting_to_inferred_types_is_lossless(spark):
    header = ["n", "x.y", "at", "flag", "code", "long code", "mixed"]
    rows = [
        [1, 0.5, "01/29/2024 09:15", "TRUE", "007", 10**20, 1],
        [2, 3, "", "FALSE", 8, 1, "a"],
    ]
    df = with_inferred_types(
        decode_csv_bodies(spark, {"f": to_csv_text([header, *rows])}, header)
    )
    types = [dtype for _, dtype in df.dtypes[1:]]
    assert types == [
        "bigint",
        "double",
        "timestamp",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert_rows_equal(
        df.select("`x.y`", "flag", "code"), [(0.5, True, "007"), (3.0, False, "8")]
    )
