"""Tests for decoding and converting workbooks, and for loading mixed-format drop folders."""

import io
from contextlib import suppress
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from math import nan
from zipfile import ZIP_LZMA, ZipFile

import pyarrow as pa
import pytest

from tests.support import inputs
from tests.support.compare import assert_rows_equal, collect_column, collect_rows
from tests.support.inputs import (
    make_bundle,
    raw_cell,
    to_csv_text,
    to_parquet_bytes,
    make_workbook,
)
from tillcast.cli import main
from tillcast.jobs.convert import convert_to_csv, convert_to_parquet
from tillcast.jobs.inbox import load_inbox
from tillcast.operators.cleaning import clean_lines
from tillcast.sources.files import BLOCK_ROWS, read_files, read_file_stream
from tillcast.sources.mixed import read_parquet
from tillcast.sources.workbooks import (
    read_sheet,
    extract_sheet_rows,
    read_workbook_blocks,
)
from tillcast.streaming.ingest import ingest_files

NOON = "2024-01-05 12:00:00"
SHARED_STRINGS = [
    "<t>plain</t>",
    "<r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh>",
]


def read_cell_text(value, **workbook_options):
    content = make_workbook(
        {"Sheet": [["a", "b"], [value, "end"]]}, SHARED_STRINGS, **workbook_options
    )
    return read_sheet(content).blocks[0][0]["cells"][0].as_py()


@pytest.fixture
def outputs(tmp_path):
    return str(tmp_path / "lines"), str(tmp_path / "unreadable")


@pytest.mark.parametrize(
    ("value", "text"),
    [
        (" a\r\n<b> ", " a\r\n<b> "),
        ("", None),
        ("line_x000D_break _x005F_x000D_", "line\rbreak _x000D_"),
        ("_x20AC_ _xD83C__xdf81_ _xD83C_", "€ 🎁 \ufffd"),
        (raw_cell("<v>0</v>", "s"), "plain"),
        (raw_cell("<v>1</v>", "s"), "rich"),
        (5.0, "5"),
        (100, "100"),
        (0, "0"),
        (1e21, "1000000000000000000000"),
        (-1e-7, "-0.0000001"),
        (raw_cell("<v>4.9500000000000002</v>"), "4.95"),
        (raw_cell("<v>007</v>"), "7"),
        (raw_cell("<f>1+1</f><v>2</v>"), "2"),
        (raw_cell("<f>A1</f><v>text</v>", "str"), "text"),
        (raw_cell("<v>1</v>", "b"), "TRUE"),
        (raw_cell("<v>0</v>", "b"), "FALSE"),
        (raw_cell("<v>#N/A</v>", "e"), None),
        (raw_cell("", style=inputs.CUSTOM_DATE), None),
        (raw_cell("<v>45296.5</v>", style=inputs.BUILT_IN_DATE), NOON),
        (
            raw_cell("<v>45296.999999</v>", style=inputs.CUSTOM_DATE),
            "2024-01-06 00:00:00",
        ),
        (raw_cell("<v>59</v>", style=inputs.CUSTOM_DATE), "1900-02-28 00:00:00"),
        (raw_cell("<v>61</v>", style=inputs.CUSTOM_DATE), "1900-03-01 00:00:00"),
        (raw_cell("<v>1e30</v>", style=inputs.CUSTOM_DATE), None),
        (raw_cell("<v>2024-01-05T12:00:00Z</v>", "d"), NOON),
        (raw_cell("<v>3</v>", style=inputs.GENERAL), "3"),
        (raw_cell("<v>3</v>", style=inputs.UNIT_SUFFIX), "3"),
        (raw_cell("<v>3</v>", style=inputs.RED_NUMBER), "3"),
    ],
)
def test_decodes_cell_as_text(value, text):
    assert read_cell_text(value) == text


def test_supports_1904_date_system():
    assert (
        read_cell_text(
            raw_cell("<v>43834.5</v>", style=inputs.BUILT_IN_DATE), from_1904=True
        )
        == NOON
    )


@pytest.mark.parametrize(
    ("sheet", "wanted"),
    [
        (None, [("f", 2, "2", "1"), ("f", 5, None, "4")]),
        ("Adjustments", [("f", 2, "9", None)]),
        ("adjustments", []),
    ],
)
def test_sheet_selection_header_matching_and_row_numbers(spark, sheet, wanted):
    first_sheet = [
        ["B", "a", "A", "other"],
        [1, 2, 3],
        [],
        [None, None, None, "ignored"],
        [4],
    ]
    files_df = make_bundle(
        spark, {"f": make_workbook({"Lines": first_sheet, "Adjustments": [["a"], [9]]})}
    )
    assert_rows_equal(
        extract_sheet_rows(read_workbook_blocks(files_df, sheet), ["a", "b"]), wanted
    )


def test_conversion_reports_corrupt_workbooks_and_overwrites_output(
    spark, tmp_path, outputs
):
    large_workbook = make_workbook(
        {"S": [["n", "At"], *[[n, NOON] for n in range(2 * BLOCK_ROWS)]]}
    )
    # The last four files are deliberately corrupt.
    file_contents = {
        "large.xlsx": large_workbook,
        "other.XLSX": make_workbook(
            {"S": [["N", None, "Paid"], [0.5, "x", raw_cell("<v>1</v>", "b")]]}
        ),
        "cut.xlsx": large_workbook[: len(large_workbook) // 2],
        "legacy.xls": b"\xd0\xcf\x11\xe0",
        "bad xml.xlsx": make_workbook({"S": [["n"], [1], [raw_cell("<v>")]]}),
        "bad string.xlsx": make_workbook({"S": [["n"], [raw_cell("<v>5</v>", "s")]]}),
    }
    (tmp_path / "in").mkdir()
    for name, content in file_contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    convert_to_parquet(make_bundle(spark, {"old": large_workbook}), *outputs)
    files_df = read_files(spark, str(tmp_path / "in"))
    converted_df, unreadable_df = convert_to_parquet(
        files_df, *outputs, infer_types=True
    )

    expected_types = {
        "n": "double",
        "at": "timestamp",
        "column_2": "string",
        "paid": "boolean",
    }
    assert dict(spark.read.parquet(outputs[0]).dtypes[2:]) == expected_types
    assert sorted(collect_column(converted_df, "n")) == sorted(
        [0.5, *range(2 * BLOCK_ROWS)]
    )
    assert {path.rpartition("/")[2] for path in collect_column(unreadable_df)} == {
        *list(file_contents)[2:]
    }


@pytest.mark.parametrize(
    ("decode", "body"),
    [
        (read_sheet, make_workbook({"S": [["a"], [1]]})),
        (read_parquet, to_parquet_bytes(a=[1], b=[NOON])),
    ],
    ids=["workbook", "parquet"],
)
def test_corrupt_byte_at_any_offset_can_only_raise_value_error(decode, body):
    for offset in range(len(body)):
        # Deliberately corrupt one byte. Any exception but ValueError would fail the whole job.
        with suppress(ValueError):
            decode(body[:offset] + bytes([body[offset] ^ 0x55]) + body[offset + 1 :])


def test_cli_inbox_loads_converted_workbooks(spark, tmp_path):
    sheet = [inputs.SALES_HEADER, inputs.make_sale(5, 1.5, quantity=2)]
    (tmp_path / "book.xlsx").write_bytes(make_workbook({"S": sheet}))
    main(["convert", str(tmp_path / "book.xlsx"), str(tmp_path), "--to", "csv"])
    main(["inbox", str(tmp_path / "lines"), str(tmp_path)])
    assert collect_column(
        spark.read.parquet(str(tmp_path / "transactions")), "line_total"
    ) == [3]


def test_csv_conversion_preserves_special_characters(spark, outputs):
    rows = [(' a, "b" \\', None), ("two\r\nlines\n", "é🎁"), (None, "#")] * 2
    files_df = make_bundle(spark, {"f": make_workbook({"S": [("x", "y"), *rows]})})
    assert_rows_equal(convert_to_csv(files_df, *outputs).table, rows)


@pytest.mark.parametrize("convert", [convert_to_csv, convert_to_parquet])
def test_conversion_reports_unreadable_files_when_all_are_corrupt(
    spark, outputs, convert
):
    converted_df, unreadable_df = convert(
        make_bundle(spark, {"f": b"not a workbook"}), *outputs
    )
    assert (converted_df.count(), collect_column(unreadable_df)) == (0, ["f"])


def test_inbox_cleans_each_file_using_its_own_schema(spark, tmp_path):
    noon = datetime(2024, 1, 5, 12)
    paris_time = datetime(2024, 1, 5, 13, 0, 0, 250, timezone(timedelta(hours=1)))
    serial_date = raw_cell("<v>45296.5</v>", style=inputs.BUILT_IN_DATE)
    file_contents = {
        "a.CSV": to_csv_text(
            [["Price", "Date", "Qty", "InvoiceNo"], [1.5, NOON, 2, "007"]] * 2
        ),
        "b.xls": make_workbook(
            {"S": [["date", "n", "each", "invoiceno"], [serial_date, 3, 2.5, None]]}
        ),
        "zoned": to_parquet_bytes(
            invoiceno=[7, 8],
            date=[paris_time, None],
            qty=[2.9, 1],
            price=[1.00005, nan],
            x=[[], []],
        ),
        "dated.dat": to_parquet_bytes(
            invoiceno=[""],
            date=[date(2024, 1, 5)],
            lane=pa.array([9], pa.int16()),
            tax=[Decimal("0.2")],
            n=pa.array([-1], pa.int32()),
            each=pa.array([0.1], pa.float32()),
        ),
    }
    lines_df, quarantine_df = load_inbox(
        make_bundle(spark, file_contents), str(tmp_path)
    )
    assert quarantine_df.isEmpty()
    assert sorted(collect_rows(lines_df.drop("line_total"))) == [
        *[("a.CSV", "007", noon, 2, Decimal("1.5"))] * 2,
        ("b.xls", None, noon, 3, Decimal("2.5")),
        ("dated.dat", "", datetime(2024, 1, 5), -1, Decimal("0.1")),
        ("zoned", "7", noon.replace(microsecond=250), 2, Decimal("1.0001")),
    ]


def test_inbox_typed_values_match_native_parquet_read(spark, tmp_path):
    numbers = [2.0**60, -(2.0**63), 2.0**63, 2.9, 1e-7, 1.00005, 2e23, nan]
    for dtype in (pa.float32(), pa.float64()):
        quantities = pa.array(numbers + [1] * 8, dtype)
        prices = pa.array([1] * 8 + numbers, dtype)
        content = to_parquet_bytes(
            invoiceno=range(16), date=[NOON] * 16, qty=quantities, price=prices
        )
        (tmp_path / "feed.parquet").write_bytes(content)
        lines_df, _ = load_inbox(
            make_bundle(spark, {"feed": content}), str(tmp_path / "out")
        )
        feed_df = spark.read.parquet(str(tmp_path / "feed.parquet"))
        assert_rows_equal(lines_df.drop("file_path"), clean_lines(feed_df))


def test_invalid_utf8_becomes_null_without_affecting_other_values():
    # The middle value is deliberately not UTF-8.
    (block,) = read_parquet(
        to_parquet_bytes(invoiceno=[b"A", b"B", b"\xff", None, b"C"])
    ).blocks
    assert block.field("cells").flatten().to_pylist() == ["A", "B", None, None, "C"]


def test_corrupt_lzma_archive_is_marked_unreadable(spark, tmp_path):
    archive = io.BytesIO()
    inbox_dir = tmp_path / "drop"
    with ZipFile(archive, "w", ZIP_LZMA) as zip_file:
        zip_file.writestr("_rels/.rels", "<Relationships/>" * 50)
    # Deliberately overwrite the start of the compressed stream.
    content = archive.getvalue()[:45] + b"\xff" * 10 + archive.getvalue()[55:]
    inbox_dir.mkdir()
    (inbox_dir / "a.xlsx").write_bytes(content)
    quarantine_df = load_inbox(
        read_files(spark, str(inbox_dir)), str(tmp_path / "batch")
    ).quarantine
    job = ingest_files(
        read_file_stream(spark, str(inbox_dir)), str(tmp_path / "stream")
    )
    ledger_df = job.wait().read("ledger")
    assert (
        collect_column(quarantine_df, "status")
        == collect_column(ledger_df, "status")
        == ["unreadable"]
    )


def test_invalid_files_are_quarantined_with_first_validation_error(spark, tmp_path):
    rows_ending_in_bad_value = [
        ["date", "a", "b", "invoiceno"],
        *[[NOON, 1, 2]] * BLOCK_ROWS,
        [NOON, 1, "x"],
    ]
    # The unreadable files are deliberately truncated or misnamed.
    cases = {
        "cut.parquet": (to_parquet_bytes(qty=[1])[:-9], "unreadable"),
        "notes.txt": ("date,qty,price,invoiceno\n", "unreadable"),
        "text.xlsx": ("date,qty,price,invoiceno\n", "unreadable"),
        "empty": (b"", "unreadable"),
        "empty.csv": ("", "no_date"),
        "padded.csv": (" date,qty\n", "no_date"),
        "blank.csv": (f"date,a,b\n{NOON},1,\n", "no_quantity_or_price"),
        "late junk.csv": (
            to_csv_text(rows_ending_in_bad_value),
            "no_quantity_or_price",
        ),
        "digits.parquet": (
            to_parquet_bytes(date=[NOON], a=["1"], b=["2"]),
            "no_quantity_or_price",
        ),
        "same.csv": (f"date,id,qty\n{NOON},1,2\n", "same_column"),
        "header.csv": ("date,qty,price\n", "no_invoice"),
    }
    file_contents = {path: content for path, (content, _) in cases.items()}
    lines_df, quarantine_df = load_inbox(
        make_bundle(spark, file_contents), str(tmp_path)
    )
    assert lines_df.isEmpty()
    expected = [(path, status) for path, (_, status) in cases.items()]
    assert_rows_equal(quarantine_df.select("file_path", "status"), expected)
