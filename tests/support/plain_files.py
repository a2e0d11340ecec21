"""Reference parsers for the sample files, using different tools from the code under test."""

import csv
import io
import string
from datetime import datetime, timedelta
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import plain_lines

EXPORT_COLUMNS = (
    "invoiceno invoicedate quantity unitprice store_id product_id description".split()
)
_COLUMN_LETTERS = [
    first + last for first in ("", "A") for last in string.ascii_uppercase
]
_ROLE_NAMES = (
    ("invoicedate", "orderdate", "date", "transactiondate"),
    ("quantity", "qty", "units"),
    ("unitprice", "price", "amount"),
    ("invoiceno",),
)


def read_file_bodies(data_dir, table_name):
    files = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {file["file_path"]: file["file_body"] for file in files}


def parse_csv_rows(text):
    """Parse CSV text into fields keyed by record number, where the header is record 1."""
    records = filter(
        None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    )
    return {
        n: [field or None for field in record] for n, record in enumerate(records, 1)
    }


def sheet_rows(body, sheet=None):
    """Return cell values keyed by row number, or None if the workbook cannot be opened."""
    try:
        archive = ZipFile(io.BytesIO(body))
    except BadZipFile:
        return None

    def find_elements(part, name):
        if f"xl/{part}" not in archive.namelist():
            return []
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(
            name
        )

    def read_attribute_map(part, name, key_attr, value_attr):
        return {
            tag.getAttribute(key_attr): tag.getAttribute(value_attr)
            for tag in find_elements(part, name)
        }

    def get_text(node, name):
        return "".join(
            t.data for tag in node.getElementsByTagName(name) for t in tag.childNodes
        )

    sheet_rel_ids = read_attribute_map("workbook.xml", "sheet", "name", "r:id")
    part_paths = read_attribute_map(
        "_rels/workbook.xml.rels", "Relationship", "Id", "Target"
    )
    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    format_codes = {"14": "yy", "22": "yy"} | read_attribute_map(
        "styles.xml", "numFmt", "numFmtId", "formatCode"
    )
    format_ids = [
        xf.getAttribute("numFmtId")
        for xf in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    from_1904 = any(
        t.getAttribute("date1904") == "1"
        for t in find_elements("workbook.xml", "workbookPr")
    )
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        if cell_type in ("inlineStr", "e") or not raw_value:
            return get_text(cell, "t")
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type:
            return str(raw_value == "1").upper() if cell_type == "b" else raw_value
        if "yy" in format_codes.get(format_ids[int(cell.getAttribute("s") or 0)], ""):
            return str(epoch + timedelta(seconds=round(float(raw_value) * 86_400)))
        return np.format_float_positional(float(raw_value), trim="-")

    rows = {}
    for cell in find_elements(
        part_paths.get(sheet_rel_ids.get(sheet or next(iter(sheet_rel_ids)))), "c"
    ):
        address = cell.getAttribute("r")
        letters = address.rstrip(string.digits)
        row = rows.setdefault(
            int(address[len(letters) :]), [None] * len(_COLUMN_LETTERS)
        )
        row[_COLUMN_LETTERS.index(letters)] = parse_cell(cell) or None
    return rows


def extract_export_lines(rows, columns=EXPORT_COLUMNS):
    """Yield the row number and selected column values for each row after the header."""
    header = [(name or "").lower() for name in rows.get(1, [])]
    for row_no, cells in rows.items():
        first_value_by_name = dict(reversed(list(zip(header, cells))))
        if row_no > 1:
            yield row_no, *(first_value_by_name.get(name) for name in columns)


def read_csv_lines(data_dir):
    files = read_file_bodies(data_dir, "csv_files").items()
    return [
        (path, *line[1:])
        for path, text in files
        for line in extract_export_lines(parse_csv_rows(text))
    ]


def read_workbook_lines(data_dir, sheet=None):
    return [
        (path, *line)
        for path, body in read_file_bodies(data_dir, "workbook_files").items()
        for line in extract_export_lines(sheet_rows(body, sheet) or {})
        if any(line[1:])
    ]


def parse_inbox_file(path, body):
    """Return an inbox file's format, role columns, status and transactions."""
    extension = path.lower().rpartition(".")[2]
    file_format = {"csv": "csv", "xlsx": "excel", "xls": "excel"}.get(
        extension, "parquet"
    )
    columns, numeric_cols = (
        _read_parquet_columns(body)
        if file_format == "parquet"
        else _read_text_columns(file_format, body)
    )
    if columns is None:
        return file_format, [None] * 4, "unreadable", []
    date_col, quantity_col, price_col, invoice_col = (
        next((name for name in columns if name.lower() in aliases), None)
        for aliases in _ROLE_NAMES
    )
    if len(numeric_cols) > 1:
        quantity_col, price_col = (
            quantity_col or numeric_cols[0],
            price_col or numeric_cols[1],
        )
    error_flags = {
        "no_date": not date_col,
        "no_quantity_or_price": not (quantity_col and price_col),
        "same_column": quantity_col == price_col,
        "no_invoice": not invoice_col,
    }
    status = next((error for error, failed in error_flags.items() if failed), "ok")
    raw_rows = (
        zip(
            *(
                columns[name]
                for name in (invoice_col, date_col, quantity_col, price_col)
            )
        )
        if status == "ok"
        else []
    )
    return (
        file_format,
        [date_col, quantity_col, price_col, invoice_col],
        status,
        plain_lines.transactions(raw_rows),
    )


def _read_parquet_columns(body):
    try:
        table = pq.ParquetFile(io.BytesIO(body)).read()
    except (pa.ArrowException, OSError):
        return None, []
    numeric_types = (pa.int32(), pa.int64(), pa.float32(), pa.float64())
    return table.to_pydict(), [
        field.name for field in table.schema if field.type in numeric_types
    ]


def _read_text_columns(file_format, body):
    rows = parse_csv_rows(body.decode()) if file_format == "csv" else sheet_rows(body)
    if rows is None:
        return None, []
    header = rows.pop(1, [])
    records = [dict(zip(header, cells)) for cells in rows.values()]
    columns = {
        name: [record.get(name) for record in records] for name in header if name
    }
    return columns, [
        name
        for name, values in columns.items()
        if any(values) and all(map(plain_lines.is_number, filter(None, values)))
    ]
