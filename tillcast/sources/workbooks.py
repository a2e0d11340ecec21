"""Read zipped Excel workbooks. Executors only decode sheets to strings; Spark does the rest."""

import io
import posixpath
import re
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import islice
from xml.etree import ElementTree
from zipfile import ZIP_DEFLATED, ZIP_STORED, BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame

from tillcast.functions.names import quoted
from tillcast.runtime import register_module_by_value
from tillcast.sources.files import (
    BLOCK_ROWS,
    LINEAGE_COLUMNS,
    RECORD_TYPE,
    DecodedFile,
    decode_files,
)
from tillcast.sources.headers import blocks_to_table

register_module_by_value(__name__)

# Built-in number format IDs for dates and times (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Matches quoted or escaped text, colours and conditions in a number format; none are date fields.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")
_MAX_COLUMNS = 16_384
_ARCHIVE_ERRORS = (BadZipFile, zlib.error, EOFError, OSError, RuntimeError)
_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ArithmeticError)


def read_workbook_blocks(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Decode each workbook's first sheet, or the one named exactly ``sheet``, into blocks."""
    return decode_files(files, lambda body, _: read_sheet(body, sheet))


def extract_sheet_rows(
    blocks: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return ``file_path``, ``row_no`` and ``columns`` (default: all), dropping empty rows."""
    df = blocks_to_table(blocks, columns)
    data_columns = [quoted(name) for name in df.columns if name not in LINEAGE_COLUMNS]
    return df.dropna(how="all", subset=data_columns)


def read_sheet(body: bytes, sheet: str | None = None) -> DecodedFile:
    """Decode a sheet to strings, with row 1 as the header. Raise ``ValueError`` if corrupt.

    Numbers use their shortest plain decimal form and dates use ``yyyy-MM-dd HH:mm:ss``. Formulas
    yield their cached result. Empty and error cells are None. A missing sheet is treated as empty.
    """
    header, blocks = [], []
    try:
        rows = _Workbook(body).rows(sheet)
        while block := list(islice(rows, BLOCK_ROWS)):
            header = next(
                (cells for row_number, cells in block if row_number == 1), header
            )
            blocks.append(pa.array([row for row in block if row[0] > 1], RECORD_TYPE))
    except (*_ARCHIVE_ERRORS, *_CONTENT_ERRORS) as error:
        raise ValueError(f"Not a readable workbook: {error}") from error
    return DecodedFile(header, None, blocks)


class _Workbook:
    """Workbook reader holding the shared strings, styles and settings needed to decode cells."""

    def __init__(self, body: bytes) -> None:
        self.archive = ZipFile(io.BytesIO(body))
        if {part.compress_type for part in self.archive.infolist()} - {
            ZIP_STORED,
            ZIP_DEFLATED,
        }:
            raise BadZipFile("a workbook's parts are stored or deflated")
        workbook_path = self._links("")["officeDocument"]
        self.parts = self._links(workbook_path)
        workbook = self._parse(workbook_path)
        self.sheets = {
            sheet.get("name"): rel_id
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        settings = workbook.iterfind("{*}workbookPr")
        self.from_1904 = any(
            setting.get("date1904") in ("1", "true") for setting in settings
        )
        self.strings = [
            _extract_rich_text(item) for item in self._optional("sharedStrings")
        ]
        self.date_styles = _find_date_styles(self._optional("styles"))

    def rows(self, sheet: str | None) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cell values of each non-empty row."""
        rel_id = (
            list(self.sheets.values())[0] if sheet is None else self.sheets.get(sheet)
        )
        if rel_id is None:
            return
        row_number = 0
        for _, row in ElementTree.iterparse(self.archive.open(self.parts[rel_id])):
            if row.tag.endswith("}row"):
                namespace = row.tag.removesuffix("row")
                row_number = int(row.get("r", row_number + 1))
                cells, column = {}, 0
                for cell in row.findall(namespace + "c"):
                    column = _parse_column_number(cell.get("r", "")) or column + 1
                    if text := self._text(cell, namespace):
                        cells[column] = text
                row.clear()
                if cells:
                    yield row_number, [cells.get(i + 1) for i in range(max(cells))]

    def _text(self, cell: ElementTree.Element, namespace: str) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(namespace + "v")
        if cell_type == "inlineStr":
            return "".join(map(_extract_rich_text, cell.findall(namespace + "is")))
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "n" and int(cell.get("s", 0)) in self.date_styles:
            return _format_serial_date(float(raw_value), self.from_1904)
        if cell_type == "n":
            return format(Decimal(repr(float(raw_value))), "f").removesuffix(".0")
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "d":
            return _format_timestamp(datetime.fromisoformat(raw_value))
        return _unescape(raw_value)

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.archive.read(part))

    def _optional(self, rel_type: str) -> ElementTree.Element:
        return (
            self._parse(self.parts[rel_type])
            if rel_type in self.parts
            else ElementTree.Element(rel_type)
        )

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        directory, name = posixpath.split(part)
        targets = {}
        for rel in self._parse(posixpath.join(directory, "_rels", name + ".rels")):
            target = posixpath.normpath(
                posixpath.join(directory, rel.attrib["Target"])
            ).lstrip("/")
            targets[rel.attrib["Id"]] = targets[
                posixpath.basename(rel.attrib["Type"])
            ] = target
        return targets


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    is_date_format = {str(format_id): True for format_id in _DATE_FORMAT_IDS}
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        fields = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[custom_format.get("numFmtId")] = any(
            letter in fields for letter in "ymdhs"
        )
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if is_date_format.get(style.get("numFmtId"))
    }


def _extract_rich_text(item: ElementTree.Element) -> str:
    namespace = item.tag[: item.tag.find("}") + 1]
    runs = [item, *item.findall(namespace + "r")]
    return _unescape("".join(run.findtext(namespace + "t", "") for run in runs))


def _unescape(text: str) -> str:
    """Decode ``_xHHHH_`` escapes. These are UTF-16 code units, so two may form a surrogate pair."""
    code_units, num_escapes = _ESCAPED_CHARACTER_PATTERN.subn(
        lambda m: chr(int(m[1], 16)), text
    )
    return (
        code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        if num_escapes
        else text
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + int(letter, 36) - 9
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"No sheet has a cell {address}.")
    return number


def _format_serial_date(days: float, from_1904: bool) -> str | None:
    # Excel's 1900 date system includes a nonexistent 29 February 1900, so the epoch is one day
    # later for serials before it.
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if 0 < days < 60 else 30)
    )
    try:
        return _format_timestamp(epoch + timedelta(days=days))
    except (OverflowError, ValueError):
        return None


def _format_timestamp(timestamp: datetime) -> str:
    nearest_second = timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)
    return nearest_second.isoformat(" ", "seconds")
