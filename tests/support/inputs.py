"""Builders for small test inputs. All sales, stores and files here are synthetic."""

import io
import random
from datetime import date, timedelta
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.operators.cleaning import clean_lines
from tillcast.sources.tables import SALES_SCHEMA

STORE_KEYS = ["store_id"]
STORE_SCHEMA = StructType([StructField("store_id", LongType())])
SALES_HEADER = ["InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice", "Store_ID"]
# Cell style indexes 0 to 4 in a generated workbook, named after their number formats.
GENERAL, BUILT_IN_DATE, CUSTOM_DATE, UNIT_SUFFIX, RED_NUMBER = range(5)

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES = """
    <numFmts>
        <numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
        <numFmt numFmtId="165" formatCode="0.00&quot; days&quot;"/>
        <numFmt numFmtId="166" formatCode="[Red]0.0"/>
    </numFmts>
    <cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
    <cellXfs>
        <xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/>
        <xf numFmtId="165"/><xf numFmtId="166"/>
    </cellXfs>"""


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples, treating naive ``timestamp`` values as UTC."""
    schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def day(day_no):
    """Return the date for a day number, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_no)


def make_sale(day_no, price, store=1, invoice="A", quantity=1):
    """Build a raw sales line timestamped at noon on the given day."""
    return invoice, f"{day(day_no)} 12:00:00", str(quantity), str(price), store


def random_sales(days=30, stores=(1, 2, None), lines=300, seed=1):
    """Generate raw sales with date gaps, returns, shared or missing invoices and sub-cent prices."""
    rng = random.Random(seed)
    open_days = [day_no for day_no in range(1, days + 1) if day_no % 9]
    return [
        make_sale(
            rng.choice(open_days),
            rng.randrange(200_000) / 10_000,
            rng.choice(stores),
            rng.choice(["A", "a", "B", "C", "", None]),
            rng.choice([-1, 1, 2, 3, 5]),
        )
        for _ in range(lines)
    ]


def transactions(spark, sales):
    return clean_lines(make_df(spark, sales, SALES_SCHEMA))


def make_bundle(spark, file_bodies):
    """Create a DataFrame of files from a path-to-body mapping, encoding text as UTF-8."""
    rows = [
        (path, b.encode() if isinstance(b, str) else b)
        for path, b in file_bodies.items()
    ]
    return make_df(spark, rows, "file_path string, file_body binary")


def to_csv_text(rows):
    return "".join(
        ",".join("" if v is None else str(v) for v in row) + "\n" for row in rows
    )


def to_parquet_bytes(**columns):
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def raw_cell(content, cell_type=None, style=None):
    """Build a cell from raw XML, for cases that plain Python values cannot express."""
    attributes = {"t": cell_type, "s": style}.items()
    return "".join(f' {name}="{value}"' for name, value in attributes if value), content


def make_workbook(sheets, shared_strings=(), from_1904=False):
    """Build an XLSX from rows by sheet name, numbering parts in reverse and skipping None cells."""
    part_numbers = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="s{n}"/>'
        for name, n in part_numbers.items()
    )
    relationships = [
        (f"s{n}", "worksheet", f"worksheets/sheet{n}.xml")
        for n in part_numbers.values()
    ]
    relationships += [
        ("t", "sharedStrings", "/xl/sharedStrings.xml"),
        ("f", "styles", "styles.xml"),
    ]
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "_rels/.rels": _links([("w", "officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(relationships),
        "xl/workbook.xml": f"""<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">
            <workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>""",
        "xl/styles.xml": f'<styleSheet xmlns="{_MAIN_NS}">{_STYLES}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{strings_xml}</sst>',
        **{
            f"xl/worksheets/sheet{part_numbers[name]}.xml": _sheet_xml(sheets[name])
            for name in sheets
        },
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def _links(relationships):
    elements = (
        f'<Relationship Id="{i}" Type="{_RELATIONSHIPS_NS}/{t}" Target="{target}"/>'
        for i, t, target in relationships
    )
    return f"<Relationships>{''.join(elements)}</Relationships>"


def _sheet_xml(rows):
    xml = []
    for row_no, row in enumerate(rows, 1):
        cells = [
            _cell_xml(f"{chr(65 + i)}{row_no}", v)
            for i, v in enumerate(row)
            if v is not None
        ]
        xml.append(f'<row r="{row_no}">{"".join(cells)}</row>' if cells else "")
    return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{"".join(xml)}</sheetData></worksheet>'


def _cell_xml(address, value):
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        value = raw_cell(f"<is><t>{text}</t></is>", "inlineStr")
    attributes, content = (
        value if isinstance(value, tuple) else raw_cell(f"<v>{value!r}</v>")
    )
    return f'<c r="{address}"{attributes}>{content}</c>'
