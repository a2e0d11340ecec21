"""Helpers for small synthetic corpora, and edge-case rows that every operator must handle."""

import random
import string

import pyarrow as pa
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

DOCS_SCHEMA = "doc_id long, text string"
# Column names the operators use internally. Input columns with these names must not affect results.
CLASHING_NAMES = """
    _salt _word anchor bucket budget component_id count digest directory end findings host
    keep_id line maybe_wanted n outcome position profile response score size start words""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema_ddl=DOCS_SCHEMA):
    """Create a DataFrame from the rows, adding dummy columns to expose name collisions."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
    dummy_col = create_map(lit("any"), lit(1))
    return df.withColumns(
        {name: dummy_col for name in CLASHING_NAMES if name not in schema.names}
    )


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def lowercase_ascii(text):
    return (text or "").translate(_LOWER)


def random_words(count, seed, vocabulary=100_000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count, seed, vocabulary=100_000):
    return " ".join(random_words(count, seed, vocabulary))


def texts_by_id(rows):
    """Map each non-null ID to its lexicographically greatest text, treating null text as empty."""
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    return dict(sorted_rows)


EDGE_CASE_DOCS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\r\n"),
    (-4, "a repeated row"),
    (-4, "a repeated row"),
    (-3, "one id, first text"),
    (-3, "one id, second text"),
    (-2, "One ID, second text"),
    (None, "a repeated row"),
    (-(2**63), "Ünïcode 😀 \x00 İ ΟΔΟΣ"),
    (2**63 - 1, "ünïcode 😀 \x00 İ ΟΔΟΣ"),
]
