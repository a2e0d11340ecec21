"""Convert decoded file blocks to a single DataFrame of strings, matching columns by header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    avg,
    coalesce,
    concat,
    format_string,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    posexplode_outer,
    size,
    transform,
    when,
)

from tillcast.functions.names import quoted
from tillcast.sources.files import LINEAGE_COLUMNS

MAX_COLUMNS = 16_384


def blocks_to_table(
    blocks: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per record with ``file_path``, ``row_no`` and ``columns`` as strings.

    Each column maps to the leftmost matching header (case-insensitive), or is null if none matches.
    By default all columns of all files are included, which takes an extra pass to collect headers.
    """
    if not columns:
        max_record_width = array_max(
            transform("records", lambda row: size(row["cells"]))
        )
        blocks = with_unique_header(blocks, greatest(size("header"), max_record_width))
        columns = collect_headers(blocks)
    # With a non-outer generator, Spark would decode each block twice: once to check if it is empty.
    records_df = with_column_positions(blocks, columns).select(
        "*", inline_outer("records")
    )
    cell_exprs = [
        f"get(cells, places[{i}]) AS {quoted(name)}" for i, name in enumerate(columns)
    ]
    return records_df.where("row_no IS NOT NULL").selectExpr(
        *LINEAGE_COLUMNS, *cell_exprs
    )


def with_column_positions(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``places``: the first zero-based index of each column in ``header``, or -1 if missing."""
    header = transform("header", lambda name: lower(name))
    target_names = lit([name.lower() for name in columns]).cast("array<string>")
    positions = transform(
        target_names, lambda name: array_position(header, name).cast("int") - 1
    )
    return blocks.withColumn("places", positions)


def with_unique_header(blocks: DataFrame, width: Column) -> DataFrame:
    """Normalize ``header`` to an array of ``width`` unique lowercase names.

    Missing headers become ``column_N``, and duplicates are suffixed with ``_2``, ``_3`` and so on.
    """

    def base_name(_: Column, index: Column) -> Column:
        return coalesce(
            lower(get("header", index)), format_string("column_%d", index + 1)
        )

    def unique_name(name: Column, index: Column) -> Column:
        seen_names = concat(lit(list(LINEAGE_COLUMNS)), F.slice("header", 1, index))
        dup_count = size(F.filter(seen_names, lambda other: other == name))
        return when(
            dup_count > 0, format_string("%s_%d", name, dup_count + 1)
        ).otherwise(name)

    padded_df = blocks.withColumn(
        "header", transform(array_repeat(lit(0), width), base_name)
    )
    return padded_df.withColumn("header", transform("header", unique_name))


def collect_headers(blocks: DataFrame) -> list[str]:
    """Return distinct headers by average position, or ``column_1`` since a table needs a column."""
    positions_df = blocks.select(
        posexplode_outer("header").alias("place", "name")
    ).dropna()
    avg_positions_df = positions_df.groupBy("name").agg(avg("place").alias("place"))
    headers = avg_positions_df.orderBy("place", "name").take(MAX_COLUMNS + 1)
    if len(headers) > MAX_COLUMNS:
        raise ValueError(f"The files have over {MAX_COLUMNS} different headers.")
    return [header["name"] for header in headers] or ["column_1"]
