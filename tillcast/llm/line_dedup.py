"""Remove boilerplate lines, such as menus, footers and banners, repeated across a site's pages.

Uses only native Spark expressions. Lines are counted by hash, and the page text is shuffled at
most once, by page ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from tillcast.functions.evaluation import evaluate_once
from tillcast.llm.joins import deduplicate_by_id, salted_join
from tillcast.llm.web import extract_host
from tillcast.runtime import materialize_as_parquet

_PADDING = " \t\r"


def drop_site_boilerplate(
    pages: DataFrame, max_ratio: float = 0.2, min_pages: int = 3
) -> DataFrame:
    """Drop each host's boilerplate lines from ``pages`` (``page_id``, ``url``, ``text``).

    Every occurrence of a line is dropped if it appears on more than ``max_ratio`` of its host's
    pages and on at least ``min_pages`` of them. A line exactly at the ratio is kept. Lines are
    trimmed, compared by 64-bit hash and counted once per page. Blank lines are always kept.

    Returns one row per page: ``page_id``, ``host``, the remaining ``text``, the original line
    count ``n_lines`` and the dropped line count ``n_dropped``.

    Null text is treated as empty: it has no lines but counts toward its host's page total. Pages
    whose URL is null or has no host keep all their lines. Rows with a null ID are dropped, and
    rows are deduplicated by ID, keeping the greatest host, then text. Empty input returns no rows.
    """
    text = coalesce(col("text").cast("string"), lit("")).alias("text")
    pages = deduplicate_by_id(
        pages.select("page_id", extract_host("url").alias("host"), text), "page_id"
    )
    trimmed_line = nullif(btrim("line", lit(_PADDING)), lit(""))
    lines = (
        pages.where("host IS NOT NULL")
        .select(
            "page_id", "host", posexplode(split("text", "\n")).alias("position", "line")
        )
        .withColumn("line", when(trimmed_line.isNotNull(), xxhash64(trimmed_line)))
    )
    lines = materialize_as_parquet(lines, "lines")
    non_blank_lines = lines.where("line IS NOT NULL")

    host_totals = (
        lines.where("position = 0").groupBy("host").agg(count("*").alias("host_pages"))
    )
    line_counts = non_blank_lines.groupBy("host", "line").agg(
        count_distinct("page_id").alias("pages")
    )
    repeated_lines = materialize_as_parquet(
        line_counts.where(col("pages") >= min_pages), "repeated-lines"
    )
    max_pages = col("host_pages") * lit(max_ratio).cast("decimal(10,9)")
    boilerplate = salted_join(repeated_lines, host_totals, ["host"], "line").where(
        col("pages") > max_pages
    )
    boilerplate = materialize_as_parquet(
        boilerplate.select("host", "line"), "boilerplate"
    )
    dropped_positions = (
        salted_join(non_blank_lines, boilerplate, ["host", "line"], "page_id")
        .groupBy("page_id")
        .agg(collect_list("position").alias("dropped"))
    )

    retained_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return (
        pages.join(dropped_positions, "page_id", "left")
        .withColumn("dropped", coalesce("dropped", array()))
        .select("*", evaluate_once(lines=split("text", "\n")))
        .select(
            "page_id",
            "host",
            array_join(
                transform(retained_positions, lambda pos: get("lines", pos)), "\n"
            ).alias("text"),
            when(col("text") == "", 0).otherwise(size("lines")).alias("n_lines"),
            size("dropped").alias("n_dropped"),
        )
    )
