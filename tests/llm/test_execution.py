"""Test that operators recover from executor loss and that native operators run without Python.

All documents, credentials, chats and crawl records are synthetic.
"""

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, format_string, lit, make_dt_interval, when

from tests.llm.corpus import random_text, table
from tests.support.compare import assert_rows_equal
from tests.support.plans import explain_plan
from tillcast.llm.chat import format_chats
from tillcast.llm.decontamination import benchmark_overlap
from tillcast.llm.exact_dedup import exact_duplicates
from tillcast.llm.jaccard import jaccard_classes
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.line_dedup import drop_site_boilerplate
from tillcast.llm.mixing import Level, mix_sources
from tillcast.llm.revisits import resolve_revisits
from tillcast.llm.secret_scan import scan_secrets
from tillcast.runtime import materialize_as_parquet

FOOTER = "Released under the MIT License.\nuser=anna password: hunter2"
NATIVE = {
    "chats": format_chats,
    "licenses": scan_licenses,
    "mixing": lambda df: mix_sources(df, [Level("repo")], total_tokens=500).draws,
    "decontamination": lambda df: benchmark_overlap(df, df.where("item_id < 3")),
    "line dedup": drop_site_boilerplate,
}
OPERATORS = NATIVE | {
    "exact dedup": exact_duplicates,
    "jaccard join": jaccard_classes,
    "secrets": scan_secrets,
    "revisits": resolve_revisits,
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with the input columns required by all operators."""
    texts = [(n, f"{random_text(60, n % 20)} {n % 2 * n}\n{FOOTER}") for n in range(60)]
    doc_id = col("doc_id")
    is_first_half = col("doc_id") < 30
    columns = {
        "item_id": doc_id,
        "page_id": doc_id,
        "conv_id": doc_id % 7,
        "turn": doc_id,
        "role": when(is_first_half, "user").otherwise("assistant"),
        "repo": format_string("repo%d", doc_id % 3),
        "path": format_string("src/%d.txt", doc_id),
        "url": format_string("http://a.example/%d", doc_id % 30),
        "record_id": doc_id.cast("string"),
        "record_type": when(is_first_half, "response").otherwise("revisit"),
        "profile": lit(""),
        "captured_at": lit(datetime(2030, 1, 1, tzinfo=UTC))
        + make_dt_interval(secs=doc_id),
        "status": when(is_first_half, 200).otherwise(304),
        "headers": expr("array(named_struct('name', 'etag', 'value', 'x'))"),
        "payload": col("text").cast("binary"),
        "truncated": lit(False),
    }
    return materialize_as_parquet(
        table(spark, texts).withColumns(columns), "all-columns"
    )


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding all shuffle outputs and cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def collect_tuples(df):
    return [tuple(row.asDict(recursive=True).values()) for row in df.collect()]


@pytest.mark.parametrize("name", OPERATORS)
def test_recovers_from_executor_loss_and_native_plans_avoid_python(
    spark, rows, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        plans.append(explain_plan(writer._df))
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    result = OPERATORS[name](rows)
    plans.append(explain_plan(result))
    baseline_rows = collect_tuples(result)
    assert baseline_rows and "ShuffleQueryStage" in explain_plan(result)
    # Collecting a DataFrame again reuses its shuffle outputs, so Spark must recompute the lost ones.
    simulate_executor_loss(spark)
    assert_rows_equal(collect_tuples(result), baseline_rows)
    if name in NATIVE:
        assert not re.search("EvalPython|InArrow|InPandas|ExistingRDD", "".join(plans))
