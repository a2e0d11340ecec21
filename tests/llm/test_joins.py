"""Test the join and array helpers shared by the operators."""

from itertools import accumulate

from pyspark.sql.functions import col, expr, spark_partition_id

from tests.llm.corpus import EDGE_CASE_DOCS, table, texts_by_id
from tests.support.compare import assert_rows_equal, collect_column
from tillcast.llm import joins
from tillcast.llm.expressions import exclusive_prefix_sums


def test_salted_join_matches_regular_join_and_distributes_skewed_and_null_keys(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key")
    skewed_df = spark.range(30_000).select("id", join_key)
    lookup_df = spark.range(0, 30_000, 7).selectExpr("id AS key", "-id AS fact")
    for how in ("inner", "left"):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id", how)
        assert_rows_equal(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = collect_column(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 7000


def test_id_joins_stay_exact_with_saturated_bloom_filter(spark, monkeypatch):
    docs = spark.range(2000).toDF("doc_id")
    ids = spark.range(0, 3000, 3).toDF("doc_id")
    assert (
        joins.with_bloom_flag(docs, ids, "doc_id").where("maybe_wanted").count() == 667
    )
    monkeypatch.setattr(joins, "SCREEN_WORDS", 16)
    assert (
        joins.with_bloom_flag(docs, ids, "doc_id").where("maybe_wanted").count() > 1000
    )
    assert sorted(collect_column(joins.join_on_ids(docs, ids))) == list(
        range(0, 2000, 3)
    )
    assert sorted(collect_column(joins.exclude_ids(docs, ids))) == [
        n for n in range(2000) if n % 3
    ]


def test_prepare_texts_returns_one_text_per_id(spark):
    assert_rows_equal(
        joins.prepare_texts(table(spark, EDGE_CASE_DOCS)),
        texts_by_id(EDGE_CASE_DOCS).items(),
    )


def test_prefix_sums_carry_across_blocks(spark):
    arrays = [list(range(length)) for length in (0, 1, 128, 129, 1000)]
    df = table(spark, [(values,) for values in arrays], "numbers array<int>")
    expected = [list(accumulate(values, initial=0))[:-1] for values in arrays]
    assert collect_column(df.select(exclusive_prefix_sums(col("numbers")))) == expected
