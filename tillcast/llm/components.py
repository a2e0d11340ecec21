"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tillcast.llm.joins import salted_join
from tillcast.runtime import materialize_as_parquet

_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with the smallest id reachable from it, as ``component``.

    ``edges`` has two id columns. Each iteration ranks the nodes with a new seed and relabels every
    node with the lowest-ranked of itself and its neighbours. This shrinks any graph by a constant
    factor, so even a long chain converges in a logarithmic number of iterations. The neighbours of
    high-degree nodes are aggregated before the shuffle, and the joins read materialized tables,
    whose skewed keys are split by adaptive query execution.
    """
    edges = materialize_as_parquet(_normalize_edges(edges.toDF("a", "b")), "edges")
    mappings = []
    while num_partitions := math.ceil(edges.count() / _EDGES_PER_TASK):
        min_endpoint = least(
            *(_node_rank(endpoint, len(mappings)) for endpoint in "ab")
        ).alias("end")
        endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
        labels = endpoints.groupBy("node").agg(F.min("end")["id"].alias("name"))
        mappings.append(
            materialize_as_parquet(labels.coalesce(num_partitions), "contraction")
        )
        contracted = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
        edges = materialize_as_parquet(contracted.coalesce(num_partitions), "edges")
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    while mappings:
        labels = materialize_as_parquet(
            _relabel_nodes(mappings.pop(), "name", labels), "contraction"
        )
    component_ids = labels.groupBy("name").agg(F.min("node").alias("component"))
    return salted_join(labels, component_ids, ["name"], "node").select(
        "node", "component"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _node_rank(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("id")
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(node_col, "_new"), node_col, "left")
    return joined.withColumn(node_col, coalesce("_new", node_col)).select(df.columns)
