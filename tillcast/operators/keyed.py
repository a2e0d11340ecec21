"""Window and join helpers for series keys, supporting null keys and empty key lists."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

EMPTY_KEY_SCHEMA = StructType()
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def keyed_schema(key_schema: StructType, columns_ddl: str) -> StructType:
    """Build a schema of the series keys followed by the columns in ``columns_ddl``."""
    return StructType([*key_schema, *StructType.fromDDL(columns_ddl)])


def date_ordered_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by date.

    Use it only after daily aggregation. Each series then has at most one row per calendar day,
    so high-volume stores do not skew the window partitions.
    """
    return Window.partitionBy(*keys).orderBy("date")


def full_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return an unbounded window per series, sharing its sort with :func:`date_ordered_window`."""
    return date_ordered_window(keys).rowsBetween(*UNBOUNDED_FRAME)


def repartition_by_series(
    daily_df: DataFrame,
    keys: Sequence[str],
    in_key_order: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """Repartition by series so later groupings by series, or series and day, reuse one shuffle.

    ``in_key_order`` uses range partitioning, so a sorted export also avoids an additional
    shuffle.

    If ``partitions`` is not set, Spark coalesces partitions by compressed size. That leaves
    too few for stages that expand the rows and then sort them.
    """
    if not keys:
        return daily_df.repartition(1)
    repartition = daily_df.repartitionByRange if in_key_order else daily_df.repartition
    return repartition(partitions, *keys) if partitions else repartition(*keys)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left`` only."""
    if not keys:
        raise ValueError("A join needs at least one key.")
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_series_attributes(
    table: DataFrame, attributes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``attributes_df``, which must have at most one row per series, onto ``table``."""
    if keys:
        return null_safe_join(table, attributes_df, keys, "left")
    return table.withColumns(
        {name: attributes_df.select(name).scalar() for name in attributes_df.columns}
    )


def restrict_to(table: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi join ``table`` with ``wanted`` on ``keys``, or return all rows if ``keys`` is empty."""
    return (
        null_safe_join(table, wanted.select(*keys).distinct(), keys, "semi")
        if keys
        else table
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(
    dfs: Sequence[DataFrame], keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Full outer join in one shuffle. Each input must be unique on ``keys`` plus ``extra_keys``."""
    union_df = repartition_by_series(union_by_name(dfs), keys)
    agg_exprs = [
        F.max(name).alias(name)
        for name in union_df.columns
        if name not in (*keys, *extra_keys)
    ]
    return union_df.groupBy(*keys, *extra_keys).agg(*agg_exprs)
