"""Incrementally loaded Parquet tables with idempotent writes, so jobs can be retried safely.

Each load is a regular Spark write to ``load_id=<n>`` under the table directory, and is committed
once Spark writes its ``_SUCCESS`` marker. An interrupted load is therefore invisible to readers
and overwritten on retry, a committed load is never applied twice, and earlier loads are
immutable. A table supports only one writer at a time.

With ``by_month``, each load is also partitioned by the month of its ``date`` column, so that
readers can prune the months they do not need.
"""

import math
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, greatest, least, lit, year
from pyspark.sql.types import StructType

from tillcast.functions.names import quoted
from tillcast.sources.storage import SUCCESS_MARKER_OPTIONS, glob_paths

NO_LOAD_ID = -1
# Months are clamped to this range so that mistyped dates cannot create thousands of partitions.
_FIRST_MONTH, _LAST_MONTH = 201001, 204912


class TablePartition(NamedTuple):
    """A partition directory: a whole load, or one month of a load if partitioned by month."""

    load_id: int
    month: int | None


def month_partition_key(date_col: str) -> Column:
    """Return the month partition key for a date column, such as 202401."""
    month = year(date_col) * 100 + F.month(date_col)
    return least(greatest(month, lit(_FIRST_MONTH)), lit(_LAST_MONTH))


def collect_partition_months(df: DataFrame) -> set[int]:
    """Return the distinct month partition keys of the ``date`` column."""
    return set(df.agg(collect_set(month_partition_key("date"))).first()[0])


@dataclass(frozen=True)
class AppendTable:
    """An append-only table made up of all its committed loads."""

    spark: SparkSession
    path: str
    schema: StructType
    by_month: bool = False

    def loads(self, after: int = NO_LOAD_ID) -> list[int]:
        """Return the committed load IDs greater than ``after``, in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/load_id=*/_SUCCESS")
        load_ids = (_parse_partition_value(marker.split("/")[-2]) for marker in markers)
        return sorted(load_id for load_id in load_ids if load_id > after)

    def last_load(self) -> int:
        """Return the latest committed load ID, or ``NO_LOAD_ID`` if there is none."""
        return max(self.loads(), default=NO_LOAD_ID)

    def parts(self) -> list[TablePartition]:
        """List the partitions of all committed loads."""
        committed_ids = set(self.loads())
        if not self.by_month:
            return [TablePartition(load_id, None) for load_id in committed_ids]
        paths = glob_paths(self.spark, f"{self.path}/load_id=*/year_month=*")
        partitions = (
            TablePartition(*map(_parse_partition_value, path.split("/")[-2:]))
            for path in paths
        )
        return [p for p in partitions if p.load_id in committed_ids]

    def append(self, load_id: int, df: DataFrame) -> None:
        """Append ``df`` unless the load is already committed. IDs must be >= 0 and increasing."""
        committed_ids = self.loads()
        if load_id in committed_ids:
            return
        if load_id <= max(committed_ids, default=NO_LOAD_ID):
            raise ValueError(
                f"Load {load_id} is not newer than the last load of {self.path}."
            )
        df = df.selectExpr(*map(quoted, self.schema.names))
        writer = df.write
        if self.by_month:
            # Write a few large files sorted by date so that date filters can skip most of a month.
            df = df.withColumn("year_month", month_partition_key("date")).hint(
                "rebalance", "year_month"
            )
            writer = df.sortWithinPartitions("year_month", "date").write.partitionBy(
                "year_month"
            )
        writer = writer.options(
            **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(self._folder(TablePartition(load_id, None)), mode="overwrite")

    def read(self) -> DataFrame:
        """Read all committed loads."""
        return self.read_loads(self.loads()).drop("load_id")

    def read_loads(self, load_ids: Sequence[int]) -> DataFrame:
        """Read the given committed loads, including the ``load_id`` column."""
        return self.read_parts([TablePartition(load_id, None) for load_id in load_ids])

    def read_parts(self, partitions: Sequence[TablePartition]) -> DataFrame:
        """Read the given partitions, including the ``load_id`` column."""
        schema = StructType([*self.schema]).add("load_id", "long")
        reader = self.spark.read.schema(schema)
        if not partitions:
            return reader.parquet().where("false")
        df = reader.option("basePath", self.path).parquet(
            *map(self._folder, partitions)
        )
        return df.drop("year_month")

    def _folder(self, partition: TablePartition) -> str:
        load_dir = f"{self.path}/load_id={partition.load_id}"
        return (
            load_dir
            if partition.month is None
            else f"{load_dir}/year_month={partition.month}"
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per ``key``, partitioned by month if ``date`` is in it.

    Each column takes its value from the latest load, unless ``combine`` maps it to an aggregate
    such as "sum" or "max". Aggregates apply across all loads, so updating them requires no read.

    An upsert writes only the changed rows. Readers merge each month's latest snapshot with
    subsequent loads. Once ``loads_per_snapshot`` loads have modified a month, it is compacted
    into a new snapshot, which keeps reads fast without rewriting unchanged months.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    combine: Mapping[str, str] = field(default_factory=dict)
    loads_per_snapshot: int = 20

    @property
    def changes(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/changes", self.schema, "date" in self.key
        )

    @property
    def snapshots(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.path}/snapshots", self.schema, "date" in self.key
        )

    def last_load(self) -> int:
        """Return the latest committed load ID, or ``NO_LOAD_ID`` if there is none."""
        return max(self.changes.last_load(), self.snapshots.last_load())

    def upsert(self, load_id: int, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, unless the load was already applied."""
        if NO_LOAD_ID < load_id <= self.snapshots.last_load():
            return
        self.changes.append(load_id, df)
        if len(load_ids := self.changes.loads()) < self.loads_per_snapshot:
            return
        load_counts = Counter(p.month for p in self._live_parts(math.inf, None)[1])
        if months_to_compact := {
            month for month, n in load_counts.items() if n >= self.loads_per_snapshot
        }:
            self.snapshots.append(load_ids[-1], self.read(months=months_to_compact))

    def versions(
        self, as_of_load: float = math.inf, months: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read the unmerged row versions with their ``load_id``, optionally only for ``months``."""
        return self._read_parts(*self._live_parts(as_of_load, months))

    def read(
        self,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
        as_of_load: float = math.inf,
        months: Collection[int | None] | None = None,
    ) -> DataFrame:
        """Read the current rows. ``key_filter`` selects rows by key before versions are merged."""
        snapshots, changes = self._live_parts(as_of_load, months)
        df = self._read_parts(snapshots, changes)
        df = key_filter(df) if key_filter else df
        if len({p.month for p in snapshots + changes}) < len(snapshots + changes):
            agg_exprs = [
                self._combined(name)
                for name in self.schema.names
                if name not in self.key
            ]
            # Grouping by a constant prevents an empty table with no key from returning a row.
            df = df.groupBy(*self.key, lit(True)).agg(*agg_exprs)
        return df.selectExpr(*map(quoted, self.schema.names))

    def _combined(self, name: str) -> Column:
        column = quoted(name)
        if name in self.combine:
            return expr(f"{self.combine[name]}({column}) AS {column}")
        return expr(f"max_by({column}, load_id) AS {column}")

    def _read_parts(
        self, snapshots: Sequence[TablePartition], changes: Sequence[TablePartition]
    ) -> DataFrame:
        return self.snapshots.read_parts(snapshots).union(
            self.changes.read_parts(changes)
        )

    def _live_parts(
        self, as_of_load: float, months: Collection[int | None] | None
    ) -> tuple[list[TablePartition], list[TablePartition]]:
        """Return each month's latest snapshot partition and the change partitions after it."""

        def select_partitions(table: AppendTable) -> list[TablePartition]:
            partitions = (
                p for p in table.parts() if months is None or p.month in months
            )
            return sorted(p for p in partitions if p.load_id <= as_of_load)

        snapshot_ids = {p.month: p.load_id for p in select_partitions(self.snapshots)}
        changes = [
            p
            for p in select_partitions(self.changes)
            if p.load_id > snapshot_ids.get(p.month, NO_LOAD_ID)
        ]
        return [
            TablePartition(load_id, month) for month, load_id in snapshot_ids.items()
        ], changes


def _parse_partition_value(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])
