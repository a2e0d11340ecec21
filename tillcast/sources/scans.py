"""Repartition inputs that Spark cannot split finely enough to use all cores.

Large inputs and streams are returned unchanged, without a shuffle.
"""

import math

from pyspark.sql import Column, DataFrame

# With this few partitions, one task already has a third of the rows, so hash partitioning on a
# skewed key that holds a third of the rows cannot make the skew worse.
_MAX_NARROW_SCAN_PARTITIONS = 3
# Above this many tasks per core, no single file (at most 2 GB) can dominate the input.
_TASK_WAVE_THRESHOLD = 16
# For sparse series, this much compressed input expands to about 100 MB of sorted daily rows.
SOURCE_BYTES_PER_TASK = 8 * 2**20


def repartition_narrow_scan(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a scan of at most three partitions across all cores before expensive parsing."""
    num_tasks, num_cores = _get_task_and_core_counts(df)
    return (
        df.repartition(num_cores, key)
        if num_tasks <= _MAX_NARROW_SCAN_PARTITIONS < num_cores
        else df
    )


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across all cores, since decoding costs far more than shuffling."""
    num_tasks, num_cores = _get_task_and_core_counts(files)
    return files.repartition(num_cores, "file_path") if num_tasks < num_cores else files


def repartition_blocks(
    blocks: DataFrame, files: DataFrame, first_row: Column | str
) -> DataFrame:
    """Repartition the blocks of ``files`` across all cores to avoid skew from one large file."""
    num_tasks, num_cores = _get_task_and_core_counts(files)
    if num_tasks > _TASK_WAVE_THRESHOLD * num_cores:
        return blocks
    return blocks.repartition(max(num_tasks, num_cores), "file_path", first_row)


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits so they are the same for every action, without persisting it.

    Spark otherwise recomputes file splits for each action from the current number of cores.
    """
    jdf, spark = df._jdf, df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def estimate_partition_count(df: DataFrame) -> int | None:
    """Estimate a partition count proportional to the size of the source files of ``df``.

    Return None if one partition per core is enough, or if ``df`` has no file sources.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(leaves.size())]
    relations = [
        source.relation()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    ]
    unknown_size = 2**63 - 1
    source_bytes = sum(
        size for rel in relations if (size := rel.sizeInBytes()) < unknown_size
    )
    num_partitions = math.ceil(source_bytes / SOURCE_BYTES_PER_TASK)
    return (
        num_partitions
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def _get_task_and_core_counts(df: DataFrame) -> tuple[float, int]:
    num_tasks = math.inf if df.isStreaming else df.rdd.getNumPartitions()
    return num_tasks, df.sparkSession.sparkContext.defaultParallelism
