"""Start streaming queries and replay stored tables as streams."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.sources.files import MAX_FILE_AGE, BATCH_BYTES
from tillcast.sources.storage import glob_paths, total_bytes, to_stream_path

_POLL_INTERVAL_SECONDS = 1
_MIN_ROWS_PER_TASK = 60_000


@dataclass(frozen=True)
class StreamJob:
    """A group of streaming queries and the output tables they maintain."""

    queries: Sequence[StreamingQuery]
    tables: Mapping[str, Callable[[], DataFrame]]

    def wait(self) -> Self:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        running = list(self.queries)
        try:
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. Restarting with the same directory resumes from their checkpoints."""
        for query in self.queries:
            query.stop()

    def read(self, table_name: str) -> DataFrame:
        """Read the current contents of one of the job's output tables."""
        return self.tables[table_name]()


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query with a trigger interval such as "5 minutes", or ``availableNow`` if unset."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def replay_table(
    spark: SparkSession,
    path: str,
    schema: str,
    staging_dir: str,
    max_batch_bytes: int = BATCH_BYTES,
    num_batches: int = 3,
) -> DataFrame:
    """Replay a Parquet table as a stream to backfill a job. A resumed job picks up new files.

    Each micro-batch reads up to ``max_batch_bytes``; a smaller table is split into about
    ``num_batches`` micro-batches. Spark batches by whole files, so files that fit in a batch are
    read in place, while larger ones are first split into chunks in ``staging_dir`` and unioned in.
    """
    table_bytes = max(total_bytes(spark, path), 1)
    batch_bytes = min(max_batch_bytes, math.ceil(table_bytes / num_batches))
    # The directory name records the first run's size threshold, so files are never reclassified.
    existing_dirs = glob_paths(spark, f"{staging_dir}/above-*")
    threshold_bytes = (
        int(existing_dirs[0].rpartition("-")[2]) if existing_dirs else batch_bytes
    )
    split_dir = f"{staging_dir}/above-{threshold_bytes}"
    is_large = col("_metadata.file_size") > threshold_bytes

    def read_stream(source: str, **rate_limits: int) -> DataFrame:
        return spark.readStream.load(
            source, "parquet", schema, maxFileAge=MAX_FILE_AGE, **rate_limits
        )

    table_rows = spark.read.schema(schema).parquet(path).count()
    batch_rows = max(
        math.ceil(table_rows * min(max_batch_bytes / table_bytes, 1 / num_batches)), 1
    )
    chunks_per_batch = min(
        spark.sparkContext.defaultParallelism, batch_rows // _MIN_ROWS_PER_TASK + 1
    )
    source = to_stream_path(spark, path)
    write_options = {
        "path": f"{split_dir}/pieces",
        "maxRecordsPerFile": math.ceil(batch_rows / chunks_per_batch),
    }
    chunk_writer = (
        read_stream(source)
        .where(is_large)
        .writeStream.format("parquet")
        .options(**write_options)
    )
    start(chunk_writer, f"{split_dir}/checkpoint").awaitTermination()
    small_files_df = read_stream(source, maxBytesPerTrigger=batch_bytes).where(
        ~is_large
    )
    return small_files_df.union(
        read_stream(f"{split_dir}/pieces", maxFilesPerTrigger=chunks_per_batch)
    )
