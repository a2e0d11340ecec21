"""Load a landing directory of CSV, Excel and Parquet files into one transaction table."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.operators.inbox import STATUS_OK, infer_file_layouts, extract_valid_lines
from tillcast.runtime import materialize, run_concurrently
from tillcast.sources.mixed import parse_mixed_blocks
from tillcast.sources.results import write_parquet


class LoadedInbox(NamedTuple):
    """The written outputs: cleaned transactions and quarantined files with their status."""

    transactions: DataFrame
    quarantine: DataFrame


def load_inbox(files: DataFrame, output_dir: str) -> LoadedInbox:
    """Overwrite ``transactions``, ``quarantine`` and the per-file ``layouts`` in ``output_dir``.

    Each file is parsed once and cleaned using its own layout, so a bad file cannot affect others.
    """
    blocks_df = materialize(parse_mixed_blocks(files))
    layouts_df = write_parquet(infer_file_layouts(blocks_df), f"{output_dir}/layouts")
    quarantine_df = layouts_df.where(col("status") != STATUS_OK).drop("places")
    output_dfs = run_concurrently(
        files.sparkSession,
        partial(
            write_parquet,
            extract_valid_lines(blocks_df, layouts_df),
            f"{output_dir}/transactions",
        ),
        partial(write_parquet, quarantine_df, f"{output_dir}/quarantine"),
    )
    return LoadedInbox(*output_dfs)
