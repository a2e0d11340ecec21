"""Read a CSV file or a directory of CSV files as one DataFrame of string columns.

Parsing follows :mod:`tillcast.sources.csv_text` regardless of file size. Spark's CSV reader applies
one file's column order to all files, and cannot split a file with quoted line breaks. This reader
instead splits files across tasks as plain text. A first pass computes the quote state at the end
of each split, which identifies the splits that start mid-record. Only those are shuffled, to merge
them with their predecessors; all other splits are parsed into records without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from tillcast.runtime import register_module_by_value
from tillcast.sources.csv_text import (
    NOT_UTF8_MESSAGE,
    field_text,
    split_raw_fields,
    split_fields,
)
from tillcast.sources.files import BLOCK_ROWS
from tillcast.sources.headers import (
    collect_headers,
    with_column_positions,
    with_unique_header,
)
from tillcast.sources.scans import with_fixed_splits

register_module_by_value(__name__)

# Match a line that ends inside quotes: one pattern for starting outside quotes, one for inside.
_TEXT, _BARE = r'(?:[^"]|"")*', r'(?:[^",][^,]*)?'
_OPEN_QUOTE_PATTERN = rf'(?:(?:"{_TEXT}")?{_BARE},)*"{_TEXT}'
_ENDS_IN_QUOTE_PATTERNS = (
    rf"^{_OPEN_QUOTE_PATTERN}$",
    rf'^{_TEXT}(?:"{_BARE},{_OPEN_QUOTE_PATTERN})?$',
)

_SPLIT_SCHEMA = """
    file_path string, start long, is_whole boolean, is_utf8 boolean, ends_open array<boolean>,
    first_record string"""
_BLOCK_SCHEMA = "file_path string, header string, chunk array<string>"
_MAX_BROADCAST_SPLITS = 200_000


class _SplitMetadata(NamedTuple):
    """Cross-split metadata needed by tasks. Like Spark's plan, it has at most one entry per split.

    ``headers`` covers all multi-split files, plus one single-split file per distinct header.
    ``runs`` maps each split that shares a record with an adjacent split to the start offset of
    its run, the sequence of consecutive splits that must be read together.
    """

    problems: dict[str, str]
    headers: dict[str, tuple[int, str]]
    runs: dict[tuple[str, int], int]


class CsvFolder:
    """Reader for the CSV files under ``path``. The constructor eagerly runs the first pass."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        lines_df = spark.read.text(
            path, lineSep="\n", recursiveFileLookup=True
        ).selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length = _metadata.file_size AS is_whole",
            "binary(value) AS line",
        )
        self._spark = spark
        self._lines = with_fixed_splits(lines_df)
        self._layout = _build_split_metadata(
            self._lines.mapInArrow(_profile_splits, _SPLIT_SCHEMA)
        )

    @property
    def problems(self) -> dict[str, str]:
        """Error messages by path for files skipped due to invalid UTF-8 or an unclosed quote."""
        return self._layout.problems

    def unreadable(self) -> DataFrame:
        """Return :attr:`problems` as a DataFrame of ``file_path`` and ``problem``."""
        return self._as_table(self.problems, "problem")

    def headers(self) -> DataFrame:
        """Return each ``header`` as unique lowercase names, with a sample ``file_path``."""
        path_by_header = {
            header: path for path, (_, header) in self._layout.headers.items()
        }
        return _with_column_names(
            self._as_table(dict(zip(path_by_header.values(), path_by_header)), "header")
        )

    def table(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Read the given ``columns`` (all by default) from the readable files."""
        metadata_broadcast = self._spark.sparkContext.broadcast(
            (set(self.problems), self._layout.headers)
        )
        to_blocks = partial(_split_into_blocks, metadata_broadcast)
        blocks_df = _with_column_names(
            self._whole_records().mapInArrow(to_blocks, _BLOCK_SCHEMA)
        )
        columns = columns or collect_headers(self.headers())
        # One row per record keeps field splitting in codegen and unquotes only the selected fields.
        records_df = with_column_positions(blocks_df, columns).select(
            "places", explode("chunk").alias("record")
        )
        cells_df = records_df.select(
            "places", split_raw_fields(col("record")).alias("cells")
        )
        fields = [expr(f"get(cells, places[{i}])") for i in range(len(columns))]
        return cells_df.select(
            [field_text(field).alias(name) for field, name in zip(fields, columns)]
        )

    def _as_table(self, values_by_path: dict[str, str], value_column: str) -> DataFrame:
        columns = [
            pa.array(list(values), pa.string())
            for values in (values_by_path, values_by_path.values())
        ]
        return self._spark.createDataFrame(
            pa.table(columns, ["file_path", value_column])
        )

    def _whole_records(self) -> DataFrame:
        """Regroup lines so each (``file_path``, ``start``) group aligns with record boundaries."""
        if not self._layout.runs:
            return self._lines
        run_rows = [
            (*split, run_start) for split, run_start in self._layout.runs.items()
        ]
        runs_df = self._spark.createDataFrame(
            run_rows, "file_path string, start long, run long"
        )
        use_broadcast = len(run_rows) <= _MAX_BROADCAST_SPLITS
        lines_df = self._lines.withColumn("position", monotonically_increasing_id())
        lines_df = lines_df.join(
            broadcast(runs_df) if use_broadcast else runs_df,
            ["file_path", "start"],
            "left",
        )
        # A shuffle join loses line order, so without a broadcast every split must be re-sorted.
        skip_shuffle = isnull("run") & lit(use_broadcast)
        merged_df = (
            lines_df.where(~skip_shuffle)
            .withColumn("run", coalesce("run", "start"))
            .repartition("file_path", "run")
            .sortWithinPartitions("file_path", "start", "position")
            .withColumn("start", col("run"))
        )
        return lines_df.where(skip_shuffle).union(merged_df).select(self._lines.columns)


def _with_column_names(df: DataFrame) -> DataFrame:
    parsed_df = df.withColumn("header", split_fields(col("header")))
    return with_unique_header(parsed_df, size("header"))


def _build_split_metadata(splits_df: DataFrame) -> _SplitMetadata:
    metadata = _SplitMetadata({}, {}, {})
    header_start = F.min(when(isnotnull("first_record"), col("start")))
    has_header = col("start") == header_start.over(Window.partitionBy("file_path"))
    splits_df = splits_df.withColumn(
        "first_record", when(has_header, col("first_record"))
    )
    is_valid_whole_file = expr("is_whole AND is_utf8 AND NOT ends_open[0]")
    grouped = splits_df.groupBy(
        "first_record", when(~is_valid_whole_file, struct("file_path", "start"))
    )
    deduplicated_df = grouped.agg(
        F.min(struct(*splits_df.columns)).alias("split")
    ).select("split.*")
    sorted_splits = sorted(
        deduplicated_df.collect(), key=attrgetter("file_path", "start")
    )
    for path, file_splits in groupby(sorted_splits, attrgetter("file_path")):
        in_quotes, run_start = False, 0
        for split in file_splits:
            if in_quotes:
                metadata.runs[path, run_start] = metadata.runs[path, split.start] = (
                    run_start
                )
            else:
                run_start = split.start
            in_quotes = split.ends_open[in_quotes]
            if not split.is_utf8:
                metadata.problems[path] = NOT_UTF8_MESSAGE
            elif split.first_record is not None:
                metadata.headers.setdefault(path, (run_start, split.first_record))
            elif in_quotes and path not in metadata.headers:
                metadata.problems.setdefault(
                    path, "A quote in the header is not closed."
                )
        if in_quotes:
            metadata.problems.setdefault(path, "A quote is never closed.")
    return metadata


def _profile_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, line_chunks in _group_by_split(batches):
        is_utf8, ends_open, first_record = True, [False, True], None
        assembler = _RecordAssembler()
        for lines in line_chunks:
            is_utf8 = is_utf8 and _is_utf8(lines)
            ends_open = [
                bool(states[-1]) for states in _compute_quote_states(lines, ends_open)
            ]
            if (
                is_utf8
                and first_record is None
                and len(records := assembler.feed(lines))
            ):
                first_record = records[0].as_py()
        profile = pa.RecordBatch.from_pylist(
            [split | {"is_utf8": is_utf8, "ends_open": ends_open}]
        )
        yield profile.append_column(
            "first_record", pa.array([first_record], pa.string())
        )


def _split_into_blocks(
    known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unreadable_paths, headers = known.value
    for split, line_chunks in _group_by_split(batches):
        if (path := split["file_path"]) in unreadable_paths:
            continue
        header_start, header = headers.get(path, (0, None))
        header = None if split["start"] == header_start else header
        for records in map(_RecordAssembler().feed, line_chunks):
            if header is None and len(records):
                header, records = records[0].as_py(), records[1:]
            if len(records):
                offsets = [*range(0, len(records), BLOCK_ROWS), len(records)]
                chunks = pa.ListArray.from_arrays(offsets, records)
                file_metadata = {
                    "file_path": [path] * len(chunks),
                    "header": [header] * len(chunks),
                }
                yield pa.record_batch(file_metadata | {"chunk": chunks})


class _RecordAssembler:
    """Joins consecutive lines into CSV records, buffering the lines of an incomplete record."""

    def __init__(self) -> None:
        self.held: list[pa.Array] = []

    def feed(self, lines: pa.Array) -> pa.Array:
        """Return the non-empty records completed by ``lines``, without trailing line endings."""
        (in_quotes,) = _compute_quote_states(lines, [bool(self.held)])
        end_offsets = np.flatnonzero(~in_quotes) + 1 + sum(map(len, self.held))
        self.held.append(lines)
        if not len(end_offsets):
            return pa.array([], pa.string())
        lines = pa.concat_arrays(self.held)
        self.held = [lines[end_offsets[-1] :]] if in_quotes[-1] else []
        records = pc.binary_join(
            pa.ListArray.from_arrays(np.r_[0, end_offsets], lines), b"\n"
        )
        if pc.ends_with(records, "\r").true_count:
            records = pc.replace_substring_regex(records, r"\r$", "")
        return records.filter(pc.not_equal(records, b"")).cast(pa.string())


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield each split's ``file_path``, ``start`` and ``is_whole``, along with its lines in chunks."""

    def iter_line_chunks() -> Iterator[tuple[dict, pa.Array]]:
        for batch in batches:
            splits, lines = batch.drop_columns("line"), batch["line"].cast(pa.binary())
            key_changes = (
                pc.not_equal(key[1:], key[:-1]) for key in splits.columns[:2]
            )
            boundaries = np.flatnonzero(pc.or_(*key_changes)) + 1
            for start, end in pairwise([0, *boundaries, batch.num_rows]):
                yield splits.slice(start, 1).to_pylist()[0], lines[start:end]

    for split, group in groupby(iter_line_chunks(), itemgetter(0)):
        yield split, map(itemgetter(1), group)


def _compute_quote_states(
    lines: pa.Array, initial_states: Iterable[bool]
) -> Iterator[np.ndarray]:
    """For each initial quote state, yield a boolean mask of the lines that end inside quotes."""
    has_quote = pc.match_substring_regex(lines, '"')
    quoted_lines = lines.filter(has_quote)
    from_outside, from_inside = (
        pc.match_substring_regex(quoted_lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _ENDS_IN_QUOTE_PATTERNS
    )
    # Most lines leave either quote state unchanged, so they need no transition.
    can_change_state = from_outside | ~from_inside
    transitions = list(
        zip(
            from_outside[can_change_state].tolist(),
            from_inside[can_change_state].tolist(),
        )
    )
    state_indices = np.r_[0, np.cumsum(can_change_state)][
        np.cumsum(has_quote.to_numpy(zero_copy_only=False))
    ]
    for in_quotes in initial_states:
        states = accumulate(
            transitions, lambda state, transition: transition[state], initial=in_quotes
        )
        yield np.fromiter(states, bool)[state_indices]


def _is_utf8(lines: pa.Array) -> bool:
    try:
        lines.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True
