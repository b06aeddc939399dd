"""Read a large CSV file in parallel, even when its fields contain newlines.

A newline ends a record unless it is inside a quoted field. Only an odd-length run of quotes changes the quote state.
After a comma or newline it toggles the state. Anywhere else it resets the state to unquoted, because it either closes
a field or is literal text, as in ``5" nail``. The first pass computes each byte block's end state for both possible
start states, cumulative sums resolve the actual state, and a second pass extracts the records for Spark to parse.
Records are never shuffled.

This doesn't work if a field continues after its closing quote or is never closed. The first pass detects such files
and falls back to ``read_csv``. The same fallback applies to files that are compressed, have a mismatched header or
are on a file system that PyArrow can't access.
"""

from __future__ import annotations

import codecs
import math
import sys
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.plans.staging import stage
from tillworks.sources.csv_files import parse_records, read_csv
from tillworks.sources.files import Folder, list_table_files, literal_path

SPLIT_BYTES = 128 << 20

_BLOCK_BYTES, _STEP_BYTES = 8 << 20, 64 << 10
_QUOTE, _NEWLINE, _RETURN = b'"\n\r'
_FIELD_SEPARATORS = list(b",\n")
# Spark's single-record parser treats this character as a record terminator.
_RECORD_END = "\uffff".encode()
# Both arrays are indexed by the block's start state: 0 for outside a quoted field, 1 for inside.
_BLOCK_SCAN_SCHEMA = (
    "path string, start bigint, ends_inside array<boolean>, fits array<boolean>"
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_csv_in_ranges(
    spark: SparkSession,
    directory: str,
    schema: StructType,
    line_sep: str = "\n",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read CSV like ``read_csv``, but use one task per ``split_bytes`` for files larger than that size."""
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    unsplit_df = read_csv(spark, directory, schema, line_sep)
    folder = Folder(spark, directory)
    if folder.size("") <= split_bytes or not _is_reachable(folder.location):
        return unsplit_df
    files_df = list_table_files(unsplit_df)
    header = schema.names
    file_sizes = dict(files_df.select("path", "length").collect())
    if not (
        large_file_bytes := sum(
            length for length in file_sizes.values() if length > split_bytes
        )
    ):
        return unsplit_df

    n_tasks = math.ceil(large_file_bytes / split_bytes)
    block_size = min(split_bytes, _BLOCK_BYTES)
    block_starts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_size))
    ).alias("start")
    blocks_df = (
        files_df.where(F.col("length") > split_bytes)
        .select("path", block_starts)
        .repartition(n_tasks)
    )
    scanned_df = blocks_df.mapInArrow(
        lambda batches: (
            _scan_block(header, block_size, **block)
            for batch in batches
            for block in batch.to_pylist()
        ),
        _BLOCK_SCAN_SCHEMA,
    )
    resolved_df = stage(_resolve_block_quote_states(scanned_df))
    file_checks_df = resolved_df.groupBy("path").agg(
        (F.every("fits") & ~F.max_by("ends_inside", "start")).alias("is_regular")
    )
    splittable_paths = {
        row["path"] for row in file_checks_df.where("is_regular").collect()
    }

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in batch.to_pylist()
            if block["path"] in splittable_paths
        ):
            yield pa.record_batch(
                {"record": _read_block_records(line_sep, block_size, **block)}
            )

    records_df = (
        resolved_df.select("path", "start", "is_inside")
        .repartition(n_tasks)
        .mapInArrow(extract_records, "record binary")
    )
    parsed_df = parse_records(records_df, schema)
    fallback_paths = [
        literal_path(path) for path in file_sizes if path not in splittable_paths
    ]
    return (
        parsed_df.unionByName(read_csv(spark, fallback_paths, schema, line_sep))
        if fallback_paths
        else parsed_df
    )


def _resolve_block_quote_states(blocks_df: DataFrame) -> DataFrame:
    """Determine whether each block starts inside a quoted field and select the scan results for that state."""
    # Each window partition has only one row per block of a file.
    running_window = Window.partitionBy("path").orderBy("start")
    ends_inside = F.col("ends_inside")
    block_flip = ends_inside[0].cast("int")
    flips = F.col("flips")
    # A block whose end state is independent of its start state cancels all earlier flips.
    flips_before_reset = F.max(
        F.when(ends_inside[0] == ends_inside[1], flips - block_flip).otherwise(0)
    ).over(running_window)
    return (
        blocks_df.withColumn("flips", F.sum(block_flip).over(running_window))
        .withColumn("ends_inside", (flips - flips_before_reset) % 2 == 1)
        .withColumn("is_inside", F.lag(ends_inside, default=False).over(running_window))
        .withColumn("fits", F.col("fits")[F.col("is_inside").cast("int")])
    )


def _scan_block(
    header: Sequence[str], block_size: int, path: str, start: int
) -> pa.RecordBatch:
    """Compute a block's final quote state for both start states and check that each closing quote ends its field.

    Only quote runs that start within the block are considered.
    """
    with _open_input_file(path) as file:
        for data in _iter_block_buffers(file, start, block_size):
            run_starts, run_ends = _find_quote_runs(data)
            run_starts, run_ends = (
                run_starts[run_starts <= block_size],
                run_ends[run_starts <= block_size],
            )
            if run_ends.max(initial=0) + 1 < len(data):
                break
        header_matches = start > 0 or _read_header_names(file) == [
            name.lower() for name in header
        ]
    is_supported = header_matches and _RECORD_END not in data.tobytes()
    ends_field = np.isin(data[run_ends], _FIELD_SEPARATORS) | (
        data[run_ends] == _RETURN
    ) & (data[run_ends + 1] == _NEWLINE)
    result = {"path": path, "start": start, "ends_inside": [], "fits": []}
    for starts_in_quotes in (False, True):
        in_quotes = _compute_quote_states(data, run_starts, run_ends, starts_in_quotes)
        is_closing = (
            in_quotes[:-1] | np.isin(data[run_starts - 1], _FIELD_SEPARATORS)
        ) & ~in_quotes[1:]
        result["ends_inside"].append(bool(in_quotes[-1]))
        result["fits"].append(bool(is_supported and ends_field[is_closing].all()))
    return pa.RecordBatch.from_pylist([result])


def _iter_block_buffers(
    file: pa.NativeFile, start: int, block_size: int
) -> Iterator[np.ndarray]:
    """Yield the block with increasing lookahead until EOF. Index 0 holds the byte preceding the block.

    A comma pads the start of the file, commas replace any byte order mark, and two newlines are appended at EOF.
    """
    bom = codecs.BOM_UTF8
    lookahead = _STEP_BYTES
    at_eof = False
    while not at_eof:
        if start > len(bom):
            data = file.read_at(1 + block_size + lookahead, start - 1)
        else:
            data = file.read_at(start + block_size + lookahead, 0)
            data = data.removeprefix(bom).rjust(1 + len(data), b",")[start:]
        at_eof = start + block_size + lookahead >= file.size()
        lookahead = lookahead * 4
        yield np.frombuffer(data + b"\n\n" * at_eof, np.uint8)


def _find_quote_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each quote run, skipping any that began in an earlier block."""
    run_starts, run_ends = (
        np.flatnonzero(np.diff(data == _QUOTE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    return run_starts[run_starts > 0], run_ends[run_starts > 0]


def _compute_quote_states(
    data: np.ndarray,
    run_starts: np.ndarray,
    run_ends: np.ndarray,
    starts_in_quotes: bool,
) -> np.ndarray:
    """Return whether the parser is inside a quoted field before each quote run and after the last one."""
    is_odd = (run_ends - run_starts) % 2 == 1
    at_field_start = np.isin(data[run_starts - 1], _FIELD_SEPARATORS)
    flips = np.cumsum(np.append(starts_in_quotes, is_odd & at_field_start))
    flips_before_reset = np.maximum.accumulate(
        flips * np.append(False, is_odd & ~at_field_start)
    )
    return (flips - flips_before_reset) % 2 == 1


def _read_block_records(
    line_sep: str, block_size: int, path: str, start: int, is_inside: bool
) -> pa.Array:
    """Read each record that follows a line separator in the block, even if it extends past the block.

    The header is skipped because no line separator precedes it.
    """
    with _open_input_file(path) as file:
        for data in _iter_block_buffers(file, start, block_size):
            quote_runs, newlines = _find_quote_runs(data), 1 + np.flatnonzero(
                data[1:] == _NEWLINE
            )
            boundaries = newlines[
                ~_compute_quote_states(data, *quote_runs, is_inside)[
                    np.searchsorted(quote_runs[0], newlines)
                ]
            ]
            if not len(boundaries) or boundaries[-1] > block_size:
                break
    boundaries = boundaries[: np.searchsorted(boundaries, block_size, "right") + 1]
    record_starts = boundaries[:-1] + 1
    record_ends = boundaries[1:]
    if line_sep == "\r\n":
        record_ends = record_ends - (data[record_ends - 1] == _RETURN)
    # The array alternates between separators and records. Empty lines are skipped.
    offsets = np.append(0, np.column_stack([record_starts, record_ends])).astype(
        np.int32
    )
    segments = pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return segments.take(2 * np.flatnonzero(record_starts < record_ends) + 1)


def _read_header_names(file: pa.NativeFile) -> list[str]:
    first_line = (
        file.read_at(_STEP_BYTES, 0).partition(b"\n")[0].decode("utf-8-sig", "replace")
    )
    return [name.strip('"\r').lower() for name in first_line.split(",")]


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    # Hadoop paths are not URL-encoded.
    return fs.FileSystem.from_uri(quote(location, safe=":/@"))


def _is_reachable(location: str) -> bool:
    try:
        _resolve(location)
    except (pa.ArrowException, OSError):
        return False
    return True


def _open_input_file(location: str) -> pa.NativeFile:
    file_system, path = _resolve(location)
    return file_system.open_input_file(path)
