"""Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes for each byte of text, so this bounds a Python worker's memory.
CHUNK_BYTES = 2 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``size`` bytes of ``column``. A row is never cut."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        yield from split_by_label(batch, (np.cumsum(lengths) - lengths) // size)


def iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pass a task's batches on, and hand freed memory back to the system before, between and after them.

    A Python worker outlives its tasks, and its allocators would keep all that any of them has ever needed.
    """

    def release_all() -> None:
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    release_all()
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
    release_all()


def split_by_label(
    batch: pa.RecordBatch, labels: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Cut a batch wherever its rows' label changes."""
    starts = np.flatnonzero(mark_group_starts(labels))
    for start, length in zip(starts, np.diff(starts, append=len(labels))):
        yield batch.slice(start, length)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the one before in any column."""
    marks = np.zeros(len(columns[0]), dtype=bool)
    marks[:1] = True
    for values in columns:
        marks[1:] |= values[1:] != values[:-1]
    return marks


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The inverse of ``as_bytes``, without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.LargeBinaryArray:
    """Copies of byte ranges, which may overlap."""
    offsets = lengths_to_offsets(ends - starts)
    sources = np.repeat(starts - offsets[:-1], ends - starts)
    sources += np.arange(offsets[-1])
    return from_bytes(data[sources], offsets)
