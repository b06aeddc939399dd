"""Executor-side code for substring deduplication: split texts into super-k-mers and count their windows.

A window's *minimiser* is the smallest hash of its word trigrams. Identical windows have the same minimiser,
so it can be used as the bucketing key. Adjacent windows usually share it and are shuffled as one packed
string, a super-k-mer, instead of each carrying its own copy of the words (Li et al. 2013, "Memory efficient
minimum substring partitioning"; Deorowicz et al. 2015, "KMC 2"). Hashes are only used for partitioning and
pre-sorting: window equality is always decided by comparing bytes.

A table of *runs* has one row per super-k-mer: its ``bucket``, its row key (``doc_id``, ``variant``), the
``position`` of its first word, ``n_windows``, its occurrence count (``copies``) and its ``packed`` words.
A run with 0 copies is *resolved*: it is known to duplicate an earlier document and is shuffled without its words.

The bucket count grows with the corpus, so a chunk of texts soon has only one run per bucket. Buckets are
therefore grouped into far fewer *routes*, and a chunk's runs for one route are shuffled as a single binary row.
"""

from __future__ import annotations

import dataclasses
import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import (
    to_bytes_and_offsets,
    mark_group_starts,
    from_bytes,
    iter_chunks,
    lengths_to_offsets,
    split_by_label,
    copy_byte_ranges,
)
from tillworks.llm.word_packing import WordPacker, word_offsets

# Each row holds the serialized runs of one chunk of texts for one route.
PACKED_RUNS_SCHEMA = "route int, numbers binary, packed binary"
SPANS_SCHEMA = "doc_id bigint, variant bigint, start int, end int"
COUNTS_SCHEMA = "doc_id bigint, position int, n_occurrences bigint"

_RUN_METADATA_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "variant", "copies")]
    + [(name, "<i4") for name in ("n_windows", "bucket", "position")]
)
_MINIMISER_WORDS = 3
_BASE = 0x9E3779B97F4A7C15
_HELD_BYTES = 4 << 20


class Windows(NamedTuple):
    """The windows of a batch of texts: each window's start index among all the batch's words, and its bucket."""

    data: np.ndarray
    offsets: np.ndarray
    text_of_word: np.ndarray
    firsts: np.ndarray
    buckets: np.ndarray


@dataclasses.dataclass(frozen=True)
class RoutingConfig:
    """Settings that must be identical across tasks. The codebook and bucketing do not affect results."""

    window_words: int
    code_book: pa.Array
    n_buckets: int
    crowded: np.ndarray
    n_routes: int = 1

    def windows(self, packer: WordPacker, texts: pa.Array) -> Windows:
        data, offsets, text_of_word = packer.pack(texts)
        k = self.window_words
        m = min(_MINIMISER_WORDS, self.window_words)
        starts = np.flatnonzero(
            text_of_word[: max(len(text_of_word) - k + 1, 0)] == text_of_word[k - 1 :]
        )
        hasher = _RangeHasher(data)
        minimisers = _sliding_minimum(hasher(offsets[:-m], offsets[m:]), k - m + 1)[
            starts
        ]
        buckets = (_mixed(minimisers) % np.uint64(self.n_buckets)).astype(np.int32)
        # A very common phrase sends all surrounding windows to one bucket, so rebucket those by full window hash.
        is_skewed = np.isin(buckets, self.crowded)
        buckets[is_skewed] = hasher(
            offsets[starts[is_skewed]], offsets[starts[is_skewed] + k]
        ) % np.uint64(self.n_buckets)
        return Windows(data, offsets, text_of_word, starts, buckets)


def count_windows_per_bucket(
    batches: Iterable[pa.RecordBatch], routing: RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the number of windows per bucket for each chunk of texts."""
    packer = WordPacker(routing.code_book)
    for chunk in iter_chunks(batches, "text"):
        buckets, counts = np.unique(
            routing.windows(packer, chunk["text"]).buckets, return_counts=True
        )
        yield pa.record_batch({"bucket": buckets, "n_windows": counts})


def build_packed_runs(
    batches: Iterable[pa.RecordBatch], routing: RoutingConfig
) -> Iterator[pa.RecordBatch]:
    """Split texts into runs, resolve duplicates within each chunk, and serialize the runs by route."""
    packer = WordPacker(routing.code_book)
    k = routing.window_words
    for chunk in iter_chunks(batches, "text"):
        data, offsets, text_of_word, window_starts, buckets = routing.windows(
            packer, chunk["text"]
        )
        run_starts = np.flatnonzero(
            mark_group_starts(buckets, text_of_word[window_starts])
        )
        if not len(run_starts):
            continue
        first_word = window_starts[run_starts]
        n_windows = np.diff(run_starts, append=len(window_starts))
        text_idx = text_of_word[first_word]
        runs = pa.record_batch(
            {
                "bucket": buckets[run_starts],
                "doc_id": chunk["doc_id"].take(text_idx),
                "variant": chunk["variant"].take(text_idx),
                "position": (
                    first_word - np.searchsorted(text_of_word, text_idx)
                ).astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
                "copies": np.ones(len(run_starts), dtype=np.int64),
                "packed": copy_byte_ranges(
                    data, offsets[first_word], offsets[first_word + n_windows + k - 1]
                ),
            }
        )
        runs = _resolve_duplicate_runs(runs)
        # Resolved runs can go to any bucket, so hash them by doc_id to avoid skew from a hot passage.
        doc_buckets = (
            _mixed(runs["doc_id"].to_numpy().view(np.uint64))
            % np.uint64(routing.n_buckets)
        ).astype(np.int32)
        bucket, route = np.divmod(
            np.where(runs["copies"].to_numpy() > 0, buckets[run_starts], doc_buckets),
            routing.n_routes,
        )
        yield _serialize_runs(_replace(runs, bucket=bucket), route)


def find_repeated_spans(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the word spans of windows that also occur under a smaller ``doc_id``. Input must be sorted by route."""
    for runs, is_whole_bucket in _iter_buckets(batches, window_words):
        if is_whole_bucket:
            run_idx, window_idx, group_ids = _group_equal_windows(runs, window_words)
            is_duplicate = _is_later_occurrence(
                runs["doc_id"].to_numpy()[run_idx], group_ids
            )
            run_idx = run_idx[is_duplicate]
            window_idx = window_idx[is_duplicate]
            span_starts = np.flatnonzero(
                mark_group_starts(run_idx, window_idx - np.arange(len(window_idx)))
            )
            runs = runs.take(run_idx[span_starts])
            offset_in_run = window_idx[span_starts]
            n_windows = np.diff(span_starts, append=len(run_idx))
        else:
            offset_in_run = 0
            n_windows = runs["n_windows"].to_numpy()
        start = (runs["position"].to_numpy() + offset_in_run).astype(np.int32)
        end = (start + n_windows + window_words - 1).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": runs["doc_id"],
                "variant": runs["variant"],
                "start": start,
                "end": end,
            }
        )


def count_repeats(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first occurrence and exact count of each repeated window. Input must be sorted by route."""
    for runs, is_whole_bucket in _iter_buckets(batches, window_words):
        if is_whole_bucket:
            run_idx, window_idx, group_ids = _group_equal_windows(runs, window_words)
            doc_id = runs["doc_id"].to_numpy()[run_idx]
            position = runs["position"].to_numpy()[run_idx] + window_idx
            order = np.lexsort((position, doc_id, group_ids))
            first_idx = order[mark_group_starts(group_ids[order])]
            counts = np.bincount(group_ids, runs["copies"].to_numpy()[run_idx]).astype(
                np.int64
            )
            first_occurrences = {
                "doc_id": doc_id[first_idx],
                "position": position[first_idx].astype(np.int32),
            }
            yield pa.record_batch(first_occurrences | {"n_occurrences": counts}).filter(
                counts > 1
            )


def _iter_buckets(
    batches: Iterable[pa.RecordBatch], window_words: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield (resolved runs, False) as they are found, and (unresolved runs, True) for each complete bucket.

    Duplicates across chunks are resolved whenever a route's buffer grows large, so memory scales with distinct runs.
    """
    parts = (
        part
        for chunk in iter_chunks(batches, "packed")
        for part in split_by_label(chunk, chunk["route"].to_numpy())
    )
    for _, route_parts in itertools.groupby(
        parts, key=lambda part: part["route"][0].as_py()
    ):
        buffer, max_buffer_bytes = [], _HELD_BYTES
        for part in route_parts:
            runs = _deserialize_runs(part, window_words)
            if (
                should_compact := sum(batch.nbytes for batch in buffer)
                > max_buffer_bytes
            ):
                runs, buffer = (
                    _resolve_duplicate_runs(pa.concat_batches([*buffer, runs])),
                    [],
                )
            is_unresolved = runs["copies"].to_numpy() > 0
            yield runs.filter(~is_unresolved), False
            buffer.append(runs.filter(is_unresolved))
            if should_compact:
                max_buffer_bytes = max(max_buffer_bytes, 2 * buffer[0].nbytes)
        runs = pa.concat_batches(buffer).sort_by("bucket")
        buffer.clear()
        yield from zip(
            split_by_label(runs, runs["bucket"].to_numpy()), itertools.repeat(True)
        )


def _group_equal_windows(
    runs: pa.RecordBatch, window_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each candidate duplicate window's run index, index within the run, and group id (shared if equal)."""
    data, _ = to_bytes_and_offsets(runs["packed"])
    offsets = word_offsets(data)
    n_windows = runs["n_windows"].to_numpy()
    run_idx = np.repeat(np.arange(len(runs)), n_windows)
    first_word = np.arange(len(run_idx)) + run_idx * (window_words - 1)
    starts = offsets[first_word]
    ends = offsets[first_word + window_words]

    # Sort by hash to filter out the many unique windows, then rank the rest by their bytes for an exact match.
    hashes = _RangeHasher(data)(starts, ends)
    order = np.argsort(hashes)
    repeat_idx = np.flatnonzero(~mark_group_starts(hashes[order]))
    is_candidate = runs["copies"].to_numpy()[run_idx] > 1
    is_candidate[order[repeat_idx]] = is_candidate[order[repeat_idx - 1]] = True
    candidates = np.flatnonzero(is_candidate)
    ranks = pc.rank(
        copy_byte_ranges(data, starts[candidates], ends[candidates]), tiebreaker="dense"
    ).to_numpy()
    return (
        run_idx[candidates],
        candidates - lengths_to_offsets(n_windows)[run_idx[candidates]],
        ranks.astype(np.int64) - 1,
    )


def _resolve_duplicate_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Mark runs that also occur under a smaller ``doc_id`` as resolved, moving their counts to the canonical run."""
    group_ids = runs["packed"].dictionary_encode().indices.to_numpy()
    copies = runs["copies"].to_numpy()
    is_duplicate = _is_later_occurrence(runs["doc_id"].to_numpy(), group_ids)
    canonical_idx = np.empty(len(runs), dtype=np.int64)
    canonical_idx[group_ids[~is_duplicate]] = np.flatnonzero(~is_duplicate)
    totals = np.where(is_duplicate, 0, copies)
    np.add.at(totals, canonical_idx[group_ids[is_duplicate]], copies[is_duplicate])
    return _replace(
        runs,
        copies=totals,
        packed=pc.if_else(
            is_duplicate, pa.scalar(b"", pa.large_binary()), runs["packed"]
        ),
    )


def _is_later_occurrence(doc_ids: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _serialize_runs(runs: pa.RecordBatch, route: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(route, kind="stable")
    runs, route = runs.take(order), route[order]
    bounds = np.append(np.flatnonzero(mark_group_starts(route)), len(runs))
    metadata = np.rec.fromarrays(
        [runs[name].to_numpy() for name in _RUN_METADATA_DTYPE.names],
        _RUN_METADATA_DTYPE,
    ).view(np.uint8)
    data, offsets = to_bytes_and_offsets(runs["packed"])
    columns = {
        "numbers": from_bytes(metadata, bounds * _RUN_METADATA_DTYPE.itemsize),
        "packed": from_bytes(data, offsets[bounds]),
    }
    return pa.record_batch(
        {"route": route[bounds[:-1]]}
        | {name: columns[name].cast(pa.binary()) for name in columns}
    )


def _deserialize_runs(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    records = to_bytes_and_offsets(batch["numbers"])[0].view(_RUN_METADATA_DTYPE)
    metadata = {
        name: np.ascontiguousarray(records[name]) for name in _RUN_METADATA_DTYPE.names
    }
    n_words = np.where(
        metadata["copies"] > 0, metadata["n_windows"] + window_words - 1, 0
    )
    data, _ = to_bytes_and_offsets(batch["packed"])
    return pa.record_batch(
        metadata
        | {"packed": from_bytes(data, word_offsets(data)[lengths_to_offsets(n_words)])}
    )


def _replace(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | columns)


class _RangeHasher:
    """Compute polynomial hashes of arbitrary ranges of a byte array, using prefix sums modulo 2^64."""

    def __init__(self, data: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(data) + 1, _BASE, dtype=np.uint64))
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self._powers[:-1] * data, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        # Normalise the exponents so that the hash is independent of the start offset and the data length.
        inverse_power = np.uint64(pow(_BASE, -len(self._powers), 2**64))
        return _mixed(
            (self._sums[ends] - self._sums[starts])
            * self._powers[::-1][starts]
            * inverse_power
        )


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_BASE)
    return values ^ (values >> np.uint64(29))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
