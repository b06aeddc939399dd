"""Executor-side code for spelling variant grouping: find the word pairs at edit distance 1 within each block.

An edit changes at most two letter counts, each by one, so the squared distance between the two count vectors is
at most 2. These distances are computed by tiled matrix multiplication, and the few remaining candidate pairs are
verified letter by letter.

A *member* is a ``word`` with its count ``n``, assigned to a block. A block contains words of ``length`` or
``length + 1`` letters, and owns the pairs whose first mismatch position is in the range [``first``, ``end``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm.batches import mark_group_starts, iter_chunks, split_by_label

BLOCK_KEY = ("length", "first", "end", "block")
WORD_COUNTS_SCHEMA = "word string, n bigint, n_near bigint, form string, form_n bigint"

_CHUNK_BYTES = 1 << 18
_TILE_ROWS, _TILE_LETTERS = 128, 1 << 15
# In larger alphabets, letters share count buckets. Collisions cannot push a true pair past the distance threshold.
_MAX_COUNTS = 64
# Up to this word length, every term of a squared distance is an integer that float32 represents exactly.
_MAX_FLOAT32_WORD_LENGTH = 2000


def tally_near_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each member's single-edit neighbours in its block and report the most frequent one as ``form``.

    Members without neighbours are omitted. Input must be sorted by ``BLOCK_KEY``, then by ascending word length.
    """
    for members in _iter_complete_blocks(batches):
        frequency_order = pc.sort_indices(
            members, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        rank = np.argsort(frequency_order)
        n_near = np.zeros(len(members), np.int64)
        best_rank = np.full(len(members), len(members))
        for left, right in _find_single_edit_pairs(members):
            for word_idx, neighbour_idx in ((left, right), (right, left)):
                np.add.at(n_near, word_idx, 1)
                np.minimum.at(best_rank, word_idx, rank[neighbour_idx])
        matched_idx = np.flatnonzero(n_near)
        matched = members.take(matched_idx)
        forms = members.take(frequency_order[best_rank[matched_idx]])
        yield pa.record_batch(
            {
                "word": matched["word"],
                "n": matched["n"],
                "n_near": n_near[matched_idx],
                "form": forms["word"],
                "form_n": forms["n"],
            }
        )


def _iter_complete_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted members into batches of complete blocks with the same ``length``."""
    pending: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches, "word", _CHUNK_BYTES):
        members = pa.concat_batches([*pending, chunk])
        last_block_start = np.flatnonzero(_mark_block_starts(members))[-1]
        yield from split_by_label(
            members, members["length"].to_numpy()[:last_block_start]
        )
        pending = [members.slice(last_block_start)]
    yield from pending


def _mark_block_starts(members: pa.RecordBatch) -> np.ndarray:
    return mark_group_starts(*(members[name].to_numpy() for name in BLOCK_KEY))


def _find_single_edit_pairs(
    members: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the unique pairs that are at edit distance 1 and owned by their block."""
    letters = _encode_letters(members["word"], members["length"][0].as_py() + 1)
    first = members["first"].to_numpy()
    end = members["end"].to_numpy()
    for left, right in _find_candidate_pairs(
        letters, np.cumsum(_mark_block_starts(members))
    ):
        edit_position = _find_single_edit_position(letters[left], letters[right])
        is_owned = (first[left] <= edit_position) & (edit_position < end[left])
        yield left[is_owned], right[is_owned]


def _encode_letters(words: pa.Array, width: int) -> np.ndarray:
    """Encode each word as a row of 1-based letter ids, zero-padded to ``width``."""
    code_points = np.frombuffer(
        "".join(words.to_numpy(zero_copy_only=False)).encode("utf-32-le"), np.uint32
    )
    letters = np.zeros((len(words), width), np.int32)
    letters[np.arange(width) < pc.utf8_length(words).to_numpy()[:, None]] = np.cumsum(
        np.bincount(code_points) > 0
    )[code_points]
    return letters


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    n_words, width = letters.shape
    n_buckets = min(letters.max(), _MAX_COUNTS)
    flat_idx = (np.arange(n_words)[:, None] * n_buckets + letters % n_buckets)[
        letters > 0
    ]
    counts = np.bincount(flat_idx, minlength=n_words * n_buckets).reshape(
        n_words, n_buckets
    )
    return counts.astype(
        np.float32 if width <= _MAX_FLOAT32_WORD_LENGTH else np.float64
    )


def _find_candidate_pairs(
    letters: np.ndarray, block_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each shorter word with the later words in its block whose count vectors are within squared distance 2."""
    counts = _letter_counts(letters)
    squared_norms = np.square(counts).sum(axis=1, keepdims=True)
    # Append the squared norms and a column of ones so the matrix product gives squared distances directly.
    left_vectors = np.hstack([-2 * counts, squared_norms, np.ones_like(squared_norms)])
    right_vectors = np.hstack([counts, np.ones_like(squared_norms), squared_norms])
    shorter_idx = np.flatnonzero(letters[:, -1] == 0)
    tile_columns = max(1, _TILE_LETTERS // letters.shape[1])
    for row_start in range(0, len(shorter_idx), _TILE_ROWS):
        rows = shorter_idx[row_start : row_start + _TILE_ROWS]
        col_stop = np.searchsorted(block_ids, block_ids[rows[-1]], "right")
        for col_start in range(rows[0] + 1, col_stop, tile_columns):
            distances = (
                left_vectors[rows]
                @ right_vectors[col_start : min(col_start + tile_columns, col_stop)].T
            )
            row_idx, col_idx = np.divmod(
                np.flatnonzero(distances <= 2), distances.shape[1]
            )
            left, right = rows[row_idx], col_start + col_idx
            is_candidate = (left < right) & (block_ids[left] == block_ids[right])
            yield left[is_candidate], right[is_candidate]


def _find_single_edit_position(shorter: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return each pair's first mismatch position if one edit there makes the words equal, otherwise -1."""
    mismatches = shorter != other
    first_mismatch = mismatches.argmax(axis=1)
    suffix_mask = np.arange(shorter.shape[1] - 1) >= first_mismatch[:, None]
    is_insertion = ~((shorter[:, :-1] != other[:, 1:]) & suffix_mask).any(axis=1)
    is_substitution = np.count_nonzero(mismatches, axis=1) == 1
    return np.where(
        np.where(other[:, -1] > 0, is_insertion, is_substitution), first_mismatch, -1
    )
