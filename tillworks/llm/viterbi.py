"""Batched Viterbi decoding with a constant penalty for each label change.

The Viterbi recurrence is sequential, which is slow in NumPy. However, it quickly becomes independent of its initial
state: no label trails the best by more than the penalty for long. The items are therefore split into lanes that run
in parallel from a guessed initial state, and a lane is recomputed if its guess was wrong (Maleki, Musuvathi and
Mytkowicz 2014, "Parallelizing dynamic programming through rank convergence"). Scores are integers, so the
result exactly matches the sequential recurrence.
"""

from __future__ import annotations

import itertools

import numpy as np

from tillworks.llm.batches import mark_group_starts

_LANE_LENGTH = 256
_PASSES_OVER_ALL_LANES = 3


def decode_labels(
    scores: np.ndarray, sequence_ids: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the labels that maximize the sum of ``scores`` (items by labels) minus ``penalty`` per label change.

    ``sequence_ids`` gives each item's sequence and must be ascending. Ties are broken while backtracking from the
    end: the current label is kept as long as possible, and the lowest label is preferred.
    """
    if not len(scores):
        return np.empty(0, np.int64)
    is_seq_start = mark_group_starts(sequence_ids)
    path_scores = _forward_pass(
        scores, sequence_ids, np.where(is_seq_start, 0, -penalty).astype(scores.dtype)
    )
    # For each item and label, find the index where the best path ending there switched to that label.
    is_switch = is_seq_start[:, None] | (np.roll(path_scores, 1, axis=0) < -penalty)
    run_starts = np.maximum.accumulate(
        is_switch * np.arange(len(scores), dtype=np.int32)[:, None]
    )

    labels = np.full(len(scores), -1)
    ends = np.flatnonzero(np.roll(is_seq_start, -1))
    while len(ends):
        best_labels = path_scores[ends].argmax(axis=1)
        starts = run_starts[ends, best_labels]
        labels[starts], ends = best_labels, starts[~is_seq_start[starts]] - 1
    starts = np.flatnonzero(labels >= 0)
    return np.repeat(labels[starts], np.diff(starts, append=len(labels)))


def _forward_pass(
    scores: np.ndarray, sequence_ids: np.ndarray, floors: np.ndarray
) -> np.ndarray:
    """Compute the score of the best path ending at each item and label, relative to that item's best score."""
    (n_items, n_labels), padding = scores.shape, -len(scores) % _LANE_LENGTH
    lanes = np.pad(scores, [(0, padding), (0, 0)]).reshape(-1, _LANE_LENGTH, n_labels)
    floors = np.pad(floors, (0, padding)).reshape(-1, _LANE_LENGTH)
    path_scores = np.empty_like(lanes)
    initial_states = np.zeros((len(lanes), n_labels), scores.dtype)
    pending = np.arange(len(lanes))
    for n_passes in itertools.count(1):
        state = initial_states[pending].T
        steps = np.ascontiguousarray(lanes[pending].transpose(1, 2, 0))
        for step, floor in zip(steps, np.ascontiguousarray(floors[pending].T)):
            step += np.maximum(state, floor)
            step -= step.max(axis=0)
            state = step
        path_scores[pending] = steps.transpose(2, 0, 1)

        pending = 1 + np.flatnonzero(
            (path_scores[:-1, -1] != initial_states[1:]).any(axis=1)
        )
        if not len(pending):
            return path_scores.reshape(-1, n_labels)[:n_items]
        if n_passes >= _PASSES_OVER_ALL_LANES:
            # Process sequences that haven't converged one lane at a time to keep the total work linear.
            pending = pending[mark_group_starts(sequence_ids[pending * _LANE_LENGTH])]
        initial_states[pending] = path_scores[pending - 1, -1]
