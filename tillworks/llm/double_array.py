"""A double-array trie (Aoe 1989, "An efficient digital search algorithm by using a double-array structure").

Every node has a slot, and the root has slot 0. The child of slot ``s`` for label ``c`` is slot ``base[s] + c``,
provided that ``check`` equals ``s`` at that slot. Paths are passed as a flat array of labels plus offsets.
"""

from __future__ import annotations

import numpy as np

from tillworks.llm.batches import lengths_to_offsets

ROOT, NO_SLOT = 0, -1

# The number of candidate bases, and of a node's labels, checked in one vectorized step.
_SEARCH_WINDOW_SIZE = 64


class DoubleArrayTrie:
    """A trie over paths of dense, zero-based labels. Paths with a common prefix must be contiguous in the input."""

    def __init__(self, labels: np.ndarray, offsets: np.ndarray) -> None:
        parents, edge_labels = _build_edges(labels, offsets)
        bases = _assign_bases(parents, edge_labels)
        slots = np.append(ROOT, bases[parents] + edge_labels)
        self.base = np.zeros(slots.max() + 1, np.int32)
        self.check = np.full(slots.max() + 1, NO_SLOT, np.int32)
        self.base[slots], self.check[slots[1:]] = bases, slots[parents]

    def step(self, slots: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the child of each slot for the corresponding label, or ``NO_SLOT`` if there is none."""
        targets = self.base[slots] + labels
        in_bounds = (slots != NO_SLOT) & (targets < len(self.check))
        return np.where(
            in_bounds & (self.check.take(targets, mode="clip") == slots),
            targets,
            NO_SLOT,
        )

    def walk(self, labels: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the slot reached after each label of each path, traversing all paths one level at a time."""
        lengths = np.diff(offsets)
        starts = offsets[np.argsort(-lengths)]
        visited_slots = np.empty(len(labels), np.int64)
        slots = np.full(len(lengths), ROOT)
        for depth, n_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            positions = starts[:n_active] + depth
            visited_slots[positions] = slots = self.step(
                slots[:n_active], labels[positions]
            )
        return visited_slots


def _build_edges(
    labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and edge label of nodes 1, 2, ..., numbered in insertion order."""
    lengths = np.diff(offsets)
    positions = np.arange(len(labels))
    path_start = np.repeat(offsets[:-1], lengths)
    depth = positions - path_start
    previous_length = np.repeat(np.append(0, lengths)[:-1], lengths)
    differs = (depth >= previous_length) | (
        labels != labels[positions - previous_length]
    )
    # A path adds nodes once it diverges from the previous path. The shared prefix reuses the latest node at each depth.
    is_new = np.maximum.accumulate(np.where(differs, positions, -1)) >= path_start
    by_depth = np.argsort(depth, kind="stable")
    nodes = np.empty(len(labels), np.int64)
    nodes[by_depth] = np.cumsum(is_new)[
        by_depth[np.maximum.accumulate(np.where(is_new[by_depth], positions, 0))]
    ]
    return np.where(depth > 0, np.roll(nodes, 1), 0)[is_new], labels[is_new]


def _assign_bases(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign a base to every node so that no two children collide in a slot.

    Branching nodes are placed in descending order of fan-out, each at the next position that fits.
    Children of single-child nodes then fill the gaps.
    """
    n_children = np.bincount(parents, minlength=len(parents) + 1)
    labels = labels[np.lexsort((labels, parents))]
    edge_offsets = lengths_to_offsets(n_children)
    bases = np.zeros(len(n_children), np.int64)
    is_free = np.arange(len(n_children)) != ROOT
    branch_nodes = np.flatnonzero(n_children > 1)
    cursor = 0
    for node in branch_nodes[np.argsort(-n_children[branch_nodes], kind="stable")]:
        child_labels = labels[edge_offsets[node] : edge_offsets[node + 1]]
        slot_offsets = child_labels - child_labels[0]
        while True:
            if (required_size := cursor + _SEARCH_WINDOW_SIZE + slot_offsets[-1]) > len(
                is_free
            ):
                is_free = np.append(is_free, np.ones(required_size, bool))
            if (start := _first_fit(is_free, cursor, slot_offsets)) is not None:
                break
            cursor += _SEARCH_WINDOW_SIZE
        is_free[start + slot_offsets], bases[node] = False, start - child_labels[0]
    single_child_nodes = np.flatnonzero(n_children == 1)
    bases[single_child_nodes] = (
        np.flatnonzero(is_free)[: len(single_child_nodes)]
        - labels[edge_offsets[single_child_nodes]]
    )
    return bases


def _first_fit(
    is_free: np.ndarray, cursor: int, slot_offsets: np.ndarray
) -> int | None:
    """Return the first start slot in the window at ``cursor`` with a free slot at every offset, or None."""
    candidates = np.arange(cursor, cursor + _SEARCH_WINDOW_SIZE)
    for i in range(0, len(slot_offsets), _SEARCH_WINDOW_SIZE):
        candidates = candidates[
            is_free[
                candidates[:, None] + slot_offsets[i : i + _SEARCH_WINDOW_SIZE]
            ].all(axis=1)
        ]
        if not len(candidates):
            return None
    return int(candidates[0])
