"""Conversation prefix trie, used to measure the savings from prefix caching or tree packing.

Each conversation is encoded as a path of turn digests. Paths are range-partitioned into equally sized shards, so
each shard covers a range of prefixes and a hot prefix (say, a first turn shared by a third of all conversations)
spans many shards. Each shard builds a double-array trie from its paths and traverses it with them.

Only nodes on a shard boundary appear in more than one shard. Each shard receives the next shard's first path as a
lookahead and leaves the nodes on that path for the next shard to count. Every node is therefore counted exactly
once, and the partial aggregates of shared ancestor nodes can be merged by summing.

Long conversations are split into chunks that are sharded like any other path (see ``trie_paths``), so a single
conversation containing a third of all turns also spans many shards.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.batches import to_bytes_and_offsets, from_bytes, lengths_to_offsets
from tillworks.llm.double_array import ROOT, DoubleArrayTrie
from tillworks.llm.texts import or_empty, word_count
from tillworks.llm.trie_paths import (
    DIGEST_BYTES,
    split_paths,
    turns_to_steps,
    build_full_paths,
    with_depth,
    with_tails,
)
from tillworks.operators.spreading import broadcast_if_small, balanced_lookup, lookup
from tillworks.plans.staging import stage

NODE_KEY = ("conv_id", "depth")

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_NODES_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, n_tokens bigint, ending_ids array<bigint>, prefix binary, parent_prefix binary, band bigint"
)
_NODES_PER_BATCH = 10_000


@dataclasses.dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie. Each node is keyed by its smallest ``conv_id`` and its ``depth``, which also identify its turn.

    ``nodes`` also has ``parent_conv_id``, ``n_convs`` (conversations through the node), ``n_children``, ``n_leaves``
    (leaves in its subtree), ``n_tokens`` (size of its own turn) and ``saved_tokens`` (tokens in its subtree that are
    repeated by conversations after the first). ``endings`` lists the conversations that end at each node in
    ``ending_ids``, in ascending order. Long lists span several rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of their comma-separated decimal ending ids."""
        ids_csv = (
            F.array_join(F.col("ending_ids").cast("array<string>"), ",")
            .cast("binary")
            .alias("listed")
        )
        # Hashing is order-sensitive, so a single task streams all of a node's rows, one batch at a time.
        sorted_endings = self.endings.repartition(*NODE_KEY).sortWithinPartitions(
            *NODE_KEY, F.col("ending_ids")[0]
        )
        digests = sorted_endings.select(*NODE_KEY, ids_csv).mapInArrow(
            _compute_node_digests, "conv_id bigint, depth bigint, sha256 string"
        )
        ends_sha256 = F.coalesce("sha256", F.sha2(F.lit(""), 256))
        return (
            self.nodes.join(digests, list(NODE_KEY), "left")
            .withColumn("ends_sha256", ends_sha256)
            .drop("sha256")
        )

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Join each node to its ``role`` and ``text`` from the ``turns`` used to build the trie.

        Together with ``endings``, the result encodes every conversation with shared prefixes stored once. Both columns
        are null only at the root. Texts are shuffled row by row, and very long conversations are numbered in slices.
        """
        turns_with_depth = with_depth(
            turns_to_steps(
                turns, *[or_empty(name).alias(name) for name in ("role", "text")]
            )
        )
        return self.nodes.join(
            turns_with_depth.select(*NODE_KEY, "role", "text"), list(NODE_KEY), "left"
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    n_tokens: Column | None = None,
    turns_per_shard: int = 500_000,
    turns_per_piece: int = 4096,
) -> PrefixTrie:
    """Build a prefix trie from (``conv_id``, ``turn``, ``role``, ``text``) rows. The root has no turn.

    Turns are compared by 128 bits of the SHA-256 of their role and text. ``n_tokens`` computes a turn's size from
    those two columns and defaults to the word count. ``conversations`` may supply additional ids; conversations
    without turns end at the root.

    A null role or text is treated as empty. A null ``turn`` sorts first, ties are broken deterministically by
    content, and duplicate rows are kept. Rows with a null ``conv_id`` and extra columns are ignored. If there are no
    conversations, the trie has no nodes.

    Texts are never shuffled, whatever their length. Only digests are grouped, in chunks of ``turns_per_piece`` per
    conversation, and a shard's task needs about 300 bytes per turn. Chunk and shard sizes do not affect the result.
    """
    if min(turns_per_shard, turns_per_piece) < 1:
        raise ValueError("turns_per_shard and turns_per_piece must be at least 1")
    turn_size = F.coalesce(
        word_count("text") if n_tokens is None else n_tokens, F.lit(0)
    ).cast("bigint")
    steps = all_steps = turns_to_steps(turns, turn_size.alias("size"))
    if conversations is not None:
        extra_ids = conversations.select(F.col("conv_id").cast("bigint")).dropna()
        all_steps = steps.unionByName(extra_ids, allowMissingColumns=True)
    build_trie = functools.partial(
        _build_trie_from_paths,
        turns_per_shard=turns_per_shard,
        turns_per_piece=turns_per_piece,
    )

    long_convs = stage(
        steps.groupBy("conv_id")
        .count()
        .where(F.col("count") >= turns_per_piece)
        .select("conv_id")
    )
    if long_convs.isEmpty():
        return build_trie(build_full_paths(all_steps))
    long_convs = broadcast_if_small(long_convs)
    is_lower_band = F.col("band") > 0
    chunks = stage(
        split_paths(
            lookup(steps, long_convs, ["conv_id"], "left_semi"), turns_per_piece
        )
    )
    # A node's own counts don't depend on the tail aggregates, so one initial pass yields those for any number of bands.
    chunks = stage(
        with_tails(
            chunks,
            build_trie(chunks.where(is_lower_band), has_links=True).nodes,
            turns_per_piece,
        )
    )
    upper_trie = build_trie(
        build_full_paths(
            lookup(all_steps, long_convs, ["conv_id"], "left_anti")
        ).unionByName(chunks.where(~is_lower_band))
    )
    lower_trie = build_trie(chunks.where(is_lower_band), has_links=True)
    return PrefixTrie(
        upper_trie.nodes.unionByName(lower_trie.nodes),
        upper_trie.endings.unionByName(lower_trie.endings),
    )


def _build_trie_from_paths(
    paths: DataFrame,
    turns_per_shard: int,
    turns_per_piece: int,
    has_links: bool = False,
) -> PrefixTrie:
    """Build the trie of ``paths`` with global depths, excluding stub nodes, link nodes and any root above links."""
    shard_nodes = stage(
        _assign_shards(stage(paths), turns_per_shard)
        .groupBy("shard")
        .applyInArrow(_compute_shard_nodes, _SHARD_NODES_SCHEMA)
    )

    is_shared = F.col("prefix").isNotNull()
    has_shared_parent = F.col("parent_prefix").isNotNull()
    agg_exprs = [
        F.min("conv_id").alias("conv_id"),
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    ]
    shared_nodes = stage(
        shard_nodes.where(is_shared)
        .groupBy("prefix", "parent_prefix", "band", "depth", "n_tokens")
        .agg(*agg_exprs)
    )
    shared_ids = shared_nodes.select("prefix", "conv_id")

    nodes = (
        shard_nodes.where(~is_shared)
        .drop("ending_ids")
        .unionByName(shared_nodes, allowMissingColumns=True)
    )
    parents = shared_ids.toDF("parent_prefix", "parent_conv_id")
    resolved_children = balanced_lookup(
        nodes.where(has_shared_parent).drop("parent_conv_id"),
        parents,
        ["parent_prefix"],
    )
    nodes = nodes.where(~has_shared_parent).unionByName(resolved_children)

    endings = shard_nodes.where(F.size("ending_ids") > 0)
    rekeyed_endings = lookup(
        endings.where(is_shared).drop("conv_id"), shared_ids, ["prefix"]
    )
    endings = endings.where(~is_shared).unionByName(rekeyed_endings)

    local_depth = F.col("depth") - int(has_links)
    is_in_band = local_depth.between(int(has_links), turns_per_piece)
    global_depth = F.col("band") * turns_per_piece + local_depth
    return PrefixTrie(
        nodes.where(is_in_band).select(
            "conv_id",
            global_depth.alias("depth"),
            "parent_conv_id",
            *_SUM_COLUMNS,
            "n_tokens",
        ),
        endings.where(is_in_band).select(
            "conv_id", global_depth.alias("depth"), "ending_ids"
        ),
    )


def _assign_shards(paths: DataFrame, turns_per_shard: int) -> DataFrame:
    """Assign each path a ``shard``, and copy each shard's first path to the previous shard, flagged ``is_next``."""
    n_turns = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    sort_cols = ("path", "conv_id")
    n_shards = max(
        math.ceil(n_turns / turns_per_shard),
        paths.sparkSession.sparkContext.defaultParallelism,
    )
    sharded = stage(
        paths.repartitionByRange(n_shards, *sort_cols).withColumn(
            "shard", F.spark_partition_id()
        )
    )
    first_paths = sharded.groupBy("shard").agg(
        F.min(F.struct(*sort_cols, *paths.drop(*sort_cols).columns)).alias("first")
    )
    # The unpartitioned window is safe: there is only one row per shard.
    lookahead_paths = first_paths.select(
        "first.*", F.lag("shard").over(Window.orderBy("shard")).alias("shard")
    ).dropna(subset="shard")
    return sharded.withColumn("is_next", F.lit(False)).unionByName(
        lookahead_paths.withColumn("is_next", F.lit(True))
    )


def _compute_shard_nodes(shard: pa.Table) -> pa.Table:
    """Compute one shard's partial aggregates for every node on its own paths."""
    rows = (
        shard.sort_by([("path", "ascending"), ("conv_id", "ascending")])
        .combine_chunks()
        .to_batches()[0]
    )
    data, byte_offsets = to_bytes_and_offsets(rows["path"])
    turn_ids = (
        from_bytes(data, np.arange(0, len(data) + 1, DIGEST_BYTES))
        .dictionary_encode()
        .indices.to_numpy()
    )
    offsets = byte_offsets // DIGEST_BYTES
    trie = DoubleArrayTrie(turn_ids, offsets)

    # Every path visits the root, and then one node for each turn.
    visit_offsets = lengths_to_offsets(np.diff(offsets) + 1)
    visit_rows = np.repeat(np.arange(len(rows)), np.diff(visit_offsets))
    visited_slots = np.insert(trie.walk(turn_ids, offsets), offsets[:-1], ROOT)
    slots, first_visit, visited_nodes = np.unique(
        visited_slots, return_index=True, return_inverse=True
    )
    n_nodes = len(slots)
    parent = np.searchsorted(slots, trie.check[slots])
    depth = first_visit - visit_offsets[visit_rows[first_visit]]
    n_tokens = np.insert(rows["sizes"].flatten().to_numpy(), offsets[:-1], 0)[
        first_visit
    ]

    conv_ids = rows["conv_id"].to_numpy()
    n_local_paths = len(rows) - rows["is_next"].true_count
    local_visits, lookahead_visits = np.split(
        visited_nodes, [visit_offsets[n_local_paths]]
    )
    n_convs = np.bincount(local_visits, minlength=n_nodes)
    min_conv_ids = np.full(n_nodes, np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, local_visits, conv_ids[visit_rows[: len(local_visits)]])
    is_counted = ~np.isin(np.arange(n_nodes), lookahead_visits)
    n_children = np.bincount(parent[is_counted & (depth > 0)], minlength=n_nodes)
    # Paths are sorted, so a node's subtree is all nodes first visited from that node to the end of its last path.
    subtree_end = visit_offsets[visit_rows[first_visit] + np.bincount(visited_nodes)]
    terminal_nodes = visited_nodes[visit_offsets[1 : n_local_paths + 1] - 1]

    def sum_by_terminal_node(col_name: str) -> np.ndarray:
        sums = np.zeros(n_nodes, np.int64)
        np.add.at(sums, terminal_nodes, rows[col_name].to_numpy()[:n_local_paths])
        return sums

    def sum_over_subtree(values: np.ndarray) -> np.ndarray:
        visit_values = np.zeros(len(visited_nodes), np.int64)
        visit_values[first_visit] = values
        cumulative_sums = lengths_to_offsets(visit_values)
        return cumulative_sums[subtree_end] - cumulative_sums[first_visit]

    prefixes = np.full(n_nodes, None)
    for row_idx in [0, *range(n_local_paths, len(rows))]:
        prefixes[visited_nodes[visit_offsets[row_idx] : visit_offsets[row_idx + 1]]] = (
            np.fromiter(_iter_prefix_keys(rows["path"][row_idx].as_py()), object)
        )
    ending_offsets = lengths_to_offsets(
        np.bincount(terminal_nodes, minlength=n_nodes)
    ).astype(np.int32)
    nodes = {
        "conv_id": min_conv_ids,
        "depth": depth,
        "parent_conv_id": pa.array(min_conv_ids[parent], mask=depth == 0),
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": sum_over_subtree(
            (is_counted & (n_children == 0)) + sum_by_terminal_node("tail_forks")
        ),
        "saved_tokens": sum_over_subtree(
            (n_convs - is_counted) * n_tokens + sum_by_terminal_node("tail_saved")
        ),
        "n_tokens": n_tokens,
        "ending_ids": pa.ListArray.from_arrays(
            ending_offsets, conv_ids[np.argsort(terminal_nodes, kind="stable")]
        ),
        "prefix": pa.array(prefixes, pa.binary()),
        "parent_prefix": pa.array(prefixes[parent], pa.binary(), mask=depth == 0),
        "band": rows["band"].to_numpy()[visit_rows[first_visit]] * (depth > 0),
    }
    return pa.table(nodes).filter(n_convs > 0)


def _iter_prefix_keys(path: bytes) -> Iterator[bytes]:
    """Yield a key for each node on a path, including the root. Keys are consistent across shards."""
    hasher = hashlib.sha256()
    for start in range(0, len(path) + 1, DIGEST_BYTES):
        yield hasher.digest()[:DIGEST_BYTES]
        hasher.update(path[start : start + DIGEST_BYTES])


def _compute_node_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def hash_ending_ids(node_rows: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(node_rows)[-1])
        for *_, ids_csv in node_rows:
            hasher.update(b"," + ids_csv)
        return hasher.hexdigest()

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    node_digests = (
        (*node_key, hash_ending_ids(node_rows))
        for node_key, node_rows in itertools.groupby(rows, key=lambda row: row[:-1])
    )
    for output_rows in itertools.batched(node_digests, _NODES_PER_BATCH):
        yield pa.record_batch(list(zip(*output_rows)), [*NODE_KEY, "sha256"])
