"""Connected components by iterative graph contraction.

Each iteration partitions the edges by node. A task finds the local components of its partition and picks a root
for each. A node that appears in several partitions links their roots, and those edges form the next, smaller graph.
Roots are chosen by a hash that is reseeded every iteration, so the node count falls geometrically, even for
a path graph (Bögeholz, Brand and Todor 2020, "In-database connected component analysis").
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.spreading import lookup
from tillworks.plans.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of the undirected edges (``src``, ``dst``) with a representative node of its component.

    Nodes must be non-null strings or integers. Returns ``node`` and ``component``. The representative is
    arbitrary, so callers that need a stable label should take the minimum over each component.
    """
    parent_mappings = []
    for seed in itertools.count():
        # A node has one row per partition it appears in, so the window is small even for high-degree nodes.
        parent = F.min("root").over(Window.partitionBy("node"))
        local_components = stage(
            _find_local_components(edges, seed).withColumn("component", parent)
        )
        is_parent = F.col("root") == F.col("component")
        parent_mappings.append(
            local_components.where(is_parent).select("node", "component").distinct()
        )
        root_edges = local_components.where(~is_parent).select(
            F.col("root").alias("src"), F.col("component").alias("dst")
        )
        if root_edges.isEmpty():
            break
        edges = root_edges.distinct()

    labels = parent_mappings.pop()
    for mapping in reversed(parent_mappings):
        joined = lookup(
            mapping, labels.toDF("component", "merged"), ["component"], "left"
        )
        labels = stage(
            joined.select("node", F.coalesce("merged", "component").alias("component"))
        )
    return labels


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return (``node``, ``root``) for the connected components within each partition of the edges."""

    # Nested so that Spark serializes it by value and executors don't need this package installed.
    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_batches = list(batches)
        if not partition_batches:
            return
        edge_table = pa.Table.from_batches(partition_batches)
        encoded = pa.concat_arrays(
            edge_table["src"].chunks + edge_table["dst"].chunks
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()

        # Index the nodes in hash order, so that the lowest index in a component is its root.
        hashes = np.empty(len(encoded.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate([edge_table["src_draw"], edge_table["dst_draw"]])
        hash_order = np.argsort(hashes)
        nodes = encoded.dictionary.take(hash_order)
        endpoints = np.argsort(hash_order)[codes].reshape(2, -1)

        # Union-find: attach each root to its lowest adjacent root and compress paths until no edge spans two trees.
        root = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        yield pa.record_batch({"node": nodes, "root": nodes.take(root)})

    symmetric_edges = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    # Rebalancing splits the edges of a high-degree node into partitions of the advisory size.
    rebalanced = edges.select(F.inline(symmetric_edges)).hint("rebalance", "src")
    hashed_edges = rebalanced.withColumns(
        {f"{side}_draw": F.xxhash64(F.lit(seed), side) for side in ("src", "dst")}
    )
    node_type = edges.schema["src"].dataType.simpleString()
    return hashed_edges.mapInArrow(
        label_partition, f"node {node_type}, root {node_type}"
    )
