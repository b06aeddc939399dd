"""SimHash near-deduplication with covering locality-sensitive hashing.

Each bit position is assigned a non-zero vector of ``radius`` + 1 bits, and each such vector ``v`` defines a
mask: the positions whose vector has an odd dot product with ``v``. Any ``radius`` vectors are orthogonal to some
``v``, whose mask then excludes all their positions. Two fingerprints within the radius therefore match under at
least one mask, so no pair is missed (Pagh 2016, "Locality-sensitive hashing without false negatives").

Exact duplicates share a fingerprint and are searched once. Oversized buckets are split recursively with covering
masks over the remaining free bits, which preserves the guarantee and bounds the comparisons per task.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import split_by_label
from tillworks.llm.texts import (
    ROW_KEY,
    or_empty,
    text_key,
    unique_column_name,
    semi_join_keys,
    anti_join_keys,
)
from tillworks.operators.components import connected_components
from tillworks.operators.spreading import lookup, salted_lookup
from tillworks.plans.staging import stage

_BITS = 64
_SHINGLES_PER_BATCH = 65_535
_MEMBERS_PER_BATCH = 16_384


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    seed: int = 42,
    max_bucket: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Returns one row per input row with ``doc_id``, ``text_key``, ``fingerprint`` (64 bits as a signed long) and
    ``component_id``, the smallest id in its component. The search uses 2^(radius + 1) - 1 masks, and
    ``max_bucket`` only affects how the work is partitioned.

    Null texts are treated as empty. Texts without words have fingerprint 0 and are matched like any other. Duplicate
    rows and ids are kept, each matched on its own text. ``component_id`` is null only if all ids in the component
    are null. Other columns are ignored, and empty input gives empty output. A very long text needs tens of times
    its size in task memory.
    """
    return _assign_components(docs, shingle_words, radius, seed, max_bucket).select(
        *ROW_KEY, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    radius: int = 3,
    seed: int = 42,
    max_bucket: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, with all its columns unchanged.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same id and hash,
    the choice is arbitrary.
    """
    grouped = _assign_components(docs, shingle_words, radius, seed, max_bucket)
    grouped = stage(
        grouped.withColumn(
            "is_first", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )
    )
    min_id_groups = grouped.where("is_first").groupBy("component", "doc_id")
    ties = stage(
        min_id_groups.agg(
            F.min("text_key").alias("text_key"), F.count("*").alias("n")
        ).where(F.col("n") > 1)
    )
    duplicates = grouped.where(~F.col("is_first"))
    if ties.isEmpty():
        return anti_join_keys(docs, duplicates)
    tied_component_rows = lookup(
        grouped, ties.select("component"), ["component"], "left_semi"
    )
    key_col = unique_column_name(docs, "text_key")
    resolved_ties = (
        semi_join_keys(docs, ties)
        .withColumn(key_col, text_key())
        .dropDuplicates(["doc_id", key_col])
        .drop(key_col)
    )
    return anti_join_keys(docs, duplicates.unionByName(tied_component_rows)).union(
        resolved_ties
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = 3, seed: int = 42
) -> DataFrame:
    """Compute each row's SimHash. A bit is set if it is set in more than half of the XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words joined
    by spaces, or all words of a shorter text. Repeated shingles count once per occurrence.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                _compute_simhash(text.as_py(), shingle_words, seed)
                for text in batch["text"]
            ]
            yield batch.select(ROW_KEY).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"),
        text_key().alias("text_key"),
        or_empty("text").cast("binary").alias("text"),
    )
    return keyed_docs.mapInArrow(
        fingerprint_batches, "doc_id bigint, text_key bigint, fingerprint bigint"
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build masks that extend ``base_mask`` so that any ``radius`` free bits are all excluded by at least one mask."""
    # With the unit vectors first, every mask gains a bit as long as more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bit_vectors = list(
        zip(
            (bit for bit in range(_BITS) if not base_mask >> bit & 1),
            itertools.cycle(vectors),
        )
    )
    return [
        base_mask
        | sum(
            1 << bit
            for bit, bit_vector in free_bit_vectors
            if (bit_vector & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_similarity_edges(
    distinct_fingerprints: DataFrame, radius: int, max_bucket: int = 1024
) -> DataFrame:
    """Build (``src``, ``dst``) edges that connect all distinct fingerprints within Hamming distance ``radius``.

    Each bucket emits a spanning forest, with fewer edges than members, rather than one edge per matching pair.
    """
    if radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "radius can't be negative, and max_bucket must be at least 2 ** radius"
        )
    bucket_key = ["mask", "masked"]
    bucket_dfs, masks, members = (
        [],
        [0],
        distinct_fingerprints.select(
            "fingerprint", _signed_long_literal(0).alias("mask")
        ),
    )
    while masks:
        covering_masks = [
            F.array(*map(_signed_long_literal, build_covering_masks(radius, mask)))
            for mask in masks
        ]
        child_masks = F.map_from_arrays(
            F.array(*map(_signed_long_literal, masks)), F.array(*covering_masks)
        )[F.col("mask")]
        bucketed = members.select("fingerprint", F.explode(child_masks).alias("mask"))
        if bucket_dfs:
            # Deduplicate, since two oversized buckets can produce the same child bucket.
            bucketed = stage(bucketed.distinct())
        bucketed = bucketed.withColumn(
            "masked", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized_buckets = stage(
            bucketed.groupBy(*bucket_key)
            .count()
            .where(F.col("count") > max_bucket)
            .drop("count")
        )
        small_buckets = lookup(
            bucketed, oversized_buckets, bucket_key, "left_anti"
        ).groupBy(*bucket_key)
        bucket_dfs.append(
            small_buckets.agg(F.collect_list("fingerprint").alias("members")).where(
                F.size("members") > 1
            )
        )
        members = lookup(bucketed, oversized_buckets, bucket_key, "left_semi")
        masks = [
            row["mask"] % 2**_BITS
            for row in oversized_buckets.select("mask").distinct().collect()
        ]

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_by_label(
                batch, batch["members"].offsets.to_numpy()[:-1] // _MEMBERS_PER_BATCH
            ):
                yield _find_spanning_edges(sub_batch["members"], radius)

    all_buckets = functools.reduce(DataFrame.unionByName, bucket_dfs)
    return all_buckets.select("members").mapInArrow(
        generate_edges, "src bigint, dst bigint"
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, seed: int, max_bucket: int
) -> DataFrame:
    """Fingerprint each row and add its ``component`` (a representative fingerprint) and the component's smallest id."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    doc_fingerprints = stage(compute_fingerprints(docs, shingle_words, seed))
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    labels = connected_components(
        stage(
            build_similarity_edges(distinct_fingerprints, radius, max_bucket).distinct()
        )
    )
    labelled = distinct_fingerprints.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = stage(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    fingerprint_components = salted_lookup(
        labelled.drop("first_id"), component_ids, ["component"], ["fingerprint"]
    )
    return salted_lookup(
        doc_fingerprints, fingerprint_components, ["fingerprint"], ROW_KEY
    )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - 2**_BITS if bits >> (_BITS - 1) else bits).cast("bigint")


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    # On bytes, ``lower`` and ``split`` only handle ASCII letters and whitespace.
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, offset, None) for offset in range(shingle_size))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(seed)), ">u8", n_shingles
    )
    bit_counts = np.zeros(_BITS, dtype=np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _find_spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Run union-find on the matching pairs in each bucket and link every member to its component's first member."""
    fingerprints = buckets.flatten().to_numpy()
    bits = fingerprints.view(np.uint64)
    bucket_sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    root = np.arange(len(fingerprints))
    candidates = np.arange(len(fingerprints))
    for offset in range(1, bucket_sizes.max()):
        candidates = candidates[candidates + offset < bucket_ends[candidates]]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset]) <= radius
        ]
        while (matches := matches[root[matches] != root[matches + offset]]).size:
            root_pairs = root[np.stack([matches, matches + offset])]
            np.minimum.at(root, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
    is_non_root = root != np.arange(len(fingerprints))
    return pa.record_batch(
        {"src": fingerprints[is_non_root], "dst": fingerprints[root[is_non_root]]}
    )
