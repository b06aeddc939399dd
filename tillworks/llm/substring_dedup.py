"""Remove passages that already occur in an earlier document, using super-k-mer partitioning.

A single shuffle co-locates identical word windows (see ``super_kmers``), and only the positions of duplicates
are joined back to their documents. A sample is used to build the word codebook and detect skewed buckets. This
only affects performance: every window of every text is counted exactly.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import super_kmers
from tillworks.llm.batches import iter_chunks
from tillworks.llm.super_kmers import (
    RoutingConfig,
    count_windows_per_bucket,
    build_packed_runs,
    count_repeats,
    find_repeated_spans,
)
from tillworks.llm.texts import WORD_PATTERN, to_valid_utf8, text_key
from tillworks.llm.word_packing import MAX_CODED_WORDS
from tillworks.operators.spreading import lookup, get_shuffle_partitions
from tillworks.plans.staging import freeing_shuffles, stage

# Sentinel for null ids, which sort last.
_MAX_DOC_ID = 2**63 - 1
_MAX_BUCKETS = 1 << 27
# A task holds one route in memory at a time, so cap its input bytes. Several routes per task balance the load.
_ROUTE_BYTES, _ROUTES_PER_TASK = 16 << 20, 8
_SAMPLE_BYTES, _MIN_SAMPLE_SHARE = 32 << 20, 0.001
# A bucket is skewed above this multiple of the mean size. At most 1 in _SKEW_FACTOR buckets can be that large.
_SKEW_FACTOR = 8


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched on the original
    input, and repeats within a single document are kept. Returns ``doc_id``, ``n_words``, ``n_removed``, the
    ``removed`` spans (``start`` zero-based, ``end`` exclusive) and ``text``, the remaining words joined by spaces.
    ``bucket_bytes`` is the target input size per bucket.

    Null text has no words, and text shorter than a window keeps all its words. Each input row produces one output
    row. Rows with the same id are not deduplicated against each other, and a null id ranks as the largest possible.
    Other columns are ignored, and empty input gives an empty result. A very long text needs about 50 times its
    size in task memory.
    """
    keyed_docs, shuffled_runs = _shuffle_windows(docs, window_words, bucket_bytes)
    # The window shuffle uses nearly three times the input size on disk, so free it before shuffling the texts.
    with freeing_shuffles(docs.sparkSession):
        spans = stage(
            shuffled_runs.mapInArrow(
                lambda batches: find_repeated_spans(batches, window_words),
                super_kmers.SPANS_SCHEMA,
            )
        )
    # The collected list is bounded: a document has fewer spans than words.
    spans_by_doc = spans.groupBy("doc_id", "variant").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    docs_with_spans = lookup(keyed_docs, spans_by_doc, ["doc_id", "variant"], "left")
    return docs_with_spans.select(
        F.col("given_id").alias("doc_id"), F.col("text").cast("binary"), "spans"
    ).mapInArrow(
        _remove_spans_from_batches,
        "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start int, end int>>, text string",
    )


def count_repeated_windows(
    docs: DataFrame, window_words: int = 50, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Count every window that occurs more than once, within or across documents.

    Returns the ``doc_id`` and ``position`` of its first occurrence, and ``n_occurrences``. Edge cases are
    handled as in ``remove_repeated_passages``, except that rows with the same id and text are counted once.
    """
    _, shuffled_runs = _shuffle_windows(docs, window_words, bucket_bytes)
    counts = shuffled_runs.mapInArrow(
        lambda batches: count_repeats(batches, window_words), super_kmers.COUNTS_SCHEMA
    )
    return counts.withColumn("doc_id", F.nullif("doc_id", F.lit(_MAX_DOC_ID)))


def _shuffle_windows(
    docs: DataFrame, window_words: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows keyed by (``doc_id``, ``variant``) and their packed runs, partitioned and sorted by route."""
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    original_id = F.col("doc_id").cast("bigint")
    rows = docs.select(
        original_id.alias("given_id"),
        F.coalesce(original_id, F.lit(_MAX_DOC_ID)).alias("doc_id"),
        to_valid_utf8("text").alias("text"),
    )
    has_duplicate_ids, n_bytes = rows.agg(
        F.count("*") > F.count_distinct("doc_id"), F.sum(F.octet_length("text"))
    ).first()
    # The row key is shuffled with every super-k-mer, so include the text hash only when ids are not unique.
    rows = rows.withColumn(
        "variant", text_key() if has_duplicate_ids else F.lit(0).cast("bigint")
    )
    unique_docs = (
        rows.drop("given_id").distinct() if has_duplicate_ids else rows.drop("given_id")
    )

    routing = _plan_routing(rows, n_bytes or 1, window_words, bucket_bytes)
    routing_broadcast = docs.sparkSession.sparkContext.broadcast(vars(routing))
    packed_runs = unique_docs.mapInArrow(
        lambda batches: build_packed_runs(
            batches, RoutingConfig(**routing_broadcast.value)
        ),
        super_kmers.PACKED_RUNS_SCHEMA,
    )
    return rows, packed_runs.repartition("route").sortWithinPartitions("route")


def _plan_routing(
    rows: DataFrame, n_bytes: int, window_words: int, bucket_bytes: int
) -> RoutingConfig:
    fraction = min(1.0, max(_SAMPLE_BYTES / n_bytes, _MIN_SAMPLE_SHARE))
    sample = stage(rows.select("text").sample(fraction, seed=0))
    words = sample.select(
        F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)).alias("word")
    )
    # Exclude very long words to bound the codebook size.
    word_counts = words.where(F.octet_length("word") <= 64).groupBy("word").count()
    code_book = (
        word_counts.orderBy(F.desc("count"), "word")
        .limit(MAX_CODED_WORDS)
        .toArrow()["word"]
        .combine_chunks()
    )

    n_routes = max(
        math.ceil(n_bytes / _ROUTE_BYTES),
        _ROUTES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
    )
    n_buckets = n_routes * math.ceil(
        min(n_bytes / bucket_bytes, _MAX_BUCKETS) / n_routes
    )
    routing = RoutingConfig(
        window_words, code_book, n_buckets, np.empty(0, dtype=np.int32), n_routes
    )
    partial_counts = sample.mapInArrow(
        lambda batches: count_windows_per_bucket(batches, routing),
        "bucket int, n_windows bigint",
    )
    bucket_sizes = stage(
        partial_counts.groupBy("bucket").agg(F.sum("n_windows").alias("n_windows"))
    )
    mean_size = (
        bucket_sizes.agg(F.sum("n_windows")).first()[0] or 0
    ) / routing.n_buckets
    skewed_buckets = (
        bucket_sizes.where(F.col("n_windows") > _SKEW_FACTOR * mean_size)
        .select("bucket")
        .toArrow()["bucket"]
        .to_numpy()
    )
    return dataclasses.replace(routing, crowded=skewed_buckets)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for chunk in iter_chunks(batches, "text"):
        n_words, n_removed, removed_spans, texts = zip(
            *map(_remove_spans, chunk["text"], chunk["spans"])
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "removed": pa.array(removed_spans, span_list_type),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _remove_spans(
    text: pa.BinaryScalar, spans: pa.ListScalar
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    words = text.as_py().split()
    merged: list[tuple[int, int]] = []
    for start, end in sorted(
        spans.values.flatten().to_numpy().reshape(-1, 2).tolist()
        if spans.is_valid
        else []
    ):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    remaining_words, cursor = [], 0
    for start, end in merged:
        remaining_words += words[cursor:start]
        cursor = end
    remaining_words += words[cursor:]
    return (
        len(words),
        len(words) - len(remaining_words),
        merged,
        b" ".join(remaining_words),
    )
