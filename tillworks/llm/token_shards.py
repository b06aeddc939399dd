"""Write a corpus as bit-packed token shards in document order, and read it back.

A corpus is a folder of shards (see ``shard_format``) and the Parquet table ``manifest``, which lists each
shard with the offset of its first token. The manifest is written last, so a folder without one is incomplete.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillworks.llm.batches import (
    mark_group_starts,
    from_bytes,
    iter_chunks,
    iter_with_memory_release,
)
from tillworks.llm.bit_packing import required_bit_width
from tillworks.llm.shard_format import ShardReader, ShardWriter
from tillworks.llm.task_files import (
    creating,
    resolve_output_folder,
    open_file,
    task_file_name,
)
from tillworks.llm.texts import to_valid_utf8, text_key
from tillworks.llm.tokenizing import get_shared_encoder
from tillworks.operators.spreading import (
    get_shuffle_partitions,
    repartition_by_range_evenly,
)
from tillworks.sources.files import Folder

_SHARDS_SCHEMA = "file string, n_docs bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 19


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    tokens_per_shard: int = 1 << 27,
    special_strings_as_text: bool = False,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    Token ids use the minimum bit width for the vocabulary. A shard ends at a document boundary soon after reaching
    ``tokens_per_shard``. Special token strings in the text are encoded as special tokens unless
    ``special_strings_as_text`` is set. Returns the manifest.

    Null text is treated as empty and yields only ``end_id``. Every row is written, including duplicates. Rows with
    the same id are ordered by text hash, and null ids sort last. Other columns are ignored, and empty input gives
    an empty manifest. A very long text needs about 20 times its size in task memory.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must fit in 32 unsigned bits")
    folder = resolve_output_folder(spark, folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    bit_width = required_bit_width(
        1 + max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    )
    encoder_config = {
        "definition": tokenizer_json,
        "special_strings_as_text": special_strings_as_text,
    }
    config_broadcast = spark.sparkContext.broadcast(encoder_config)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = iter_with_memory_release(iter_chunks(batches, "text"))
        for shard_idx, first_chunk in enumerate(chunks):
            encoder = get_shared_encoder(config_broadcast)
            file_name = task_file_name(shard_idx, ".tokens")
            with creating(f"{folder}/{file_name}") as stream:
                writer = ShardWriter(stream, bit_width)
                for chunk in itertools.chain([first_chunk], chunks):
                    token_ids, offsets = encoder.encode(chunk["text"])
                    writer.add(
                        chunk["doc_id"],
                        np.diff(offsets) + 1,
                        np.insert(token_ids, offsets[1:], end_id),
                    )
                    if writer.n_tokens >= tokens_per_shard:
                        break
                writer.finish()
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "n_docs": [writer.n_docs],
                    "n_tokens": [writer.n_tokens],
                }
            )

    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), text_key().alias("text_key"), "text"
    )
    sort_keys = [F.asc_nulls_last("doc_id"), "text_key"]
    sorted_docs = repartition_by_range_evenly(
        keyed_docs, sort_keys
    ).sortWithinPartitions(*sort_keys)
    shards = sorted_docs.select(
        "doc_id", to_valid_utf8("text").alias("text")
    ).mapInArrow(write_partition, _SHARDS_SCHEMA)
    # An unpartitioned window is safe here because there is only one row per shard.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: its ``file`` name, ``n_docs``, ``n_tokens`` and ``start``."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """
    folder = Folder(spark, folder).location

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            for shard in batch.to_pylist():
                with open_file(f"{folder}/{shard['file']}") as file:
                    yield from _iter_document_batches(ShardReader(file), shard["start"])

    shards = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(get_shuffle_partitions(spark))
    )
    return shards.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _iter_document_batches(
    reader: ShardReader, shard_start: int
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        mark_group_starts(reader.doc_offsets[:-1] // _TOKENS_PER_BATCH)
    )
    for start, end in itertools.pairwise([*batch_starts, len(reader.doc_ids)]):
        offsets = reader.doc_offsets[start : end + 1]
        token_ids = reader.tokens(offsets[0], offsets[-1]).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[start:end],
                "start": shard_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": from_bytes(token_ids, 4 * (offsets - offsets[0])).cast(
                    pa.binary()
                ),
            }
        )
