"""WARC I/O: a writer that deduplicates payloads as revisit records, and a reader that splits files by byte range."""

from __future__ import annotations

import base64
import hashlib
import itertools
import math
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.llm.batches import CHUNK_BYTES, iter_chunks
from tillworks.llm.exact_dedup import find_duplicate_groups
from tillworks.llm.task_files import (
    creating,
    resolve_output_folder,
    open_file,
    task_file_name,
)
from tillworks.llm.texts import (
    ROW_KEY,
    join_annotations,
    to_valid_utf8,
    or_empty,
    text_key,
)
from tillworks.llm.warc_records import (
    Archive,
    Record,
    encode_record,
    has_http_head,
    split_head,
)
from tillworks.operators.ordering import order_groups
from tillworks.operators.spreading import broadcast_if_small, lookup
from tillworks.plans.staging import stage

RECORDS_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, url string, headers map<string, string>, "
    "http_start_line string, http_headers map<string, string>, payload binary"
)

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_RECORDS_PER_BATCH = 2000
_MIN_SPLIT_BYTES = 128 << 10
_MAX_SPLIT_BYTES = 64 << 20
_RANGES_PER_CORE = 8


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int | None = 0,
    bytes_per_file: int = 1 << 30,
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written as a response
    and the rest as revisits of it; None disables this. The ``Page-ID`` and ``Refers-To-Page-ID`` headers store
    the ids. A naive ``captured_at`` is treated as UTC. Returns the ``manifest`` table (``file``,
    ``n_records``), which is written last.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. A row with a null id omits that header, and is a response only if its
    payload has no other id. Every row produces a record with a unique record id, so duplicates of a response row
    are also responses. Other columns are ignored, and empty input writes no archive. A very long page needs about
    five times its size in task memory.
    """
    spark = pages.sparkSession
    folder = resolve_output_folder(spark, folder)
    date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    docs = pages.select(
        F.col("page_id").cast("bigint").alias("doc_id"),
        "url",
        or_empty("html").alias("text"),
    )
    if min_revisit_bytes is None:
        annotated_docs = _with_copy_numbers(docs).withColumn(
            "keep_id", F.lit(None).cast("bigint")
        )
    else:
        eligible_docs = docs.where(F.octet_length("text") >= min_revisit_bytes)
        duplicates = find_duplicate_groups(
            eligible_docs, describe={"payload_key": text_key}
        ).where(~F.col("kept"))
        revisits = duplicates.select(
            "doc_id", F.col("payload_key").alias("text_key"), "keep_id"
        ).distinct()
        annotated_docs = join_annotations(_with_copy_numbers(docs), revisits)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_chunks(batches, "payload")
            for row in chunk.to_pylist()
        )
        for file_index, first_row in enumerate(rows):
            name = task_file_name(file_index, ".warc.gz")
            with creating(f"{folder}/{name}") as stream:
                for n_records, row in enumerate(itertools.chain([first_row], rows), 1):
                    stream.write(
                        encode_record(
                            *_build_page_record(date, **row), compression_level
                        )
                    )
                    if stream.tell() >= bytes_per_file:
                        break
            yield pa.record_batch({"file": [name], "n_records": [n_records]})

    records = annotated_docs.select(
        F.col("doc_id").alias("page_id"),
        to_valid_utf8("url").alias("url"),
        F.col("text").cast("binary").alias("payload"),
        F.col("keep_id").alias("refers_to"),
        "copy",
    )
    manifest = records.mapInArrow(write_partition, "file string, n_records bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    manifest: DataFrame | None = None,
    split_bytes: int | None = None,
    keep_damaged: bool = False,
) -> DataFrame:
    """Read ``.warc.gz`` files from a folder or glob pattern, one row per record with schema ``RECORDS_SCHEMA``.

    Each record must be a separate gzip member, as crawlers write them. A task takes ``split_bytes`` of a file,
    scans for the gzip magic bytes, validates each candidate by decoding it, and reads the records that start
    in its range. The default split size is 64 MiB, or less if that would leave cores idle.

    Header names are lowercased. ``payload`` is the raw body of an HTTP message with a complete header section,
    or otherwise the whole block. Corrupt data raises an error unless ``keep_damaged`` is set, which emits a row of
    type ``damaged`` instead. No files, or empty ones, produce no rows. Given the ``manifest`` of a write, only
    the files from its successful tasks are read.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    if manifest is not None:
        files = files.join(
            manifest,
            F.substring_index("path", "/", -1) == manifest["file"],
            "left_semi",
        )
    n_bytes = files.agg(F.sum("length")).first()[0] or 0
    n_cores = spark.sparkContext.defaultParallelism
    split_bytes = split_bytes or min(
        max(n_bytes // (_RANGES_PER_CORE * n_cores), _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES
    )
    starts = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(split_bytes))
    )
    ranges = files.where(F.col("length") > 0).select(
        "path", "length", starts.alias("start")
    )
    ranges = ranges.select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("end")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_split(path: str, start: int, end: int) -> Iterator[dict]:
        with open_file(path) as file:
            for record in Archive(file).records(start, end):
                if record.headers is None and not keep_damaged:
                    raise ValueError(f"{path} is damaged at byte {record.offset}")
                yield _record_to_row(path, record)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for split in batch.to_pylist()
            for row in read_split(**split)
        ):
            buffer.append(row)
            buffered_bytes += len(row["payload"])
            if buffered_bytes >= CHUNK_BYTES or len(buffer) >= _RECORDS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return ranges.repartition(
        max(math.ceil(n_bytes / _MAX_SPLIT_BYTES), n_cores)
    ).mapInArrow(read_partition, RECORDS_SCHEMA)


def _with_copy_numbers(docs: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based row number within each id and text. Only rows with a duplicate id are shuffled."""
    first_copies = docs.withColumn("copy", F.lit(1).cast("bigint"))
    duplicate_ids = stage(
        docs.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return first_copies
    duplicate_ids = broadcast_if_small(duplicate_ids)
    duplicates = lookup(docs, duplicate_ids, ["doc_id"], "left_semi").withColumn(
        "text_key", text_key()
    )
    numbered = stage(
        order_groups(duplicates, ROW_KEY, ["url"])
        .with_row_number("copy")
        .rows.drop("text_key")
    )
    return lookup(first_copies, duplicate_ids, ["doc_id"], "left_anti").unionByName(
        numbered
    )


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    refers_to: int | None,
    copy: int,
) -> tuple[dict[str, object], bytes]:
    """Build a page's WARC headers and block. A revisit keeps the HTTP headers, which include the payload length."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(page: int | None, copy_number: int = 1) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page}/{digest}/{copy_number}')}>"

    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id, copy),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url)
        or "about:blank",
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return headers, http_head + payload
    revisit_headers = {
        "WARC-Profile": _SAME_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": refers_to,
    }
    return headers | revisit_headers, http_head


def _record_to_row(path: str, record: Record) -> dict:
    row = {"file": path, "offset": record.offset, "payload": record.block}
    if record.headers is None:
        return row | {"record_type": "damaged"}
    if record.headers.get("content-type", "").startswith(
        "application/http"
    ) and has_http_head(record.block):
        row["http_start_line"], row["http_headers"], row["payload"] = split_head(
            record.block
        )
    return row | {
        "length": record.end - record.offset,
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
    }
