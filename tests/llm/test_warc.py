"""All pages, archives and corrupt records in this file are synthetic test data."""

import base64
import gzip
import hashlib
import io
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, generate_text, sample_rows
from tests.support import make_df, sort_rows, collect_sorted, sample_dir
from tillworks.llm import queries
from tillworks.llm.warc import read_warc, write_warc
from tillworks.llm.warc_records import Archive, encode_record

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 1, 12)


def make_gzip_member(block, level=6):
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(data, split_bytes):
    ranges = [
        (start, min(start + split_bytes, len(data)))
        for start in range(0, len(data), split_bytes)
    ]
    return [
        record.headers and record.block
        for split in ranges
        for record in Archive(io.BytesIO(data)).records(*split)
    ]


def expected_report(pages):
    first_id_by_html = {}
    for page_id, html in sorted(pages):
        first_id_by_html.setdefault(html or "", page_id)
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        response_id = first_id_by_html[html or ""]
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *type_and_ref


@pytest.mark.parametrize("size", [1, 2, 3, 50, 10_000])
def test_each_record_is_read_once_for_any_split_size(size):
    blocks = [
        b"",
        b"WARC/1.1\r\n\r\n",
        b"\x1f\x8b\x08" * 5,
        gzip.compress(b"no record"),
        make_gzip_member(b"inner"),
    ]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [997, 30_000, 100_000])
def test_archive_nested_in_payload_yields_no_extra_records(size):
    rng = random.Random(0)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(2000)) for _ in range(100))
    blocks = [b"first", nested_archive, *(rng.randbytes(9000) for _ in range(10))]
    assert (
        read_in_ranges(
            b"".join(make_gzip_member(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [1009, 40_000, 10**6])
def test_only_corrupt_records_are_lost_for_any_split_size(size):
    blocks = [random.Random(n).randbytes(5000) for n in range(50)]
    members = [make_gzip_member(block) for block in blocks]
    members[20], members[49] = (
        members[20][:100] + b"noise" + members[20][105:],
        members[49][:-9],
    )
    assert read_in_ranges(b"".join(members), size) == [
        *blocks[:20],
        None,
        *blocks[21:49],
        None,
    ]


def test_corrupt_record_raises_unless_keep_damaged_is_set(spark, tmp_path):
    (tmp_path / "cut off.warc.gz").write_bytes(
        make_gzip_member(b"whole") + make_gzip_member(b"half")[:-5]
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(spark, str(tmp_path), keep_damaged=True)
    assert collect_sorted(records_df, "record_type", "payload") == [
        ("damaged", b""),
        ("resource", b"whole"),
    ]
    with pytest.raises(Exception, match="is damaged at byte"):
        read_warc(spark, str(tmp_path)).collect()


def test_http_body_is_preserved_for_any_header_terminator(spark, tmp_path):
    body = b"<p>one</p>\r\n\r\n<p>two</p>\n\n"
    http_headers = [
        b"HTTP/1.1 200 OK\nA: b\n\n",
        b"HTTP/1.1 200 OK\r\nA:\r\n b\n\r\n",
        b"POST / HTTP/1.0\r\nA: b\r\n\r\n",
    ]
    blocks = [
        *(header + body for header in http_headers),
        body,
        b"HTTP/1.1 200 OK\r\nA: cut off",
    ]
    warc_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    (tmp_path / "foreign.warc.gz").write_bytes(
        b"".join(encode_record(warc_headers, block) for block in blocks)
    )
    actual = (
        read_warc(spark, str(tmp_path))
        .orderBy("offset")
        .select("http_headers", "payload")
        .collect()
    )
    assert actual == [({"a": "b"}, body)] * 3 + [(None, block) for block in blocks[3:]]


def test_edge_case_pages_round_trip_with_small_splits(spark, as_if_large, tmp_path):
    long_text = generate_text(0, 100_000)
    output_dir = str(tmp_path / "a b%20c")
    pages = [
        (2, "http://a/\r\nX: y", "é\r\n\r\nbody"),
        (3, None, "é\r\n\r\nbody"),
        (None, "u", "é\r\n\r\nbody"),
    ]
    pages += [(3, "u", long_text), (3, "u", long_text), (4, "u", None), (5, "u", "")]
    manifest = write_warc(
        documents(spark, pages, PAGES_SCHEMA),
        output_dir,
        NOON,
        min_revisit_bytes=1,
        bytes_per_file=1,
    )
    assert collect_sorted(manifest, "n_records") == [(1,)] * 7
    records_df = read_warc(spark, output_dir, split_bytes=20_000)
    headers = F.col("headers")
    result_df = records_df.select(
        headers["page-id"],
        "url",
        "record_type",
        headers["refers-to-page-id"],
        "payload",
    )
    assert collect_sorted(result_df) == sort_rows(
        [
            ("2", "http://a/%0D%0AX:%20y", "response", None, "é\r\n\r\nbody".encode()),
            ("3", "about:blank", "revisit", "2", b""),
            (None, "u", "revisit", "2", b""),
            *[("3", "u", "response", None, long_text.encode())] * 2,
            ("4", "u", "response", None, b""),
            ("5", "u", "response", None, b""),
        ]
    )
    headers_by_page = {
        row["headers"].get("page-id"): row["headers"] for row in records_df.collect()
    }
    assert (
        headers_by_page[None]["warc-refers-to"]
        == headers_by_page["2"]["warc-record-id"]
    )
    assert records_df.select(headers["warc-record-id"]).distinct().count() == len(pages)
    assert headers_by_page["2"]["warc-date"] == "2024-05-01T12:00:00Z"


@pytest.mark.parametrize("n_pages", [0, 200])
def test_report_resolves_revisits_to_full_payload(spark, data_dir, n_pages):
    pages = [
        (n, [None, "", "hot", "hot", f"päge {n % 35}"][n % 5]) for n in range(n_pages)
    ]
    make_df(spark, PAGES_SCHEMA, [(n, "u", html) for n, html in pages]).write.parquet(
        f"{data_dir}/pages.parquet"
    )
    assert collect_sorted(queries.archived_pages(spark, data_dir)) == list(
        expected_report(pages)
    )


def test_report_matches_reference_on_sample_pages(spark):
    expected = expected_report(sample_rows("pages", "page_id", "html"))
    assert collect_sorted(queries.archived_pages(spark, sample_dir("sf0.01"))) == list(
        expected
    )
