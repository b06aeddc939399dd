import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    sha256,
    windows,
    remove_duplicate_substrings,
    split_words,
)
from tests.support import assert_matches_sql, sort_rows, collect_sorted, sample_dir
from tillworks.llm import queries, sql, super_kmers
from tillworks.llm.batches import from_bytes
from tillworks.llm.substring_dedup import (
    remove_repeated_passages,
    count_repeated_windows,
)
from tillworks.llm.super_kmers import (
    RoutingConfig,
    build_packed_runs,
    find_repeated_spans,
)
from tillworks.llm.word_packing import MAX_CODED_WORDS, WordPacker, word_offsets

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def to_record_batch(rows):
    ids, texts = zip(*rows)
    return pa.record_batch({"doc_id": ids, "variant": [0] * len(ids), "text": texts})


def make_routing(width, n_buckets, skewed_buckets=(), n_routes=1):
    return RoutingConfig(
        width,
        pa.array(["w1", "w2"]),
        n_buckets,
        np.array(skewed_buckets, dtype=np.int32),
        n_routes,
    )


def test_removes_repeated_passages_from_all_but_first_document(spark):
    rows = [(1, "a b c x a b c"), (2, "y  a b\nc z"), (3, "b c z a B c"), (4, "a b")]
    assert collect_sorted(
        remove_repeated_passages(documents(spark, rows), 3), "doc_id", "removed", "text"
    ) == [
        (1, [], "a b c x a b c"),
        (2, [(1, 4)], "y z"),
        (3, [(0, 3)], "a B c"),
        (4, [], "a b"),
    ]


@pytest.mark.parametrize("width", [1, 13])
def test_edge_cases_and_hot_passage_match_brute_force(spark, as_if_large, width):
    hot_passage_rows = [
        (
            100 + n,
            f"{generate_text(n, n % 20)} {generate_text(99, 25)} {generate_text(-n, 3)}",
        )
        for n in range(300)
    ]
    rows = [
        *edge_case_documents(),
        *hot_passage_rows,
        (50, "la " * 30_000),
        (51, "la " * 20),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), width, bucket_bytes=2000
    )
    assert collect_sorted(deduplicated_df, *RESULT_COLUMNS) == sort_rows(
        remove_duplicate_substrings(rows, width)
    )


def test_repeated_window_counts_are_exact(spark):
    rows = [(n, generate_text(n % 30, 40, vocabulary=3)) for n in range(60, 0, -1)] + [
        (99, generate_text(99, 300, vocabulary=3))
    ]
    occurrences_by_window = defaultdict(list)
    for doc_id, text in rows:
        for position, window in enumerate(windows(split_words(text), 6)):
            occurrences_by_window[window].append((doc_id, position))
    expected = sorted(
        (*min(occurrences), len(occurrences))
        for occurrences in occurrences_by_window.values()
        if len(occurrences) > 1
    )
    assert collect_sorted(count_repeated_windows(documents(spark, rows), 6)) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted(remove_repeated_passages(documents(spark, []))) == []


def test_repeated_passages_query_matches_sql(spark):
    input_dir = sample_dir("sf0.001")
    assert_matches_sql(
        queries.repeated_passages(spark, input_dir),
        input_dir,
        sql.TEXTS_WITHOUT_REPEATED_PASSAGES,
    )


def test_repeated_passages_query_matches_brute_force_with_max_bigint_id(
    spark, data_dir
):
    rows = [row for row in edge_case_documents() if row[0] is not None] + [
        (2**63 - 1, generate_text(1, 30))
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    expected = [
        (*fields, sha256(deduplicated_text))
        for *fields, deduplicated_text in remove_duplicate_substrings(rows, 13)
    ]
    assert collect_sorted(queries.repeated_passages(spark, data_dir)) == sort_rows(
        expected
    )


def test_more_buckets_add_no_shuffle_rows_and_negligible_bytes():
    batch = to_record_batch([(n, generate_text(n, 1000)) for n in range(100)])
    baseline, scaled = (
        next(build_packed_runs([batch], make_routing(13, n_buckets, n_routes=100)))
        for n_buckets in (1000, 100_000)
    )
    assert (
        len(scaled) == len(baseline) == 100 and scaled.nbytes < 1.01 * baseline.nbytes
    )


def test_every_word_has_unique_encoding():
    coded_words = [f"w{i}" for i in range(MAX_CODED_WORDS)]
    vocabulary = [*coded_words, "\x00", "\x01", "é", "𝒳", "w"]
    data, offsets, _ = WordPacker(pa.array(coded_words)).pack(
        pa.array([" ".join(vocabulary)])
    )
    assert len(from_bytes(data, offsets).unique()) == len(vocabulary)
    assert np.array_equal(word_offsets(data), offsets)
    assert np.diff(offsets)[: len(coded_words)].max() == 3


def test_hash_collisions_and_bucket_overflow_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(super_kmers, "_mixed", lambda values: values & np.uint64(1))
    monkeypatch.setattr(super_kmers, "_HELD_BYTES", 100)
    rows = [
        (n, generate_text(n % 25, 30, vocabulary=4))
        for n in random.Random(0).sample(range(60), 60)
    ]
    packed_runs = build_packed_runs(
        [to_record_batch(rows[start : start + 5]) for start in range(0, 60, 5)],
        make_routing(5, 1),
    )
    removed_positions = defaultdict(set)
    for span in (
        span
        for batch in find_repeated_spans(packed_runs, 5)
        for span in batch.to_pylist()
    ):
        removed_positions[span["doc_id"]].update(range(span["start"], span["end"]))
    assert [len(removed_positions[doc_id]) for doc_id, _ in rows] == [
        row[2] for row in remove_duplicate_substrings(rows, 5)
    ]


def test_windows_are_packed_into_runs_and_deduplicated_before_shuffle():
    def count_packed_bytes(rows):
        return sum(
            len(data)
            for data in next(
                build_packed_runs([to_record_batch(rows)], make_routing(13, 1000))
            )["packed"].to_pylist()
        )

    text = generate_text(0, 2000)
    assert count_packed_bytes([(1, text)]) < 3.5 * len(text)
    assert count_packed_bytes([(n, text) for n in range(50)]) == count_packed_bytes(
        [(1, text)]
    )


def test_windows_sharing_common_phrase_are_redistributed_from_skewed_buckets():
    texts = pa.array(
        [
            f"{generate_text(n, 2)} {generate_text(-1, 11)} {generate_text(n + 5000, 2)}"
            for n in range(2000)
        ]
    )

    def get_bucket_sizes(routing):
        return np.bincount(
            routing.windows(WordPacker(routing.code_book), texts).buckets, minlength=100
        )

    sizes_before = get_bucket_sizes(make_routing(13, 100))
    sizes_after = get_bucket_sizes(
        make_routing(13, 100, np.flatnonzero(sizes_before > 8 * sizes_before.mean()))
    )
    assert (
        sizes_before.max() > 20 * sizes_before.mean()
        and sizes_after.max() < 3 * sizes_after.mean()
    )
