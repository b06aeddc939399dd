from pyspark.sql import functions as F

from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    sample_rows,
    sha256,
)
from tests.support import (
    assert_matches_sql,
    make_df,
    sort_rows,
    max_task_shuffle_rows,
    collect_sorted,
    sample_dir,
)
from tillworks.llm import queries, sql
from tillworks.llm.decontamination import detect_contamination, drop_contaminated
from tillworks.llm.positional_index import build_index, extract_terms


def make_benchmark_df(spark, rows):
    return documents(spark, rows, "item_id bigint, text string")


def test_phrases_match_exactly_or_within_slop(spark):
    texts = [
        "The RED, old fox",
        "red big old fox",
        "old red fox",
        "red a b c old fox",
        "red fox",
    ]
    index = build_index(documents(spark, list(enumerate(texts, 1))))
    raw_phrases_df = make_df(
        spark,
        "phrase_id int, text string",
        [(0, "red old fox"), (1, "red unicorn"), (2, None)],
    )
    phrases_df = raw_phrases_df.select(
        "phrase_id", extract_terms("text").alias("terms")
    )
    columns = ("phrase_id", "doc_id", "first", "last")
    assert collect_sorted(index.search(phrases_df), *columns) == [(0, 1, 1, 3)]
    assert collect_sorted(index.search(phrases_df, slop=1), *columns) == [
        (0, 1, 1, 3),
        (0, 2, 0, 3),
    ]
    assert collect_sorted(index.search(phrases_df, slop=2), *columns) == [
        (0, 1, 1, 3),
        (0, 2, 0, 3),
        (0, 3, 0, 2),
    ]


def test_contamination_matches_brute_force_on_edge_cases(spark, as_if_large):
    rows = edge_case_documents() + [
        (100 + n, generate_text(n, 80, vocabulary=3)) for n in range(40)
    ]
    items = [
        (1, generate_text(1, 60)[100:200]),
        (1, generate_text(3, 70_000)[-80:]),
        (2, "ONE!"),
        (3, generate_text(7, 9, vocabulary=3)),
        (3, generate_text(7, 9, vocabulary=3)),
        (4, "w0 w0 w0 w0 w0 w0"),
        (5, "𝒳 Àb c"),
        (6, None),
        (7, "?!"),
        (None, generate_text(6, 7)),
    ]
    result_df = detect_contamination(
        build_index(documents(spark, rows)),
        make_benchmark_df(spark, items),
        window_words=5,
    )
    assert collect_sorted(result_df) == sort_rows(
        corpora.compute_contamination(rows, items, 5)
    )


def test_full_index_supports_search_with_slop(spark):
    docs_df = documents(spark, [(1, "x a b new c y"), (2, "a b")])
    result_df = detect_contamination(
        build_index(docs_df), make_benchmark_df(spark, [(9, "a b c")]), slop=1
    )
    assert collect_sorted(result_df) == [
        (1, 6, [1, 2, 3, 4], [9], True),
        (2, 2, [], [], False),
    ]


def test_drops_only_contaminated_rows(spark):
    docs_df = documents(
        spark,
        [
            (1, "x a b c"),
            (1, "a b x c"),
            (None, "a b c"),
            (None, None),
            (2, ""),
            (2, ""),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(9, "A-b-c d")]), window_words=3
    )
    assert collect_sorted(clean_df) == collect_sorted(
        docs_df.where(~F.coalesce(F.col("text").endswith("b c"), F.lit(False)))
    )


def test_empty_tables(spark):
    empty_index, single_word_index = (
        build_index(documents(spark, rows)) for rows in ([], [(1, "a")])
    )
    assert (
        collect_sorted(
            detect_contamination(empty_index, make_benchmark_df(spark, [(1, "a")]))
        )
        == []
    )
    assert collect_sorted(
        detect_contamination(single_word_index, make_benchmark_df(spark, []))
    ) == [(1, 1, [], [], False)]


def test_windows_without_rare_terms_generate_few_candidates(spark):
    def generate_digit_text(seed, n_words):
        return generate_text(seed, n_words, vocabulary=10).replace("w", "")

    rows = [(n, generate_digit_text(n, 1000)) for n in range(20)]
    items = [(n, generate_digit_text(100 + n, 39)) for n in range(100)] + [
        (100, rows[3][1][200:230])
    ]
    index = build_index(documents(spark, rows))
    actual = []

    def run_search():
        actual.extend(
            detect_contamination(
                index, make_benchmark_df(spark, items), window_words=10
            ).collect()
        )

    # The 3,000 windows have 30,000 terms. Joining on each window's rarest term alone would match six million postings.
    assert max_task_shuffle_rows(spark, run_search) < 35_000
    assert sort_rows(actual) == sort_rows(
        corpora.compute_contamination(rows, items, 10)
    )


def test_stored_index_is_reusable_across_benchmarks_without_source_documents(
    spark, tmp_path
):
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.001")
    queries.index_documents(spark, sample_dir("sf0.001"), str(tmp_path / "index"))
    sample_items = sample_rows("benchmark", "item_id", "text", scale="sf0.001")
    for name, items in {
        "given": sample_items,
        "excerpts": [(doc_id, text[:90]) for doc_id, text in rows[::20]],
    }.items():
        make_df(spark, "item_id bigint, text string", items).write.parquet(
            f"{tmp_path}/{name}/benchmark.parquet"
        )
        result_df = queries.measure_benchmark_contamination(
            spark, f"{tmp_path}/{name}", str(tmp_path / "index")
        )
        assert collect_sorted(result_df) == sorted(
            (
                doc_id,
                n_words,
                len(positions),
                len(item_ids),
                sha256(",".join(sorted(map(str, item_ids)))),
                is_contaminated,
            )
            for doc_id, n_words, positions, item_ids, is_contaminated in corpora.compute_contamination(
                rows, items, 10
            )
        )


def test_report_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.001")
    assert_matches_sql(
        queries.measure_benchmark_contamination(spark, data_dir),
        data_dir,
        sql.BENCHMARK_CONTAMINATION,
    )
