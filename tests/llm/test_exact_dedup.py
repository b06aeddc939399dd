import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, lower_ascii, edge_case_documents, sha256
from tests.support import assert_matches_sql, sort_rows, collect_sorted, sample_dir
from tillworks.llm import queries, sql
from tillworks.llm.exact_dedup import find_duplicate_groups, md5_hash
from tillworks.llm.texts import ascii_lower


def brute_force_dedup(rows, normalize, select_keep_id):
    result = []
    for doc_id, text in rows:
        member_ids = [
            other_id
            for other_id, other_text in rows
            if normalize(other_text or "") == normalize(text or "")
        ]
        keep_id = select_keep_id(
            (other_id for other_id in member_ids if other_id is not None), default=None
        )
        result.append((doc_id, keep_id, len(member_ids), doc_id == keep_id))
    return sort_rows(result)


def test_keeps_smallest_id_among_byte_identical_texts(spark):
    rows = [(3, "a"), (1, "a"), (2, "A"), (4, "a "), (5, None), (6, "")]
    assert collect_sorted(find_duplicate_groups(documents(spark, rows))) == [
        (1, 1, 2, True),
        (2, 2, 1, True),
        (3, 1, 2, False),
        (4, 4, 1, True),
        (5, 5, 2, True),
        (6, 5, 2, False),
    ]


@pytest.mark.parametrize(
    "content_hash",
    [md5_hash, lambda text: F.length(text) % 3],
    ids=["md5", "colliding"],
)
def test_edge_case_rows_are_grouped_by_content_despite_hash_collisions(
    spark, as_if_large, content_hash
):
    rows = edge_case_documents() + [(100 + n, "a hot text") for n in range(300)]
    groups_df = find_duplicate_groups(
        documents(spark, rows),
        normalize=ascii_lower,
        keep="largest",
        content_hash=content_hash,
    )
    assert collect_sorted(groups_df) == brute_force_dedup(rows, lower_ascii, max)


def test_empty_input_returns_no_groups(spark):
    assert collect_sorted(find_duplicate_groups(documents(spark, []))) == []


def test_report_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        queries.find_exact_duplicates(spark, data_dir), data_dir, sql.EXACT_DUPLICATES
    )


def test_report_matches_brute_force_on_edge_cases(spark, data_dir):
    documents(spark, rows := edge_case_documents()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    report = queries.find_exact_duplicates(spark, data_dir).collect()
    assert sort_rows(row[:4] for row in report) == brute_force_dedup(
        rows, lower_ascii, max
    )
    expected_digests = sort_rows(
        (doc_id, sha256(lower_ascii(text))) for doc_id, text in rows
    )
    assert (
        sort_rows((row["doc_id"], row["text_sha256"]) for row in report)
        == expected_digests
    )
