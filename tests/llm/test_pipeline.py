"""Corpus pipeline tests. All documents, including the insults, are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    near_duplicate_groups,
    edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_sorted
from tillworks.plans.staging import stage


def write_tables(spark, data_dir, rows):
    docs = documents(spark, rows, "doc_id bigint, text string, source string")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id == 200)) for doc_id, *_ in rows]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(
        spark, "item_id bigint, text string", [(1, generate_text(500, 30))]
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean_rows = [
        (100 + n, generate_text(100 + n, 900), "abc"[n % 3]) for n in range(60)
    ]
    bad_rows = [
        (200, "You stupid idiot.", "a"),
        (201, clean_rows[0][1] + " w1", "a"),
        (202, f"So {generate_text(500, 10)}.", "b"),
    ]
    rows = [*edge_case_documents(), *clean_rows, *bad_rows]
    docs = write_tables(spark, data_dir, rows)
    columns = docs.columns
    id_counts_by_stage = [
        Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))
    ]
    for _, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, data_dir))
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in collect_sorted(docs, "doc_id"))
        )

    raw, non_toxic, deduplicated, decontaminated, mixed, encoded = id_counts_by_stage
    assert raw - non_toxic == {200: 1}
    assert 201 in non_toxic - deduplicated
    groups = near_duplicate_groups([row[:2] for row in rows if row[0] != 200], radius=2)
    assert deduplicated == Counter(
        doc_id for doc_id, _, canonical_id in set(groups) if doc_id == canonical_id
    )
    assert deduplicated - decontaminated == {202: 1}
    assert mixed != decontaminated and mixed <= decontaminated + decontaminated
    assert encoded == mixed


def test_pipeline_handles_empty_corpus_and_preserves_session_config(spark, data_dir):
    write_tables(spark, data_dir, [])
    original_conf = spark.conf.getAll
    result = corpus_pipeline.run(spark, data_dir)
    assert spark.conf.getAll == original_conf
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
