from tests.bare_workers import run_without_pythonpath
from tests.support import sample_dir

# The pipeline covers toxicity, near-duplicates and token shards. Operators omitted here run no Python on executors.
SCRIPT = """
import corpus_pipeline
from tillworks.llm import license_scan, queries

def licenses(spark, data_dir):
    return license_scan.scan_licenses(queries.read_documents(spark, data_dir).withColumn("path", F.col("source")))

for query in (
    corpus_pipeline.run, licenses, queries.archived_pages, queries.repeated_passages, queries.spelling_variants,
    queries.conversation_prefixes, queries.document_languages,
):
    assert query(spark, {data_dir!r}).collect()
"""


def test_task_code_is_shipped_to_executors(tmp_path):
    run_without_pythonpath(tmp_path, SCRIPT.format(data_dir=sample_dir("sf0.001")))
