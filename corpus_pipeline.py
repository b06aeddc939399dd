"""Build token shards from raw documents: toxicity filtering, near-deduplication, decontamination, mixing, tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. Its output is
written as Parquet to the shared staging directory and read back as the next stage's input.

Stages preserve all columns, including extra ones, and return empty output for empty input. Null text is treated
as empty, and rows with a null or duplicate id are evaluated on their own text. Long texts are never truncated:
a task holds the full text in memory, using tens of bytes per input byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks import cli
from tillworks.llm import decontamination, recipes, simhash, toxicity
from tillworks.plans.staging import stage_result

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the non-holdout labels and drop the documents it flags. Empty texts are kept."""
    with _limit_arrow_batch_size(spark):
        return toxicity.drop_toxic(
            docs,
            recipes.train_toxicity_model(
                docs, recipes.read_table(spark, sf_dir, "labels")
            ),
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate cluster. Empty texts form one cluster."""
    with _limit_arrow_batch_size(spark):
        return simhash.drop_near_duplicates(
            docs, shingle_words=recipes.SHINGLE_WORDS, radius=recipes.MAX_BIT_DISTANCE
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with a benchmark item. Empty texts are kept."""
    benchmark = recipes.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark, window_words=recipes.BENCHMARK_WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the source mix. Null is treated as its own source."""
    return recipes.build_production_mix(docs).documents(recipes.MIX_BUDGET)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return each row's location in the shards."""
    with _limit_arrow_batch_size(spark):
        return recipes.build_token_digests(docs, output_dir)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Token shards are written to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = recipes.read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        stage_kwargs = {"output_dir": output_dir} if stage_fn is write_tokens else {}
        docs = stage_result(
            spark, partial(stage_fn, spark, docs, sf_dir, **stage_kwargs)
        )
    return docs


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Each task holds several copies of its batch, all outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_SETTING)


if __name__ == "__main__":
    cli.main(commands={"run": run})
