"""Production settings and steps shared by the entry points and the corpus pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm import chat, mixing, prefix_trie, spelling, token_shards, toxicity
from tillworks.plans.staging import new_shared_folder
from tillworks.sources.files import Folder

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
BENCHMARK_WINDOW_WORDS = 10
PASSAGE_WINDOW_WORDS = 13
MIN_WORD_LENGTH = 7
MIN_WORD_COUNT = 2
MIN_FORM_RATIO = 10
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0

# A Parquet file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents for CPU-heavy text processing, repartitioning a single small file to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    if (
        len(docs.inputFiles()) == 1
        and Folder(spark, data_dir).size("documents.parquet") <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train the toxicity model, excluding held-out labels."""
    return toxicity.fit_toxicity(docs, labels.where(~is_held_out(labels["doc_id"])))


def build_production_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan the mix, assigning ``SOURCE_WEIGHTS`` round-robin to sources in code-point order, nulls last."""
    # The unpartitioned window is safe: there is only one row per source.
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.lit(list(SOURCE_WEIGHTS))[source_idx % len(SOURCE_WEIGHTS)]
    weights = docs.select("source").distinct().withColumn("weight", weight)
    return mixing.plan_mix(docs, weights, [MIX_BUDGET], max_epochs=MAX_EPOCHS)


def build_token_digests(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token shards, read them back and return each document's offset, length and checksum.

    ``output_dir`` defaults to a new shared directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_shared_folder(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_shards.write_token_shards(
        docs, output_dir, tokenizer_file, end_id=END_OF_DOCUMENT
    )
    tokenized_docs = token_shards.read_token_shards(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def build_spelling_groups(words: DataFrame) -> DataFrame:
    """Group the spelling variants in the ``word`` column, given one row per occurrence."""
    return spelling.group_spellings(
        words,
        min_length=MIN_WORD_LENGTH,
        min_count=MIN_WORD_COUNT,
        min_ratio=MIN_FORM_RATIO,
    )


def build_trie_nodes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie's nodes, each with a digest of the ids of the conversations that end there."""
    return (
        prefix_trie.build_prefix_trie(turns, conversations)
        .with_ending_digests()
        .drop("n_tokens")
    )


def build_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and return sizes and digests of the turns and loss text parsed back from the output."""
    text = F.col("text")
    parsed_cols = {
        "turns": chat.parse_turns(text),
        "loss": F.array_join(chat.extract_loss_texts(text, F.col("loss_spans")), ""),
    }
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    digest_cols = {
        "n_turns": F.size("turns").cast("bigint"),
        "turns_sha256": F.sha2(F.array_join(lines, ""), 256),
        "loss_chars": F.length("loss").cast("bigint"),
        "loss_sha256": F.sha2("loss", 256),
        "formatted_chars": F.length(text).cast("bigint"),
    }
    formatted = (
        chat.format_conversations(turns)
        .withColumns(parsed_cols)
        .withColumns(digest_cols)
    )
    return formatted.select("conv_id", *digest_cols, "n_blocks")
