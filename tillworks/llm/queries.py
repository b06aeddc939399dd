"""Entry points that run the corpus operators on the tables in a data directory, using the production settings.

Most return digests instead of texts and token ids, so that two runs can be compared row by row.
"""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    chat,
    decontamination,
    exact_dedup,
    language_id,
    license_scan,
    positional_index,
    prefix_trie,
    recipes,
    respelling,
    simhash,
    spelling,
    substring_dedup,
    toxicity,
    warc,
)
from tillworks.llm.recipes import read_documents, read_table
from tillworks.llm.texts import ascii_lower
from tillworks.plans.staging import new_shared_folder

# The pages table has no capture timestamps.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the held-out labels."""
    docs = read_documents(spark, data_dir)
    scores = toxicity.score_toxicity(
        docs, recipes.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    held_out = recipes.is_held_out(F.col("doc_id")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "score", predicted, "n_clauses", "worst_clause"
    )


def build_token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as bit-packed token shards and return each document's offset, length and checksum."""
    return recipes.build_token_digests(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical ignoring ASCII case, keeping the largest id in each group."""
    digest_exprs = {"text_sha256": lambda text: F.sha2(text, 256)}
    docs = read_table(spark, data_dir, "documents")
    return exact_dedup.find_duplicate_groups(
        docs, normalize=ascii_lower, keep="largest", describe=digest_exprs
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of each row in the ``files`` table, from its own text or the nearest license file."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "files"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render all conversations as training texts with loss masks."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    return (
        recipes.build_production_mix(read_table(spark, data_dir, "documents"))
        .decisions()
        .drop("budget")
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write all pages as WARC files with revisit records, then read them back and return one row per record."""
    output_dir = output_dir or new_shared_folder(spark, "archives")
    manifest = warc.write_warc(
        read_table(spark, data_dir, "pages"),
        output_dir,
        captured_at,
        min_revisit_bytes=0,
    )
    headers = F.col("headers")
    is_revisit = F.col("record_type") == "revisit"
    # Responses use the actual payload length. Revisits have no payload, so use the original length from the header.
    payload_bytes = F.when(
        is_revisit, F.col("http_headers")["content-length"].cast("bigint")
    ).otherwise(F.length("payload"))
    header_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_warc(spark, output_dir, manifest=manifest).select(
        headers["page-id"].cast("bigint").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(_hex_to_base32(F.sha1("payload")))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.find_near_duplicate_groups(
        docs, shingle_words=recipes.SHINGLE_WORDS, radius=recipes.MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def index_documents(spark: SparkSession, data_dir: str, index_dir: str) -> DataFrame:
    """Write the positional index of all documents for later benchmarks and return each document's word count."""
    return (
        positional_index.build_index(read_documents(spark, data_dir), index_dir)
        .documents()
        .drop("text_key")
    )


def measure_benchmark_contamination(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """For each document, count the words that overlap a benchmark passage and the benchmark items matched.

    If ``index_dir`` is given, the stored index is used instead of rereading the documents.
    """
    if index_dir:
        index = positional_index.open_index(spark, index_dir)
    else:
        index = positional_index.build_index(read_documents(spark, data_dir))
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.detect_contamination(
        index, benchmark, window_words=recipes.BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and return word counts and a digest of the remaining text."""
    docs = read_documents(spark, data_dir)
    deduplicated = substring_dedup.remove_repeated_passages(
        docs, recipes.PASSAGE_WINDOW_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to a much more frequent spelling at edit distance 1, if one exists."""
    return recipes.build_spelling_groups(
        spelling.extract_words(read_documents(spark, data_dir), recipes.MIN_WORD_LENGTH)
    )


def normalize_document_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace rare spelling variants with their canonical spelling in all documents."""
    return respelling.normalize_spelling(
        read_documents(spark, data_dir), spelling_variants(spark, data_dir)
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the words saved by sharing it."""
    return recipes.build_trie_nodes(read_table(spark, data_dir, "conversations"))


def build_conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turns of all conversations as a tree that stores each shared prefix once."""
    turns = read_table(spark, data_dir, "conversations")
    return prefix_trie.build_prefix_trie(turns).with_turns(turns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, using a model trained without the held-out documents."""
    docs = read_documents(spark, data_dir)
    held_out = recipes.is_held_out(F.col("doc_id"))
    predictions = language_id.identify_languages(
        docs, language_id.fit_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def segment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all documents into monolingual passages."""
    docs = read_documents(spark, data_dir)
    return language_id.split_by_language(docs, language_id.fit_languages(docs))


def _hex_to_base32(sha1_hex: Column) -> Column:
    # Ten hex digits map to eight base-32 digits. ``conv`` emits 0-9A-V, so translate to the standard Base32 alphabet.
    chunks = [
        F.lpad(F.conv(sha1_hex.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    letters = string.ascii_uppercase
    return F.translate(
        F.concat(*chunks), string.digits + letters[:22], letters + "234567"
    )
