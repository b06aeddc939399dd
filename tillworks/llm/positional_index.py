"""A positional inverted index with phrase and proximity search, using only DataFrame operations.

Postings are stored as Parquet rows. Each task writes the postings of its own documents, sorted by term, so indexing
needs no shuffle and never gathers a term's posting list into one task. A search subtracts each term's offset in the
phrase from its positions and intersects the posting lists, rarest first. The long lists of common words are joined
last, and only for the candidate documents that match the two rarest terms.

A phrase of digits has no rare term, so every posting also stores a *context*: a few hash bits from each of the
following terms. Only postings with a matching context are joined to a phrase.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm.texts import ROW_KEY, ascii_lower, or_empty, text_key, semi_join_keys
from tillworks.operators.spreading import broadcast_if_small, lookup
from tillworks.plans.staging import stage

# Java compiles individually listed characters to a lookup table. Character ranges match several times more slowly.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
# Indexed after the last word of every document. Real terms are never empty, so it cannot collide with one.
_END_SENTINEL = ""
_CONTEXT_TERMS, _BITS_PER_TERM = 5, 6


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A to Z."""
    return F.array_remove(F.split(ascii_lower(or_empty(text)), f"[{_SEPARATORS}]+"), "")


def build_index(docs: DataFrame, path: str | None = None) -> PositionalIndex:
    """Index every word in ``docs``. Write the postings to a new ``path`` for ``open_index``, or stage them for this run.

    Null text has no words. Rows with duplicate or null ids are distinguished by their text. A very long text needs
    about 200 bytes of task memory per word.
    """
    # A single numeric sort key enables radix sort, which also keeps each term's postings in document order.
    postings = _postings(docs).sortWithinPartitions("term_hash")
    if path is None:
        return PositionalIndex(stage(postings))
    postings.write.parquet(path)
    return open_index(docs.sparkSession, path)


def open_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Load an index written by ``build_index``. Searching it does not read the source documents."""
    return PositionalIndex(spark.read.parquet(path))


def build_partial_index(docs: DataFrame, phrases: DataFrame) -> PositionalIndex:
    """Build a smaller, unsorted index for a single search, with only the postings for the terms in ``phrases``."""
    query_terms = phrases.select(F.explode("terms").alias("term")).select(
        F.hash("term").alias("term_hash")
    )
    return PositionalIndex(
        stage(_filter_postings_by_terms(_postings(docs), query_terms))
    )


@dataclasses.dataclass(frozen=True)
class PositionalIndex:
    """``postings`` holds ``doc_id``, ``text_key``, ``position`` (0-based), ``term``, ``term_hash`` and ``context``."""

    postings: DataFrame

    def documents(self) -> DataFrame:
        """Return one row per indexed input row, with its word count ``n_words``."""
        sentinels = self.postings.where(
            (F.col("term_hash") == F.hash(F.lit(_END_SENTINEL)))
            & (F.col("term") == _END_SENTINEL)
        )
        return sentinels.select(
            *ROW_KEY, F.col("position").cast("bigint").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find every occurrence of the ``phrases``, each with a unique ``phrase_id`` and an array of ``terms``.

        A phrase matches at a start position if each term appears at its offset from there, or at most ``slop`` words
        later. A slop of 0 requires an exact match; higher values allow insertions and transpositions. Returns distinct
        rows of ``phrase_id``, ``doc_id``, ``text_key`` and the ``first`` and ``last`` position, using the earliest
        matching position of each term. A phrase without terms never matches.
        """
        if slop < 0:
            raise ValueError("slop can't be negative")
        query_terms = stage(self._by_rarity(phrases, slop))
        starts = stage(self._starts_of_two_rarest(query_terms, slop))

        candidates = semi_join_keys(
            self.postings, starts.select(*ROW_KEY).distinct(), F.col("text_key")
        )
        expected = lookup(
            starts,
            broadcast_if_small(
                query_terms.drop("term_hash", "context", "unknown_bits")
            ),
            ["phrase_id"],
        )
        expected = expected.withColumn("place", F.col("start") + F.col("offset"))
        matches = lookup(
            expected,
            _expand_slop_positions(
                _filter_postings_by_terms(candidates, query_terms), slop
            ),
            [*ROW_KEY, "place", "term"],
        )
        occurrence_key = [*ROW_KEY, "phrase_id", "start", "n_terms"]
        return (
            matches.groupBy(*occurrence_key, "offset")
            .agg(F.min("position").alias("position"))
            .groupBy(*occurrence_key)
            .agg(
                F.count("*").alias("n_found"),
                F.min("position").alias("first"),
                F.max("position").alias("last"),
            )
            .where(F.col("n_found") == F.col("n_terms"))
            .select("phrase_id", *ROW_KEY, "first", "last")
            .distinct()
        )

    def _by_rarity(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Return one row per term of each phrase, with its ``offset`` and its ``rank`` by ascending frequency.

        The last terms of a phrase have only partial context and rank after the others. With slop, context is ignored.
        """
        query_terms = _explode_terms_with_context(
            phrases.withColumn("n_terms", F.size("terms")), "phrase_id", "n_terms"
        )
        n_context = (
            F.lit(0)
            if slop
            else F.least(
                F.col("n_terms") - F.col("position") - 1, F.lit(_CONTEXT_TERMS)
            )
        )
        query_terms = _drop_unknown_context_bits(
            query_terms.withColumn(
                "unknown_bits", (_CONTEXT_TERMS - n_context) * _BITS_PER_TERM
            )
        )
        posting_counts = (
            _filter_postings_by_terms(self.postings, query_terms)
            .groupBy("term_hash")
            .agg(F.count("*").alias("n_postings"))
        )
        rank_window = Window.partitionBy("phrase_id").orderBy(
            "unknown_bits", F.asc_nulls_first("n_postings"), "position"
        )
        ranked = lookup(query_terms, posting_counts, ["term_hash"], "left").withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return ranked.drop("n_postings").withColumnRenamed("position", "offset")

    def _starts_of_two_rarest(self, query_terms: DataFrame, slop: int) -> DataFrame:
        """Return the candidate start positions where a phrase's two rarest terms both occur with matching context."""
        rarest_terms = query_terms.where(F.col("rank") <= 2).drop("term")
        # At most one row per term and context length, regardless of how many phrases contain the term.
        context_lengths = broadcast_if_small(
            stage(rarest_terms.select("term_hash", "unknown_bits").distinct())
        )
        postings = _drop_unknown_context_bits(
            self.postings.drop("term").join(context_lengths, "term_hash")
        )
        matched_postings = lookup(
            postings,
            broadcast_if_small(rarest_terms),
            ["term_hash", "unknown_bits", "context"],
        )
        return (
            _expand_slop_positions(matched_postings, slop)
            .groupBy(
                *ROW_KEY, "phrase_id", (F.col("place") - F.col("offset")).alias("start")
            )
            .agg(
                ((F.min("rank") < F.max("rank")) | (F.max("n_terms") == 1)).alias(
                    "is_in_both"
                )
            )
            .where("is_in_both")
            .drop("is_in_both")
        )


def _postings(docs: DataFrame) -> DataFrame:
    terms = F.concat(extract_terms("text"), F.array(F.lit(_END_SENTINEL)))
    return _explode_terms_with_context(
        docs.select("doc_id", text_key().alias("text_key"), terms.alias("terms")),
        *ROW_KEY,
    )


def _explode_terms_with_context(rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``terms`` into one row per term, with its ``position``, ``term_hash`` and ``context``."""
    offsets = range(_CONTEXT_TERMS + 1)
    ngrams = F.arrays_zip(
        *[
            F.slice("terms", offset + 1, F.size("terms")).alias(f"term_{offset}")
            for offset in offsets
        ]
    )
    (term, *next_terms), context = [
        F.col("run")[f"term_{offset}"] for offset in offsets
    ], F.lit(0)
    for next_term in next_terms:
        context = F.shiftleft(context, _BITS_PER_TERM).bitwiseOR(
            F.hash(next_term).bitwiseAND(2**_BITS_PER_TERM - 1)
        )
    term_cols = [
        term.alias("term"),
        F.hash(term).alias("term_hash"),
        context.alias("context"),
    ]
    return rows.select(
        *keep_cols, F.posexplode(ngrams).alias("position", "run")
    ).select(*keep_cols, "position", *term_cols)


def _drop_unknown_context_bits(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "context",
        F.call_function("shiftright", F.col("context"), F.col("unknown_bits")),
    )


def _filter_postings_by_terms(postings: DataFrame, query_terms: DataFrame) -> DataFrame:
    return postings.join(
        broadcast_if_small(stage(query_terms.select("term_hash").distinct())),
        "term_hash",
        "left_semi",
    )


def _expand_slop_positions(postings: DataFrame, slop: int) -> DataFrame:
    """Emit one row per ``place`` that a posting can match: its own position and the ``slop`` preceding ones."""
    position = F.col("position")
    return postings.withColumn(
        "place", F.explode(F.sequence(position - slop, position)) if slop else position
    )
