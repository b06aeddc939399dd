"""Group the spelling variants of a word under its most frequent form.

Two words are *neighbours* if their edit distance is 1: one inserted, deleted or substituted code point. Words of
adjacent lengths are compared in blocks, using Gram matrices of their letter counts (see ``letter_blocks``).

Blocking on length alone would make the blocks far too large. A single edit falls in one half of a word and
leaves the other half unchanged, so that other half is part of the blocking key. Blocks that are still oversized
are split by halving the range of edit positions again. Each neighbour pair is found exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.letter_blocks import BLOCK_KEY, WORD_COUNTS_SCHEMA, tally_near_words
from tillworks.llm.texts import ascii_lower, to_valid_utf8
from tillworks.operators.mutations import union_all
from tillworks.operators.spreading import broadcast_if_small, lookup
from tillworks.plans.staging import stage

LETTER = r"[A-Za-z\u00C0-\u00FF]"

# Blocks with at most this many words are not worth splitting, regardless of word length.
_SMALL_BLOCK_SIZE = 8


def extract_words(
    docs: DataFrame, min_length: int = 1, letter_pattern: str = LETTER
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row per maximal run of at least ``min_length`` letters, with A-Z lower-cased.

    ``letter_pattern`` is a regex character class. Null text yields no words, and every row is processed regardless
    of its id. Other columns are ignored. A task holds one text and its words in memory at a time.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", ascii_lower(F.col("word"))
    )


def group_spellings(
    words: DataFrame,
    *,
    min_length: int = 7,
    min_count: int = 2,
    min_ratio: float = 10,
    max_block_letters: int = 1 << 15,
) -> DataFrame:
    """Count the values of the ``word`` column and map each distinct word to its canonical spelling.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Returns one row
    per word: ``word``, ``form``, ``root``, its count ``n``, its neighbour count ``n_near`` and ``form_n``. ``form``
    is the most frequent neighbour (ties broken by code-point order) if that is at least ``min_ratio`` times as
    frequent; otherwise it and its count ``form_n`` are null. ``root`` is found by following ``form`` transitively.
    ``max_block_letters`` bounds the work per block and does not affect the result.

    Null and empty words are dropped, duplicate rows are all counted, other columns are ignored, and empty input
    gives an empty result. A very long word needs about 50 bytes of task memory per letter.
    """
    if min_length < 1 or min_ratio <= 1:
        raise ValueError("min_length must be at least 1, and min_ratio more than 1")
    # A length filter would be pushed down, causing the upstream word expression to be evaluated twice.
    count_col = F.count_if(F.length("word") >= min_length).alias("n")
    word_counts = (
        words.select(to_valid_utf8("word").alias("word")).groupBy("word").agg(count_col)
    )
    vocabulary = stage(word_counts.where(F.col("n") >= max(min_count, 1)))

    block_words = _assign_length_blocks(vocabulary, min_length, max_block_letters)
    sorted_words = block_words.repartition("block").sortWithinPartitions(
        *BLOCK_KEY, F.length("word")
    )
    neighbour_counts = sorted_words.mapInArrow(tally_near_words, WORD_COUNTS_SCHEMA)

    form_sort_key = F.when(
        F.col("form_n") >= F.col("n") * min_ratio,
        F.struct(-F.col("form_n"), "form", "form_n"),
    )
    word_stats = stage(
        neighbour_counts.unionByName(
            vocabulary.withColumn("n_near", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), F.min(form_sort_key).alias("best"))
        .select("word", "n", "n_near", "best.form", "best.form_n")
    )
    roots = _resolve_roots(
        word_stats.where(F.col("form").isNotNull()).select(
            "word", F.col("form").alias("root")
        )
    )
    return word_stats.join(roots, "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _assign_length_blocks(
    vocabulary: DataFrame, min_length: int, max_block_letters: int
) -> DataFrame:
    """Assign each word to the blocks for its own length and for the next shorter length."""
    word_length = F.length("word")
    length = F.col("length")
    block_size = F.col("count")
    members = vocabulary.withColumn(
        "length", F.explode(F.array(word_length, word_length - 1))
    ).where(length >= min_length)
    members = _split_blocks(members.withColumns({"first": F.lit(0), "end": length + 1}))
    # Once a single edit position remains, the block size is bounded by the alphabet size.
    is_oversized = (
        (block_size * length > max_block_letters)
        & (block_size > _SMALL_BLOCK_SIZE)
        & (F.col("end") - F.col("first") > 1)
    )
    completed = []
    while not (
        oversized := stage(
            members.groupBy(*BLOCK_KEY).count().where(is_oversized).select("block")
        )
    ).isEmpty():
        oversized = broadcast_if_small(oversized)
        completed.append(lookup(members, oversized, ["block"], "left_anti"))
        members = _split_blocks(
            stage(lookup(members, oversized, ["block"], "left_semi"))
        )
    return union_all([*completed, members])


def _split_blocks(members: DataFrame) -> DataFrame:
    """Assign each word to two sub-blocks, one for each half of its range of edit positions."""

    def edit_range(start: Column, end: Column) -> Column:
        return F.struct(start.alias("first"), end.alias("end"))

    word = F.col("word")
    start = F.col("first")
    end = F.col("end")
    mid = F.shiftright(start + end, 1)
    halves = members.select(
        "word",
        "n",
        "length",
        F.inline(F.array(edit_range(start, mid), edit_range(mid, end))),
    )
    prefix_and_suffix = [F.left(word, start), F.right(word, F.col("length") - end)]
    return halves.withColumn(
        "block", F.xxhash64("length", start, end, *prefix_and_suffix)
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve (``word``, ``root``) edges by pointer jumping. Counts increase along edges, so there are no cycles."""
    while True:
        two_hop = stage(lookup(edges, edges.toDF("root", "further"), ["root"], "left"))
        edges = two_hop.select("word", F.coalesce("further", "root").alias("root"))
        if two_hop.where(F.col("further").isNotNull()).isEmpty():
            return edges
