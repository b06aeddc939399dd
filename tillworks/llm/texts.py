"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.plans.staging import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Join key that identifies a row in narrow tables. The text hash only disambiguates duplicate or null ids.
ROW_KEY = ("doc_id", "text_key")

# Size, in 64-bit words, of the bitmap that pre-filters rows before a join. It bounds the broadcast size.
_BITMAP_WORDS = 1 << 21


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(or_empty(text))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only."""
    # For pure ASCII text, ``lower`` matches ``translate`` and is many times faster.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    return F.regexp_count(or_empty(text), F.lit(WORD_PATTERN)).cast("bigint")


def text_key(text: Column | str = "text") -> Column:
    return F.xxhash64(or_empty(text))


def semi_join_keys(
    docs: DataFrame, keys: DataFrame, text_hash: Column | None = None
) -> DataFrame:
    """Return the rows of ``docs`` whose ``ROW_KEY`` is in ``keys``. Pass ``text_hash`` if there is no text column."""
    return _bitmap_filtered_join(
        docs,
        text_key() if text_hash is None else text_hash,
        keys.select(*ROW_KEY),
        "left_semi",
    )[1]


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``ROW_KEY`` is not in ``keys``."""
    non_candidates, false_positives = _bitmap_filtered_join(
        docs, text_key(), keys.select(*ROW_KEY), "left_anti"
    )
    return non_candidates.union(false_positives)


def join_annotations(docs: DataFrame, doc_annotations: DataFrame) -> DataFrame:
    """Left join ``doc_annotations`` to ``docs`` on ``ROW_KEY``. Unmatched rows get null annotation columns."""
    non_candidates, joined = _bitmap_filtered_join(
        docs, text_key(), doc_annotations, "left"
    )
    return non_candidates.unionByName(joined, allowMissingColumns=True)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``, ignoring case."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def _bitmap_filtered_join(
    docs: DataFrame, doc_text_hash: Column, keys: DataFrame, how: str
) -> tuple[DataFrame, DataFrame]:
    """Pre-filter ``docs`` with a bitmap of ``keys``. Return the non-candidates and the exact join of the candidates.

    Only candidates are shuffled with their text. Having more keys than bitmap bits only adds false positives.
    """
    word_col, bits_col, id_col, hash_col = (
        unique_column_name(docs, name) for name in ("word", "bits", "id", "key")
    )
    keys = stage(keys.withColumnsRenamed({"doc_id": id_col, "text_key": hash_col}))

    def bitmap_position(doc_id: Column, text_hash: Column) -> tuple[Column, Column]:
        row_hash = F.xxhash64(doc_id.cast("string"), text_hash)
        shift = F.shiftrightunsigned(row_hash, 58).cast("int")
        return F.pmod(row_hash, F.lit(_BITMAP_WORDS)), F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), shift
        )

    key_word, key_bit = bitmap_position(F.col(id_col), F.col(hash_col))
    bitmap = F.broadcast(
        keys.groupBy(key_word.alias(word_col)).agg(F.bit_or(key_bit).alias(bits_col))
    )
    row_word, row_bit = bitmap_position(F.col("doc_id"), doc_text_hash)
    in_bitmap = (row_word == F.col(word_col)) & (
        row_bit.bitwiseAND(F.col(bits_col)) != 0
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        doc_text_hash == F.col(hash_col)
    )
    joined = docs.join(bitmap, in_bitmap, "left_semi").join(
        keys.hint("merge"), join_condition, how
    )
    return docs.join(bitmap, in_bitmap, "left_anti"), joined.drop(id_col, hash_col)
