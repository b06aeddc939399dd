"""Normalize texts to the canonical spellings found by ``spelling.group_spellings``."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.spelling import LETTER
from tillworks.llm.texts import (
    ROW_KEY,
    join_annotations,
    ascii_lower,
    text_key,
    unique_column_name,
)
from tillworks.operators.spreading import balanced_lookup
from tillworks.plans.staging import stage


def normalize_spelling(
    docs: DataFrame, groups: DataFrame, letter_pattern: str = LETTER
) -> DataFrame:
    """Replace each word in ``text`` with its ``root`` from ``groups``, and count the replacements in ``n_respelled``.

    Uppercase and capitalized words keep their case. Separators, null and empty texts, duplicate rows and all other
    columns are preserved, except that an existing ``n_respelled`` is overwritten. Empty input gives empty output.
    Only texts that change are shuffled. A task holds one text in memory at a time, with its words and replacements.
    """
    spelling_map = stage(
        groups.where(F.col("root") != F.col("word")).select("word", "root")
    )
    min_length = spelling_map.agg(F.min(F.length("word"))).first()[0]
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{letter_pattern}++|[^{letter_pattern}]++"), 0
    )
    replacements_col = unique_column_name(docs, "fixes")

    original = F.col("written")
    keyed_docs = docs.select("doc_id", text_key().alias("text_key"), "text")
    exploded_tokens = keyed_docs.select(
        *ROW_KEY, F.posexplode(tokens).alias("place", "written")
    )
    words = exploded_tokens.where(F.length(original) >= min_length).withColumn(
        "word", ascii_lower(original)
    )
    replacement = F.struct("place", _match_case(original, F.col("root")).alias("word"))
    doc_replacements = (
        balanced_lookup(words, spelling_map, ["word"])
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(replacement)).alias(replacements_col))
    )

    # Bind the tokens to a lambda argument so each text is tokenized once, not once per replacement.
    rewritten = F.transform(
        F.array(tokens),
        lambda doc_tokens: _replaced(doc_tokens, F.col(replacements_col)),
    )[0]
    text = F.when(F.isnull(replacements_col), F.col("text")).otherwise(rewritten)
    updated_cols = {
        "text": text,
        "n_respelled": F.coalesce(F.array_size(replacements_col), F.lit(0)).cast(
            "bigint"
        ),
    }
    return (
        join_annotations(docs, doc_replacements)
        .withColumns(updated_cols)
        .drop(replacements_col)
    )


def _match_case(original: Column, canonical: Column) -> Column:
    uppercase = F.translate(canonical, string.ascii_lowercase, string.ascii_uppercase)
    return (
        F.when(original.rlike("[A-Z]") & (original == F.upper(original)), uppercase)
        .when(original.rlike("^[A-Z]"), F.overlay(canonical, uppercase.substr(1, 1), 1))
        .otherwise(canonical)
    )


def _replaced(tokens: Column, replacements: Column) -> Column:
    """Concatenate ``tokens``, substituting each replacement's ``word`` at its ``place`` (zero-based, ascending)."""

    def join_tokens(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(tokens, start + 1, end - start), "")

    def render_segment(replacement: Column, index: Column) -> Column:
        end = F.coalesce(F.get(replacements, index + 1)["place"], F.size(tokens))
        return F.concat(replacement["word"], join_tokens(replacement["place"] + 1, end))

    return F.concat(
        join_tokens(F.lit(0), replacements[0]["place"]),
        F.array_join(F.transform(replacements, render_segment), ""),
    )
