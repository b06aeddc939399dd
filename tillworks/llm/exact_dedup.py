"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Grouping shuffles only ids and hashes. Texts are re-read only for rows that share a hash, and duplicates
are combined map-side before the shuffle, so no group is ever collected in a single task, whatever its size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.texts import ROW_KEY, or_empty, text_key, semi_join_keys
from tillworks.operators.spreading import lookup, salted_lookup
from tillworks.plans.staging import stage

Expression = Callable[[Column], Column]


def md5_hash(content: Column) -> Column:
    return F.unhex(F.md5(content))


def find_duplicate_groups(
    docs: DataFrame,
    *,
    normalize: Expression | None = None,
    keep: Literal["smallest", "largest"] = "smallest",
    describe: Mapping[str, Expression] | None = None,
    content_hash: Expression = md5_hash,
) -> DataFrame:
    """Group rows with identical text and identify the row to keep in each group.

    Texts are compared byte for byte after ``normalize``; hash collisions never merge different texts.
    Returns ``doc_id``, ``keep_id`` (the smallest or largest id in the group), ``group_size``, ``kept``, and
    one extra column for each expression in ``describe``, evaluated on the normalized text.

    A null text is treated as empty, and empty texts form a regular group. Every input row produces one output row
    and counts toward ``group_size``, so copies of the retained row are all ``kept``. A null id is kept only if its
    group has no non-null id. Other columns are ignored, and empty input returns an empty result. A task holds
    a few copies of a very long text in memory.
    """
    keep_agg = {"smallest": F.min, "largest": F.max}[keep]
    group_aggs = [keep_agg("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    extra_columns = {
        name: expression(F.col("content"))
        for name, expression in (describe or {}).items()
    }

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        content = normalize(or_empty("text")) if normalize else or_empty("text")
        keyed = df.select(
            "doc_id", text_key().alias("text_key"), content.alias("content")
        )
        return keyed.withColumn("hash", content_hash(F.col("content")))

    docs = docs.select("doc_id", "text")
    hashed = stage(normalize_and_hash(docs).withColumns(extra_columns).drop("content"))
    duplicate_hashes = stage(
        hashed.groupBy("hash").agg(*group_aggs).where(F.col("group_size") > 1)
    )
    grouped = stage(salted_lookup(hashed, duplicate_hashes, ["hash"], ROW_KEY, "left"))

    if not duplicate_hashes.isEmpty():
        candidates = normalize_and_hash(
            semi_join_keys(docs, grouped.where(F.col("group_size").isNotNull()))
        )
        distinct_counts = candidates.groupBy("hash").agg(
            F.count_distinct("content").alias("n_variants")
        )
        colliding_hashes = stage(
            distinct_counts.where(F.col("n_variants") > 1).select("hash")
        )
        if not colliding_hashes.isEmpty():
            colliding_docs = stage(
                lookup(candidates, colliding_hashes, ["hash"], "left_semi")
            )
            content_groups = salted_lookup(
                colliding_docs,
                colliding_docs.groupBy("content").agg(*group_aggs),
                ["content"],
                ROW_KEY,
            )
            regrouped = lookup(
                hashed, content_groups.drop("content", "hash").distinct(), ROW_KEY
            )
            grouped = lookup(
                grouped, colliding_hashes, ["hash"], "left_anti"
            ).unionByName(regrouped)

    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(
        F.col("keep_id")
    )
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        *extra_columns,
    )
