"""Mix sources to target weights with hash-based sampling, using only DataFrame operations.

Each document gets a deterministic sampling hash, ``draw``. A source contributes a number of full epochs, plus the
documents whose hash is below a threshold. The threshold comes from a histogram of sizes by source and hash
prefix. Only the bucket that exhausts the budget is subdivided by the next bits, until it contains a single
hash value. Documents are never sorted, and the mix for a budget is a superset of the mix for any smaller one.
"""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.llm.texts import or_empty, unique_column_name, word_count
from tillworks.operators.spreading import broadcast_if_small, lookup
from tillworks.plans.staging import stage

_SAMPLING_HASH_BITS = 60
_BITS_PER_LEVEL = 10


@dataclasses.dataclass(frozen=True)
class MixPlan:
    """A sampling plan. ``quotas`` has one row per source and budget, with its ``epochs`` and ``threshold``."""

    docs: DataFrame
    measured: DataFrame
    quotas: DataFrame
    budgets: Sequence[float]
    seed: int

    def decisions(self) -> DataFrame:
        """Return one row per document and budget, with the sampled ``copies`` and their total size, ``taken``."""
        with_copies = lookup(self.measured, self.quotas, ["source"]).withColumn(
            "copies", self._copies(F.col("draw"))
        )
        sampled_size = (F.col("copies") * F.col("size")).alias("taken")
        return with_copies.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "source",
            "budget",
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the mix for a planned budget: each input row, unchanged, repeated once per sampled copy."""
        if budget not in self.budgets:
            raise ValueError(f"the budget {budget} was not planned")
        docs, quotas = self.docs, self.quotas
        n_copies = self._copies(_sampling_hash(docs, self.seed)).cast("int")
        copy_col = unique_column_name(docs, "copy")
        joined = docs.join(
            quotas,
            docs["source"].eqNullSafe(quotas["source"]) & (quotas["budget"] == budget),
        )
        return joined.select(
            docs["*"], F.explode(F.array_repeat(F.lit(0), n_copies)).alias(copy_col)
        ).drop(copy_col)

    def _copies(self, sampling_hash: Column) -> Column:
        return self.quotas["epochs"] + (sampling_hash < self.quotas["threshold"]).cast(
            "bigint"
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    *,
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate each budget across the sources of ``docs`` according to ``weights`` (``source``, ``weight``).

    A budget is a multiple of the total ``size``, which defaults to word count. Each source's target is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the others. A source's sampled size is
    within half a document of its target, and the selection depends only on ids, texts and ``seed``.

    A null source is its own group. Sources of size 0 or without a positive weight contribute nothing, and a source's
    repeated weights are summed. Null texts and null or negative sizes count as size 0. Rows with the same id and
    text each count, and are included or excluded together. Null ids are allowed, other columns are preserved,
    and empty input gives an empty mix. Counting the words of a very long text needs about 20 times its size in memory.
    """
    if not budgets or min(budgets) < 0 or max_epochs < 0:
        raise ValueError(
            "give at least one budget; budgets and max_epochs can't be negative"
        )
    size = F.greatest(
        word_count("text") if size is None else size.cast("bigint"), F.lit(0)
    )
    doc_sizes = stage(
        docs.select(
            "doc_id",
            "source",
            size.alias("size"),
            _sampling_hash(docs, seed).alias("draw"),
        )
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = stage(
        lookup(source_sizes, source_weights, ["source"], "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )

    allocations = [
        _allocate_budget(sources, float(budget), float(max_epochs))
        for budget in sorted(set(budgets))
    ]
    target_size = F.round("target").cast("bigint")
    epoch_size = F.greatest("source_size", F.lit(1))
    targets = functools.reduce(DataFrame.unionByName, allocations).withColumns(
        {
            "epochs": F.call_function("div", target_size, epoch_size),
            "rest": target_size % epoch_size,
        }
    )
    quotas = lookup(
        targets,
        _find_sampling_thresholds(doc_sizes, targets),
        ["source", "budget"],
        "left",
    )
    return MixPlan(
        docs,
        doc_sizes,
        broadcast_if_small(stage(quotas.fillna(0, "threshold").drop("rest"))),
        budgets,
        seed,
    )


def _sampling_hash(docs: DataFrame, seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), docs["doc_id"], or_empty(docs["text"])),
        64 - _SAMPLING_HASH_BITS,
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate by water-filling: scale up the weights until the sources below capacity absorb the remaining budget."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = weight * scale >= capacity
        remaining_budget = F.sum("source_size") * budget - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumns(
                {"budget": F.lit(budget), "target": F.least(capacity, weight * scale)}
            )
        scale = next_scale


def _find_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source and budget, find the hash threshold whose cumulative size is closest to ``rest``."""
    candidates = doc_sizes.select("source", "size", "draw")
    boundaries = targets.where(F.col("rest") > 0).withColumn(
        "bucket", F.lit(0).cast("bigint")
    )
    # Each window partition holds only one bucket's children, so its size is bounded regardless of document count.
    bucket_window = Window.partitionBy("source", "parent").orderBy("bucket")
    for shift in range(_SAMPLING_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        candidates = candidates.withColumn("bucket", F.shiftright("draw", shift))
        histogram = (
            candidates.groupBy("source", "bucket")
            .agg(
                F.sum("size").alias("size"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
            .withColumn("parent", F.shiftright("bucket", _BITS_PER_LEVEL))
            .withColumn("before", F.sum("size").over(bucket_window) - F.col("size"))
        )
        parents = boundaries.select(
            "source", "budget", "rest", F.col("bucket").alias("parent")
        )
        children = lookup(histogram, parents, ["source", "parent"]).withColumn(
            "rest", F.col("rest") - F.col("before")
        )
        boundaries = stage(
            children.where((F.col("rest") >= 0) & (F.col("rest") < F.col("size")))
        )
        if boundaries.where(F.col("lowest") < F.col("highest")).isEmpty():
            break
        candidates = stage(
            lookup(
                candidates,
                boundaries.select("source", "bucket"),
                ["source", "bucket"],
                "left_semi",
            )
        )
    include_boundary = (2 * F.col("rest") >= F.col("size")).cast("bigint")
    return boundaries.select(
        "source", "budget", (F.col("lowest") + include_boundary).alias("threshold")
    )
