"""Market basket analysis: frequent items and co-occurring item pairs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.plans.staging import stage

# Baskets up to this size are expanded into pairs without repartitioning, at a bounded cost per item.
MAX_SMALL_BASKET_SIZE = 32

# Sketches are first merged into this many groups, so no single task merges a sketch from every input partition.
_MERGE_GROUPS = 256


def find_co_occurring_pairs(orders: DataFrame) -> DataFrame:
    """Return every item pair that occurs in at least two orders, with its order count and lift."""
    items = F.sort_array(F.array_distinct(F.array_compact("order_items.item")))
    baskets = orders.select(
        "order_id", items.alias("items"), F.lit(1).alias("n_orders")
    )
    support = stage(
        baskets.select(
            F.size("items").alias("size"),
            F.posexplode("items").alias("position", "item"),
        )
        .groupBy("item")
        .agg(
            F.count("*").alias("support"),
            F.count_if(F.col("position") == 0).alias("baskets_led"),
            F.max("size").alias("largest_basket"),
        )
    )
    n_baskets, max_basket_size = (
        support.agg(F.sum("baskets_led"), F.max("largest_basket")).fillna(0).first()
    )

    is_small = F.size("items") <= MAX_SMALL_BASKET_SIZE
    pairs = _generate_pairs(baskets.where(is_small), F.col("items"))
    if max_basket_size > MAX_SMALL_BASKET_SIZE:
        pairs = pairs.unionByName(
            _generate_large_basket_pairs(baskets.where(~is_small), baskets, support)
        )
    pair_counts = (
        pairs.groupBy("item_1", "item_2")
        .agg(F.sum("n_orders").alias("n_orders"))
        .where("n_orders >= 2")
    )
    for side in "12":
        pair_counts = pair_counts.join(
            support.selectExpr(f"item AS item_{side}", f"support AS support_{side}"),
            f"item_{side}",
        )
    lift = (
        F.col("n_orders")
        * float(n_baskets)
        / (F.col("support_1").cast("double") * F.col("support_2"))
    )
    return pair_counts.select("item_1", "item_2", "n_orders", lift.alias("lift"))


def _generate_pairs(baskets: DataFrame, leading_items: Column) -> DataFrame:
    """Pair each of the ``leading_items`` of a sorted basket with every subsequent item."""
    exploded = baskets.select(
        "*", F.posexplode(leading_items).alias("position", "item_1")
    )
    subsequent_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded.select(
        "order_id", "n_orders", "item_1", F.explode(subsequent_items).alias("item_2")
    )


def _generate_pairs_in_chunks(baskets: DataFrame) -> DataFrame:
    """Generate all item pairs, splitting each basket into chunks that are repartitioned across tasks."""
    size = F.size("items")
    chunks = (
        baskets.where(size >= 2)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), size, F.lit(MAX_SMALL_BASKET_SIZE)))
        )
        .withColumn("items", F.slice("items", F.col("start"), size))
        .repartition("order_id", "start")
    )
    return _generate_pairs(chunks, F.slice("items", 1, MAX_SMALL_BASKET_SIZE))


def _generate_large_basket_pairs(
    large_baskets: DataFrame, baskets: DataFrame, support: DataFrame
) -> DataFrame:
    """Generate the pairs in large baskets that may also occur in another order, each once per basket.

    Identical baskets are merged and items found in only one order are pruned. Each basket then uses the
    cheaper of two exact strategies (Chiba and Nishizeki 1985): enumerate all of its pairs, or join to the
    other orders containing its items and enumerate only the pairs within each intersection.
    """
    basket_keys = ["order_id", "n_orders"]
    items = F.sort_array(F.collect_list("item")).alias("items")
    pruned = stage(
        large_baskets.groupBy("items")
        .agg(F.min("order_id").alias("order_id"), F.count("*").alias("n_orders"))
        .select(*basket_keys, F.explode("items").alias("item"))
        .join(support.where("support >= 2"), "item")
        .groupBy(*basket_keys)
        .agg(items, F.sum("support").alias("lookups"))
    )
    use_lookup = (F.col("n_orders") == 1) & (
        F.col("lookups") < F.size("items") ** 2 / 2
    )
    intersections = (
        pruned.where(use_lookup)
        .select(*basket_keys, F.explode("items").alias("item"))
        .join(
            baskets.select(
                F.col("order_id").alias("other"), F.explode("items").alias("item")
            ),
            "item",
        )
        .where("other <> order_id")
        .groupBy(*basket_keys, "other")
        .agg(items)
        .drop("other")
        .distinct()
    )
    return _generate_pairs_in_chunks(pruned.where(~use_lookup)).unionByName(
        _generate_pairs_in_chunks(intersections).distinct()
    )


def frequent_items(order_lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every item on at least ``min_share`` of all order lines, and none below half that, in a single scan.

    Each task keeps a frequent-items sketch of bounded size, which avoids a shuffle by item. Counts are
    never underestimated, and are overestimated by less than a quarter of ``min_share`` of all lines.
    """
    max_items_tracked = F.lit(math.ceil(12 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketches = (
        order_lines.where("item IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("lines"),
        )
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    estimates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    candidates = merged.select(estimates.alias("item", "approx_lines"), "total_lines")
    return candidates.where(
        F.col("approx_lines") >= F.col("total_lines") * (0.75 * min_share)
    )
