"""Recommend dishes that a user has not ordered before (unseen items).

Users tend to reorder from a few restaurants, so the model is a mixture of popularity lists: one per restaurant,
weighted by the user's order line count there, and a global list with a fixed weight. A dish's score is the
list weight times its share of that list's buyers, taking the maximum across lists.

If a user has ordered ``k`` dishes from a list, its top ``n`` unseen dishes are within the first ``n + k`` ranks.
Scoring only those candidates gives exact results and avoids a cross join of users and dishes.

Each list's head (its top-ranked items) is stored as an array, and a user's history with those items as a bitmask,
so the join yields one row per user and list. The tail is joined by rank only for users with fewer than ``n``
unseen dishes in the head.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import timestamp_literal
from tillworks.operators.ordering import order_groups
from tillworks.operators.ranking import top_per_group
from tillworks.operators.spreading import (
    broadcast_if_small,
    explode_sequence,
    balanced_lookup,
    lookup,
    get_shuffle_partitions,
)
from tillworks.plans.staging import stage

# Weight of the global list, equivalent to this many of a user's order lines.
_OVERALL_WEIGHT = 5
# Sentinel list ids; restaurant list ids are non-negative. Dishes with no restaurant are only recommended globally.
_OVERALL, _NO_RESTAURANT = -1, -2
# Size of a list's head: one item per bit of a bigint bitmask.
_TOP_ITEMS_PER_LIST = 64
# Replicate a list's head once per this many buyers, so the salted join spreads a hot list's users across tasks.
_BUYERS_PER_REPLICA = 1000


def recommend(
    order_lines: DataFrame, dishes: DataFrame, trained_before: date, n: int = 5
) -> DataFrame:
    """Return the top ``n`` unseen items for each user, based on order lines before ``trained_before``."""
    interactions = stage(
        order_lines.where(
            F.col("user_id").isNotNull()
            & (F.col("order_dt") < timestamp_literal(trained_before))
        )
        .groupBy("user_id", "item")
        .agg(F.count("*").alias("lines"))
    )
    item_buyers = stage(
        interactions.groupBy("item")
        .agg(F.count("*").alias("buyers"))
        .join(_map_items_to_menus(dishes), "item")
    )
    popularity = stage(_compute_item_popularity(item_buyers))
    affinities = _compute_user_affinities(interactions, item_buyers, popularity)
    candidates = _score_top_items(affinities, popularity, n).unionByName(
        _score_tail_items(affinities, popularity, interactions, n)
    )
    # An item appears at most once per list, so a user's top n * n_lists candidates contain the top n distinct items.
    n_lists = 1 + (
        item_buyers.groupBy("item").count().agg(F.max("count")).first()[0] or 0
    )
    order_by = [F.desc("score"), "item"]
    top_candidates = top_per_group(candidates, ["user_id"], order_by, n * n_lists)
    max_scores = top_candidates.groupBy("user_id", "item").agg(
        F.max("score").alias("score")
    )
    return top_per_group(max_scores, ["user_id"], order_by, n).select(
        "user_id", "place", "item", "score"
    )


def _map_items_to_menus(dishes: DataFrame) -> DataFrame:
    """Map each ``item`` to its restaurant's ``list`` id."""
    item_restaurants = dishes.select(
        F.col("object_id").alias("item"),
        _normalized_restaurant_code().alias("restaurant"),
    )
    list_ids = stage(
        item_restaurants.select("restaurant")
        .dropna()
        .distinct()
        .withColumn("list", F.monotonically_increasing_id())
    )
    return (
        lookup(item_restaurants, list_ids, ["restaurant"], "left")
        .select("item", "list")
        .fillna(_NO_RESTAURANT, "list")
    )


def _compute_item_popularity(item_buyers: DataFrame) -> DataFrame:
    """Compute each item's ``rank`` and ``share`` of buyers per list. Repeat buyers count once per item."""
    list_items = item_buyers.withColumn(
        "list", F.explode(F.array("list", F.lit(_OVERALL)))
    )
    buyer_counts = stage(
        list_items.groupBy("list", "item").agg(F.sum("buyers").alias("buyers"))
    )
    list_totals = buyer_counts.groupBy("list").agg(F.sum("buyers").alias("all_buyers"))
    ranked = order_groups(
        buyer_counts.withColumn("fewer", -F.col("buyers")), ["list"], ["fewer", "item"]
    ).with_row_number("rank")
    max_replicas = F.lit(get_shuffle_partitions(item_buyers.sparkSession))
    target_replicas = F.ceil(F.col("all_buyers") / _BUYERS_PER_REPLICA)
    n_replicas = F.when(F.col("list") == _OVERALL, max_replicas).otherwise(
        F.least(target_replicas, max_replicas)
    )
    share = F.col("buyers") / F.col("all_buyers")
    ranked_with_totals = lookup(ranked.rows, list_totals, ["list"])
    return ranked_with_totals.select(
        "list", "rank", "item", share.alias("share"), n_replicas.alias("copies")
    )


def _compute_user_affinities(
    interactions: DataFrame, item_buyers: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Compute ``weight``, ``n_tried`` and ``marks`` (a bitmask of head items already ordered) per user and list."""
    rank_bit = F.when(
        F.col("rank") <= _TOP_ITEMS_PER_LIST, F.expr("shiftleft(1L, int(rank) - 1)")
    ).otherwise(0)
    global_head = popularity.where(
        (F.col("list") == _OVERALL) & (F.col("rank") <= _TOP_ITEMS_PER_LIST)
    )
    item_masks = item_buyers.join(
        popularity.select("list", "item", "copies", rank_bit.alias("mark")),
        ["list", "item"],
    ).join(
        F.broadcast(global_head.select("item", rank_bit.alias("overall_mark"))),
        "item",
        "left",
    )
    restaurant_affinities = stage(
        lookup(interactions, item_masks.fillna(0, "overall_mark"), ["item"])
        .groupBy("user_id", "list", "copies")
        .agg(
            F.sum("lines").alias("weight"),
            F.count("*").alias("n_tried"),
            F.bit_or("mark").alias("marks"),
            F.bit_or("overall_mark").alias("overall_marks"),
        )
    )
    global_affinities = restaurant_affinities.groupBy("user_id").agg(
        F.sum("n_tried").alias("n_tried"), F.bit_or("overall_marks").alias("marks")
    )
    constant_columns = {
        "list": _OVERALL,
        "copies": get_shuffle_partitions(interactions.sparkSession),
        "weight": _OVERALL_WEIGHT,
    }
    global_affinities = stage(
        global_affinities.withColumns(
            {
                name: F.lit(value).cast("bigint")
                for name, value in constant_columns.items()
            }
        )
    )
    return (
        restaurant_affinities.where(F.col("list") != _NO_RESTAURANT)
        .drop("overall_marks")
        .unionByName(global_affinities)
    )


def _score_top_items(affinities: DataFrame, popularity: DataFrame, n: int) -> DataFrame:
    """Score the first ``n`` unseen dishes in the head of each of a user's lists."""
    replicated_heads = (
        popularity.where(F.col("rank") <= _TOP_ITEMS_PER_LIST)
        .groupBy("list", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "item", "share"))).alias(
                "head"
            )
        )
        .select(
            "list",
            F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
            "head",
        )
    )
    salted_affinities = affinities.withColumn(
        "copy", F.pmod(F.xxhash64("user_id"), F.col("copies"))
    )
    candidate_items = F.inline(
        F.slice("head", 1, F.bit_count("marks") + min(n, _TOP_ITEMS_PER_LIST))
    )
    n_seen_up_to_rank = F.bit_count(
        F.expr(f"shiftleft(marks, {_TOP_ITEMS_PER_LIST} - int(rank))")
    )
    return (
        lookup(salted_affinities, replicated_heads, ["list", "copy"])
        .select("user_id", "weight", "marks", candidate_items)
        .where(
            (F.getbit("marks", F.col("rank") - 1) == 0)
            & (F.col("rank") - n_seen_up_to_rank <= n)
        )
        .select("user_id", "item", _score())
    )


def _score_tail_items(
    affinities: DataFrame, popularity: DataFrame, interactions: DataFrame, n: int
) -> DataFrame:
    """Score unseen dishes in a list's tail for users with fewer than ``n`` unseen dishes in its head."""
    tail_affinities = stage(
        affinities.where(_TOP_ITEMS_PER_LIST - F.bit_count("marks") < n)
    )
    candidate_ranks = explode_sequence(
        tail_affinities, F.col("n_tried") + n, "rank"
    ).where(F.col("rank") > _TOP_ITEMS_PER_LIST)
    tail_items = popularity.where(F.col("rank") > _TOP_ITEMS_PER_LIST).drop("copies")
    seen_items = interactions.join(
        broadcast_if_small(tail_affinities.select("user_id")), "user_id", "left_semi"
    )
    return (
        balanced_lookup(
            candidate_ranks.select("user_id", "weight", "list", "rank"),
            tail_items,
            ["list", "rank"],
        )
        .join(seen_items, ["user_id", "item"], "left_anti")
        .select("user_id", "item", _score())
    )


def _score() -> Column:
    return (F.col("weight") * F.col("share")).alias("score")


def _normalized_restaurant_code() -> Column:
    """Extract the lowercase hex restaurant code from ``rest_id``, dropping any prefixes or brackets."""
    return F.translate(
        F.regexp_substr("rest_id", F.lit("[0-9a-fA-F]{32}")), "ABCDEF", "abcdef"
    )
