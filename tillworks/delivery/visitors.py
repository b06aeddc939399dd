"""Visitor analytics over the event log.

Many devices send the same default visitor id, making it a hot key, so no step shuffles all its events to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import day_of, quarter_label
from tillworks.operators.components import connected_components
from tillworks.operators.spreading import lookup
from tillworks.plans.staging import stage

# Order funnel events.
VIEW = "view_dish"
CART = "add_to_cart"
CHECKOUT = "checkout"
ORDER = "order"

# 2 ** 15 registers give a standard error of about 0.6 percent.
_HLL_LG_CONFIG_K = 15
# Node id prefixes that prevent visitor and user ids from colliding in the identity graph.
_VISITOR, _USER = "v", "u"


def sessionize(user_logs: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Group each visitor's events into sessions, splitting on gaps longer than ``idle_minutes``.

    Events in a tumbling window of that length always share a session, so they are pre-aggregated into time buckets.
    The window functions then sort only buckets, whose count per visitor is bounded by the time range.
    """
    time_buckets = (
        _filter_attributable_events(user_logs)
        .groupBy("visitor_uuid", F.window("datetime", f"{idle_minutes} minutes"))
        .agg(
            F.min("datetime").alias("first"),
            F.max("datetime").alias("last"),
            F.count("*").alias("n_events"),
            F.bool_or(F.col("event").eqNullSafe(ORDER)).alias("has_order"),
        )
    )
    visitor_window = Window.partitionBy("visitor_uuid").orderBy("first")
    session_expiry = F.lag("last").over(visitor_window) + F.make_dt_interval(
        mins=F.lit(idle_minutes)
    )
    return (
        time_buckets.withColumn("follows_pause", F.col("first") > session_expiry)
        .withColumn("session", F.count_if("follows_pause").over(visitor_window))
        .groupBy("visitor_uuid", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n_events").alias("n_events"),
            F.bool_or("has_order").alias("has_order"),
        )
        .drop("session")
    )


def compute_daily_funnel(user_logs: DataFrame) -> DataFrame:
    """Count the visitors per day who reach each funnel step in sequence: view, cart, checkout and order.

    Min and max timestamps avoid sorting each visit's events: a visitor completes the funnel if the
    first cart after the first view is no later than the last checkout before the last order.
    """
    visit_keys = ["visitor_uuid", "log_date"]
    event_time = F.col("datetime")
    events = _filter_attributable_events(user_logs).select(
        "visitor_uuid", day_of("datetime").alias("log_date"), "event", event_time
    )

    def get_event_time(event: str, condition: Column | bool = True) -> Column:
        return F.when((F.col("event") == event) & condition, event_time)

    funnel_bounds = stage(
        events.groupBy(*visit_keys).agg(
            F.min(get_event_time(VIEW)).alias("first_view"),
            F.max(get_event_time(ORDER)).alias("last_order"),
        )
    )
    mid_funnel_events = events.where(F.col("event").isin(CART, CHECKOUT)).distinct()
    post_view_events = lookup(mid_funnel_events, funnel_bounds, visit_keys).where(
        "datetime >= first_view"
    )
    step_times = post_view_events.groupBy(*visit_keys).agg(
        F.min(get_event_time(CART)).alias("cart"),
        F.max(get_event_time(CHECKOUT)).alias("checkout"),
        F.max(get_event_time(CHECKOUT, event_time <= F.col("last_order"))).alias(
            "ordered_checkout"
        ),
    )
    entry_counts = funnel_bounds.groupBy("log_date").agg(
        F.count("*").alias("n_visitors"), F.count("first_view").alias("n_viewed")
    )
    conversion_counts = step_times.groupBy("log_date").agg(
        F.count("cart").alias("n_carted"),
        F.count_if(F.col("cart") <= F.col("checkout")).alias("n_checkout"),
        F.count_if(F.col("cart") <= F.col("ordered_checkout")).alias("n_ordered"),
    )
    return entry_counts.join(conversion_counts, "log_date", "left").fillna(0)


def resolve_identity_groups(user_logs: DataFrame) -> DataFrame:
    """Group visitors that are transitively linked by shared user ids. The group id is its smallest visitor id."""
    visitor_node = F.concat(F.lit(_VISITOR), "visitor_uuid")
    user_node = F.concat(F.lit(_USER), "user_id")
    id_pairs = stage(
        user_logs.where("visitor_uuid IS NOT NULL")
        .select("visitor_uuid", "user_id")
        .distinct()
    )
    components = connected_components(
        id_pairs.where("user_id IS NOT NULL").select(
            visitor_node.alias("src"), user_node.alias("dst")
        )
    )

    node = F.col("node")
    members = components.withColumn(
        "visitor_uuid", F.when(node.startswith(_VISITOR), F.substr(node, F.lit(2)))
    )
    groups = members.groupBy("component").agg(
        F.min("visitor_uuid").alias("group_id"),
        F.count("visitor_uuid").alias("n_visitors"),
        F.count_if(node.startswith(_USER)).alias("n_users"),
    )
    identified_df = lookup(
        members.where(node.startswith(_VISITOR)), groups, ["component"]
    ).drop("node", "component")
    anonymous_df = (
        id_pairs.groupBy("visitor_uuid")
        .agg(F.count("user_id").alias("n_users"))
        .where("n_users = 0")
    )
    return identified_df.unionByName(
        anonymous_df.withColumns(
            {"group_id": F.col("visitor_uuid"), "n_visitors": F.lit(1)}
        )
    )


def estimate_distinct_visitors(user_logs: DataFrame) -> DataFrame:
    """Return event counts and approximate distinct visitor counts per day, per quarter and overall.

    The log is scanned once to build daily HyperLogLog sketches, which are merged for the longer periods.
    """
    day = F.col("day")
    # Hash the id first because sketches ignore empty strings, which are valid visitor ids.
    sketch = F.hll_sketch_agg(F.xxhash64("visitor_uuid"), _HLL_LG_CONFIG_K)
    events_by_day = _filter_attributable_events(user_logs).groupBy(
        day_of("datetime").alias("day")
    )
    periods = F.create_map(
        F.lit("day"),
        day.cast("string"),
        F.lit("quarter"),
        quarter_label(day),
        F.lit("all"),
        F.lit("all"),
    )
    return (
        events_by_day.agg(F.count("*").alias("n_events"), sketch.alias("sketch"))
        .select(F.explode(periods).alias("grain", "period"), "n_events", "sketch")
        .groupBy("grain", "period")
        .agg(
            F.sum("n_events").alias("n_events"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_visitors"),
        )
    )


def _filter_attributable_events(user_logs: DataFrame) -> DataFrame:
    return user_logs.where("visitor_uuid IS NOT NULL AND datetime IS NOT NULL")
