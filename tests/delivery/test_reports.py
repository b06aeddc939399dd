"""Tests for the delivery reports against hand-computed and brute-force results."""

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import connect_duckdb, make_df, collect_sorted, sample_dir
from tillworks.delivery import baskets, queries, reports, visitors
from tillworks.delivery.tables import with_paid_flag
from tillworks.functions.dates import strict_date
from tillworks.sources.tables import load_table

MIDNIGHT = datetime(2021, 12, 28)


def timestamp_at(minutes, microseconds=0):
    return MIDNIGHT + timedelta(minutes=minutes, microseconds=microseconds)


def test_unpaid_status_count_differs_from_unpaid_order_count(spark):
    orders_df = make_df(
        spark,
        "delivery_orders",
        [{"order_id": order_id, "city_id": 1} for order_id in (1, 2, 3)],
    )
    statuses_df = make_df(
        spark, "order_statuses", [(1, 1), (1, 3), (1, 4), (2, 1), (2, 2)]
    )
    assert collect_sorted(
        reports.unpaid_statuses_per_city(
            reports.with_status_summary(orders_df, statuses_df)
        )
    ) == [(1, 3)]
    assert collect_sorted(
        reports.unpaid_per_city(with_paid_flag(orders_df, statuses_df))
    ) == [(1, 2)]


def test_current_statuses_keeps_ties_and_drops_orders_with_unknown_latest_status(spark):
    orders_df = make_df(spark, "delivery_orders", [(1,), (2,), (3,)])
    history = [
        (1, 1, timestamp_at(0)),
        (1, 2, timestamp_at(1)),
        (1, 3, timestamp_at(1)),
        (2, 1, timestamp_at(0)),
        (2, 9, timestamp_at(1)),
    ]
    statuses_df = make_df(spark, "order_statuses", history)
    current_df = reports.current_statuses(orders_df, statuses_df)
    assert collect_sorted(current_df, "order_id", "status_name") == [
        (1, "cooking"),
        (1, "paid"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_duplicate_statuses_are_preserved_and_spread_across_tasks(spark):
    status_exprs = [
        "1L AS order_id",
        "2 AS status_id",
        "TIMESTAMP_NTZ '2021-01-01' AS status_dt",
    ]
    duplicates_df = spark.range(400_000).selectExpr(*status_exprs)
    current_df = reports.current_statuses(
        make_df(spark, "delivery_orders", [(1,)]), duplicates_df
    )
    rows_per_task = [
        count
        for _, count in current_df.select(F.spark_partition_id())
        .groupBy(1)
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 400_000 and max(rows_per_task) < 400_000 / 3


def test_birthday_filters_match_before_and_after_date_type_migration(
    spark, awkward_dir
):
    raw_df = load_table(spark, awkward_dir, "delivery_users").withColumn(
        "city_id", F.lit(4)
    )
    typed_df = raw_df.withColumn("birth_date", strict_date(F.col("birth_date")))
    assert (
        collect_sorted(reports.filter_users_by_birthday(raw_df, 4, 12, 31))
        == collect_sorted(reports.filter_users_by_birthday(typed_df, 4, 12, 31))
        != []
    )
    day = date(2021, 12, 28)
    assert (
        collect_sorted(reports.filter_users_born_near(raw_df, 4, day, 3))
        == collect_sorted(reports.filter_users_born_near(typed_df, 4, day, 3))
        != []
    )


@pytest.mark.parametrize(
    ("entry_point", "column", "value"),
    [
        (queries.order_info, "user_id", "user-0"),
        (queries.user_order_count, "user_id", "user-0"),
        (queries.user_actions, "visitor_uuid", "visitor-1"),
        (queries.max_min_payment, "city_id", 2),
        (queries.unpaid_orders, "city_id", 1),
        (queries.unpaid_status_rows, "city_id", 1),
    ],
)
def test_single_id_report_matches_filtered_full_report(
    spark, awkward_dir, entry_point, column, value
):
    expected_df = entry_point(spark, awkward_dir).where(F.col(column) == value)
    assert (
        collect_sorted(entry_point(spark, awkward_dir, **{column: value}))
        == collect_sorted(expected_df)
        != []
    )


def test_gap_of_exactly_thirty_minutes_does_not_split_session(spark):
    logs = [
        ("v", "home", timestamp_at(-1)),
        ("v", "order", timestamp_at(29)),
        ("v", None, timestamp_at(59)),
        ("v", "Order", timestamp_at(89, 1)),
    ]
    assert collect_sorted(visitors.sessionize(make_df(spark, "user_logs", logs))) == [
        ("v", timestamp_at(-1), timestamp_at(59), 3, True),
        ("v", timestamp_at(89, 1), timestamp_at(89, 1), 1, False),
    ]


def test_funnel_matches_brute_force_for_all_short_event_sequences(spark):
    steps = [visitors.VIEW, visitors.CART, visitors.CHECKOUT, visitors.ORDER]
    logs, expected = [], []
    for day, sequence in enumerate(itertools.product(steps, repeat=6)):
        steps_reached = 0
        for minute, event in enumerate(sequence):
            logs.append(("v", event, timestamp_at(minute) + timedelta(day)))
            steps_reached += steps[steps_reached : steps_reached + 1] == [event]
        expected.append(
            (
                MIDNIGHT.date() + timedelta(day),
                *[int(steps_reached >= step) for step in range(5)],
            )
        )
    assert (
        collect_sorted(visitors.compute_daily_funnel(make_df(spark, "user_logs", logs)))
        == expected
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_identity_groups_match_brute_force_connected_components(
    spark, awkward_dir, empty_dir, tables
):
    data_dir = {
        "sample": sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[tables]
    links = (
        connect_duckdb(data_dir)
        .sql("SELECT visitor_uuid, user_id FROM user_logs WHERE visitor_uuid NOTNULL")
        .fetchall()
    )
    edges = [
        (("visitor", visitor), ("user", user) if user else ("visitor", visitor))
        for visitor, user in links
    ]
    expected = []
    for component in brute_force.connected_components(itertools.chain(*edges), edges):
        visitor_ids = [
            node_id for node_type, node_id in component if node_type == "visitor"
        ]
        expected += [
            (
                node_id,
                min(visitor_ids),
                len(visitor_ids),
                len(component) - len(visitor_ids),
            )
            for node_id in visitor_ids
        ]
    assert collect_sorted(queries.visitor_identity_groups(spark, data_dir)) == sorted(
        expected
    )


def make_orders_df(spark, item_lists):
    records = [
        {"order_id": n, "order_items": [{"item": item} for item in items]}
        for n, items in enumerate(item_lists)
    ]
    return make_df(spark, "delivery_orders", records)


def test_pair_counts_are_exact_across_basket_sizes(spark):
    rng = random.Random(8)
    item_lists = [
        rng.sample(range(900), size)
        for size in [2, 3, 4, 5] * 30 + [32, 33, 33, 60, 150, 400]
    ]
    item_lists += [rng.sample(range(40), 34) for _ in range(30)] + [
        list(range(2000, 2070))
    ] * 2
    pair_counts = Counter(
        pair
        for items in item_lists
        for pair in itertools.combinations(sorted(items), 2)
    )
    actual = collect_sorted(
        baskets.find_co_occurring_pairs(make_orders_df(spark, item_lists)),
        "item_1",
        "item_2",
        "n_orders",
    )
    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def test_large_basket_does_not_cause_pair_explosion(spark):
    item_lists = [range(100_000), *[[item] for item in range(100_000)], [7, 8]]
    assert collect_sorted(
        baskets.find_co_occurring_pairs(make_orders_df(spark, item_lists)),
        "item_1",
        "item_2",
    ) == [(7, 8)]
