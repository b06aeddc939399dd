"""Tests that lookups and joins use the tables' storage layout, including after subsequent writes."""

import re
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    add_input_file,
    assert_matches_sql,
    count_files_scanned,
    final_plan,
    max_task_shuffle_rows,
    collect_sorted,
    settings,
)
from tillworks.delivery import jobs, log_store, queries, recording, sql
from tillworks.operators.ordering import MAX_GROUP_ROWS
from tillworks.operators.spreading import MAX_BROADCAST_BYTES
from tillworks.sources.key_layout import ROWS_PER_FILE
from tillworks.sources.upkeep import compact_table
from tillworks.sources.warehouse import Warehouse
from tillworks.streaming.delivery import stream_add_payment, stream_user_logs_ingest

NOON = datetime(2021, 6, 1, 12)
N_ORDERS = 4000
# AQE only splits skewed join partitions above a size threshold, so lower it to trigger on test data.
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1,
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
}


def make_payment_call(call_id, order_id):
    metadata = {
        "call_id": call_id,
        "called_at": NOON + timedelta(days=call_id),
        "proc_name": "add_payment",
    }
    return metadata | {"order_id": order_id, "payment_sum": Decimal(call_id)}


def get_executed_plan(df):
    return final_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def books(spark, tmp_path_factory):
    """Write orders as many small files, then append a new order plus batch and streaming payments.

    Returns (data_dir, warehouse_dir).
    """
    data_dir, warehouse_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("data", "it's 100% a warehouse")
    )
    order_ids = range(1, N_ORDERS + 1)
    add_input_file(
        data_dir,
        "delivery_orders",
        [
            {"order_id": n, "city_id": 1, "payments": [{"payment_id": n}]}
            for n in order_ids
        ],
    )
    add_input_file(
        data_dir,
        "order_statuses",
        [(n, 1, NOON) for n in order_ids] + [(None, 2, NOON)],
    )
    new_order = make_payment_call(1, None) | {
        "proc_name": "insert_order",
        "new_order": {"city_id": 2},
    }
    add_input_file(
        data_dir,
        "call_log",
        [
            new_order,
            make_payment_call(2, N_ORDERS + 1),
            make_payment_call(3, -(2**63)),
            make_payment_call(4, None),
        ],
    )
    with settings(spark, {ROWS_PER_FILE: 256}):
        jobs.delivery_live_lookups(spark, data_dir, warehouse_dir)
    add_input_file(data_dir, "call_log", [make_payment_call(5, 7)])
    stream_add_payment(spark, data_dir, warehouse_dir)
    return data_dir, warehouse_dir


def test_lookups_include_all_appended_rows(spark, books):
    _, warehouse_dir = books
    assert collect_sorted(
        jobs.read_order(spark, warehouse_dir, N_ORDERS + 1), "city_id"
    ) == [(2,)]
    for order_id, amounts in {
        N_ORDERS + 1: [2],
        7: [None, 5],
        -(2**63): [3],
        0: [],
    }.items():
        assert collect_sorted(
            jobs.read_order_payments(spark, warehouse_dir, order_id), "payment_sum"
        ) == [(n,) for n in amounts]
    assert collect_sorted(
        jobs.read_order_statuses(spark, warehouse_dir, 7), "status_id"
    ) == [(1,), (2,)]
    assert (
        Warehouse(spark, warehouse_dir).snapshot(1).read_bucketed("payments").count()
        == N_ORDERS
    )


def test_lookup_scans_one_file_per_write_to_its_key_range(spark, books):
    _, warehouse_dir = books
    assert len(Warehouse(spark, warehouse_dir).read("payments").inputFiles()) > 16
    assert count_files_scanned(jobs.read_order(spark, warehouse_dir, 2000)) == 1
    assert (
        count_files_scanned(jobs.read_order_payments(spark, warehouse_dir, 2000)) == 1
    )
    assert (
        count_files_scanned(
            jobs.read_order_payments(spark, warehouse_dir, N_ORDERS + 1)
        )
        == 2
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "report", [queries.order_info, queries.unpaid_orders, queries.unpaid_status_rows]
)
def test_bucketed_order_status_join_avoids_shuffle_after_appends(spark, books, report):
    data_dir, warehouse_dir = books
    plan = get_executed_plan(report(spark, data_dir, warehouse_dir=warehouse_dir))
    assert "SortMergeJoin" in plan and plan.count("Bucketed: true") == 2
    assert len(re.findall("Exchange", plan)) == len(
        re.findall(r"Exchange hashpartitioning\(city_id", plan)
    )


def test_compaction_preserves_bucketing_and_bucket_scans_exclude_hot_order(
    spark, awkward_dir, warehouse, warehouse_dir
):
    jobs.delivery_live_lookups(spark, awkward_dir, warehouse_dir)
    for table in recording.ORDER_TABLES:
        compact_table(spark, warehouse_dir, table)
    with settings(spark, LARGE_SCALE_CONF | {MAX_GROUP_ROWS: 100}):
        current_df = queries.order_info(spark, awkward_dir, warehouse_dir=warehouse_dir)
        assert_matches_sql(current_df, awkward_dir, sql.CURRENT_STATUSES_AFTER_CALLS)
        bucket_scans = re.findall("Bucketed: true.*", get_executed_plan(current_df))
    assert len(bucket_scans) == 2 and all(
        "Not(EqualTo(order_id,153))" in scan for scan in bucket_scans
    )


def test_clustered_log_numbering_avoids_sort_and_shuffle_and_splits_hot_visitor(
    spark, data_dir, warehouse_dir
):
    events = [
        ("hot" if n % 2 else f"v{n % 500}", [None, "a", "b"][n % 3], n % 7 and n // 4)
        for n in range(12_000)
    ]
    add_input_file(
        data_dir,
        "user_logs",
        [(*event, NOON + timedelta(day) if day else None) for *event, day in events],
    )
    with settings(spark, LARGE_SCALE_CONF | {ROWS_PER_FILE: 1000}):
        jobs.cluster_user_logs(spark, data_dir, warehouse_dir)
    actions_df = queries.user_actions(spark, data_dir, warehouse_dir=warehouse_dir)
    assert not re.search("Sort|Exchange", get_executed_plan(actions_df))
    assert_matches_sql(actions_df, data_dir, sql.USER_ACTIONS)
    rows_per_task = Counter(
        row["task"]
        for row in actions_df.selectExpr(
            "spark_partition_id() AS task", "step"
        ).collect()
    )
    assert max(rows_per_task.values()) < 3000
    assert jobs.read_visitor_history(spark, warehouse_dir, "hot").count() == 6000
    assert (
        count_files_scanned(jobs.read_visitor_history(spark, warehouse_dir, "v2")) == 1
    )


def test_visitor_history_includes_streamed_rows_exactly_once(
    spark, data_dir, warehouse, warehouse_dir
):
    add_input_file(data_dir, "user_logs", [("v", "home", NOON)] * 2)
    jobs.cluster_user_logs(spark, data_dir, warehouse_dir)
    for event in ("search", "home"):
        add_input_file(data_dir, "user_logs", [("v", event, NOON)])
        stream_user_logs_ingest(spark, data_dir, warehouse_dir)
    assert collect_sorted(
        jobs.read_visitor_history(spark, warehouse_dir, "v"), "event"
    ) == [("home",)] * 3 + [("search",)]
    assert_matches_sql(
        jobs.read_user_actions(spark, warehouse_dir), data_dir, sql.USER_ACTIONS
    )
    compact_table(spark, warehouse_dir, log_store.BY_VISITOR_TABLE)
    assert_matches_sql(
        jobs.read_user_actions(spark, warehouse_dir), data_dir, sql.USER_ACTIONS
    )
    assert_matches_sql(
        queries.user_actions(spark, data_dir, warehouse_dir=warehouse_dir),
        data_dir,
        sql.USER_ACTIONS,
    )


@pytest.fixture(scope="module")
def grown_log(spark, tmp_path_factory):
    """Cluster a log with two hot visitors, then append late, null-timestamp and duplicate rows for a few visitors.

    Returns (data_dir, warehouse_dir).
    """

    def make_events(visitor, minutes):
        return [
            (
                visitor,
                [None, "a", "b"][n % 3],
                NOON + timedelta(minutes=n) if n % 7 else None,
            )
            for n in minutes
        ]

    data_dir, warehouse_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("data", "warehouse")
    )
    regular_rows = [row for n in range(1000) for row in make_events(f"v{n}", range(10))]
    initial_rows = (
        regular_rows
        + make_events("busy", range(300))
        + make_events("was busy", range(300))
        + make_events("rising", range(90))
    )
    appended_rows = (
        make_events("v1", range(-5, 5))
        + make_events("new", range(3))
        + make_events(None, range(3))
    )
    appended_rows += make_events("busy", range(-20, 40)) + make_events(
        "rising", range(60, 150)
    )
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        add_input_file(data_dir, "user_logs", initial_rows)
        jobs.partition_user_logs(spark, data_dir, warehouse_dir)
        jobs.cluster_user_logs(spark, data_dir, warehouse_dir)
        add_input_file(data_dir, "user_logs", appended_rows)
        jobs.partition_user_logs(spark, data_dir, warehouse_dir)
    return data_dir, warehouse_dir


def test_only_updated_visitors_are_shuffled_and_sorted_after_append(spark, grown_log):
    data_dir, warehouse_dir = grown_log
    actions_df = queries.user_actions(spark, data_dir, warehouse_dir=warehouse_dir)
    assert max_task_shuffle_rows(spark, actions_df.collect) <= 20 + 3 + 360 + 180
    assert "Bucketed: true" in get_executed_plan(actions_df) and not re.search(
        "Sort .*is_undated", get_executed_plan(actions_df)
    )
    assert_matches_sql(actions_df, data_dir, sql.USER_ACTIONS)


def test_sorts_within_buckets_when_updated_visitors_exceed_broadcast_limit(
    spark, grown_log
):
    data_dir, warehouse_dir = grown_log
    # The broadcast limit fits the three hot visitors, but not the five updated ones.
    with settings(
        spark,
        LARGE_SCALE_CONF
        | FORCE_SKEW_JOIN_CONF
        | {MAX_GROUP_ROWS: 100, MAX_BROADCAST_BYTES: 80},
    ):
        actions_df = jobs.read_user_actions(spark, warehouse_dir)
        assert max_task_shuffle_rows(spark, actions_df.collect) < 360
        assert re.search("Sort .*is_undated", get_executed_plan(actions_df))
        assert_matches_sql(actions_df, data_dir, sql.USER_ACTIONS)
    with settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            jobs.read_user_actions(spark, warehouse_dir), data_dir, sql.USER_ACTIONS
        )
