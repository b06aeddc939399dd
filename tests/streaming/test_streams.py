"""Test that streams reach the same final state regardless of batching, row order and restarts."""

import os
import random
from datetime import datetime, timedelta
from functools import partial

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_input_file,
    assert_matches_sql,
    collect_sorted,
    count_rows_read,
    count_rows_written,
    stopping_at_version,
)
from tillworks.delivery import log_store
from tillworks.payroll.sql import WORK_ENTRY_OUTCOMES
from tillworks.streaming import delivery, payroll, sql
from tillworks.streaming.runner import TriggerConfig

NOON = datetime(2021, 6, 1, 12)


@pytest.fixture
def run_roughly(spark, data_dir, warehouse_dir):
    """Return a runner that streams each table in random order across three files.

    The runner simulates a crash just after one commit and just before another.
    """
    tables = generate_edge_case_tables()
    rng = random.Random(9)

    def run(stream, streaming_tables, static_tables=()):
        start_stream = partial(
            stream,
            spark,
            data_dir,
            warehouse_dir,
            TriggerConfig(files_per_batch=1, merge_every=3),
        )
        for name in static_tables:
            add_input_file(data_dir, name, tables[name])
        for name in streaming_tables:
            rng.shuffle(tables[name])
            add_input_file(data_dir, name, tables[name][0::3])
            add_input_file(data_dir, name, tables[name][1::3])
        with stopping_at_version(2, published=True):
            start_stream()
        with stopping_at_version(3):
            start_stream()
        for name in streaming_tables:
            add_input_file(data_dir, name, tables[name][2::3])
        return start_stream()

    return run


@pytest.mark.parametrize("calls_kept", [3, 100])
def test_rate_history(run_roughly, data_dir, calls_kept):
    history_df = run_roughly(
        partial(payroll.stream_rate_history, calls_kept=calls_kept),
        ["call_log"],
        ["employees"],
    )
    assert_matches_sql(history_df, data_dir, sql.LIVE_RATE_HISTORY)


def make_set_rate_call(employee_id, minute, rate):
    call_metadata = {
        "call_id": 10_000 * employee_id + minute,
        "called_at": NOON + timedelta(minutes=minute),
    }
    return call_metadata | {
        "proc_name": "set_rate",
        "employee_id": str(employee_id),
        "rate": rate,
    }


def test_restored_state_handles_on_time_duplicate_and_slightly_late_calls(
    spark, data_dir, warehouse_dir
):
    def run():
        return payroll.stream_rate_history(spark, data_dir, warehouse_dir, calls_kept=3)

    add_input_file(data_dir, "employees", [(str(n), None, 500) for n in range(1000)])
    add_input_file(
        data_dir,
        "call_log",
        [
            make_set_rate_call(n, minute, 600 + minute)
            for n in range(9)
            for minute in range(0, 60, 10)
        ],
    )
    run()
    add_input_file(
        data_dir,
        "call_log",
        [
            make_set_rate_call(1, 60, 700),
            make_set_rate_call(2, 40, 640),
            make_set_rate_call(3, 35, 640),
            make_set_rate_call(999, 0, 1),
        ],
    )
    assert 0 < count_rows_read(spark, run) < 100
    assert_matches_sql(run(), data_dir, sql.LIVE_RATE_HISTORY)


def test_hot_employee_key_falls_back_to_warehouse_tables(
    spark, data_dir, warehouse, warehouse_dir
):
    add_input_file(data_dir, "employees", [("0", None, 500), ("1", None, 500)])
    add_input_file(
        data_dir,
        "call_log",
        [make_set_rate_call(0, minute, minute // 2) for minute in range(3000)]
        + [make_set_rate_call(1, 0, 1)],
    )
    add_input_file(
        data_dir,
        "call_log",
        [make_set_rate_call(0, 3000, 7), make_set_rate_call(1, 1, 7)],
    )
    history_df = payroll.stream_rate_history(
        spark, data_dir, warehouse_dir, TriggerConfig(files_per_batch=1)
    )
    assert_matches_sql(history_df, data_dir, sql.LIVE_RATE_HISTORY)
    assert collect_sorted(
        warehouse.read("live_latest_rates"), "employee_id", "version"
    ) == [("0", 1502)]


def test_work_entries(run_roughly, data_dir, warehouse):
    totals_df = run_roughly(payroll.stream_log_work, ["call_log"], ["projects"])
    assert_matches_sql(totals_df, data_dir, sql.PROJECT_ENTRY_TOTALS)
    from_clause = f"FROM ({WORK_ENTRY_OUTCOMES})"
    accepted_sql = f"SELECT * EXCLUDE (call_id, outcome), false AS is_paid {from_clause} WHERE outcome = 'accepted'"
    assert_matches_sql(
        warehouse.read("work_logs").drop("work_month"), data_dir, accepted_sql
    )
    rejected_sql = (
        f"SELECT call_id, outcome AS reason {from_clause} WHERE outcome <> 'accepted'"
    )
    assert_matches_sql(
        warehouse.read("rejected_calls").select("call_id", "reason"),
        data_dir,
        rejected_sql,
    )


def test_payments(run_roughly, data_dir, warehouse):
    payments_df = run_roughly(
        delivery.stream_add_payment, ["call_log"], ["delivery_orders"]
    )
    from_clause = f"FROM ({sql.RECORDED_PAYMENTS})"
    assert_matches_sql(
        payments_df.drop("payment_id"),
        data_dir,
        f"SELECT * EXCLUDE (payment_id) {from_clause}",
    )
    assert_matches_sql(
        payments_df.select("payment_id"), data_dir, f"SELECT payment_id {from_clause}"
    )
    after_first_batch_df = warehouse.snapshot(2).read("payments")
    assert set(collect_sorted(after_first_batch_df)) < set(
        collect_sorted(warehouse.read("payments"))
    )


def test_current_statuses(run_roughly, data_dir):
    statuses_df = run_roughly(delivery.stream_order_status_upsert, ["order_statuses"])
    assert_matches_sql(statuses_df, data_dir, sql.CURRENT_ORDER_STATUSES)


def test_log_ingest(run_roughly, data_dir, warehouse):
    counts_df = run_roughly(delivery.stream_user_logs_ingest, ["user_logs"])
    assert_matches_sql(counts_df, data_dir, sql.DAILY_EVENT_COUNTS)
    assert_matches_sql(
        warehouse.read(log_store.BY_QUARTER_TABLE).drop("period"),
        data_dir,
        "FROM user_logs",
    )


def test_overdue_orders(run_roughly, data_dir):
    overdue_df = run_roughly(
        delivery.stream_unpaid_orders, ["delivery_orders", "order_statuses"]
    )
    assert_matches_sql(overdue_df, data_dir, sql.OVERDUE_ORDERS)


def test_late_arriving_status_retracts_last_overdue_order(
    spark, data_dir, warehouse_dir
):
    add_input_file(data_dir, "delivery_orders", [(1, NOON)])
    add_input_file(data_dir, "order_statuses", [(1, 2, NOON + timedelta(minutes=31))])
    assert collect_sorted(
        delivery.stream_unpaid_orders(spark, data_dir, warehouse_dir), "order_id"
    ) == [(1,)]
    add_input_file(data_dir, "order_statuses", [(1, 2, NOON + timedelta(minutes=30))])
    assert (
        collect_sorted(delivery.stream_unpaid_orders(spark, data_dir, warehouse_dir))
        == []
    )


def test_new_file_with_old_modification_time_is_read(spark, data_dir, warehouse_dir):
    add_input_file(data_dir, "order_statuses", [(1, 1, NOON)])
    delivery.stream_order_status_upsert(spark, data_dir, warehouse_dir)
    os.utime(add_input_file(data_dir, "order_statuses", [(2, 1, NOON)]), (0, 0))
    assert collect_sorted(
        delivery.stream_order_status_upsert(spark, data_dir, warehouse_dir), "order_id"
    ) == [(1,), (2,)]


def test_processing_time_trigger_commits_each_micro_batch(
    spark, data_dir, warehouse, warehouse_dir
):
    for order_id in (1, 2):
        add_input_file(data_dir, "order_statuses", [(order_id, 1, NOON)])
    with stopping_at_version(3, published=True):
        delivery.stream_order_status_upsert(
            spark,
            data_dir,
            warehouse_dir,
            TriggerConfig(files_per_batch=1, every_seconds=1),
        )
    assert collect_sorted(warehouse.read(delivery.CURRENT_STATUSES), "order_id") == [
        (1,),
        (2,),
    ]


def test_stream_fails_to_start_when_checkpoint_is_missing(
    spark, data_dir, warehouse, warehouse_dir
):
    add_input_file(data_dir, "user_logs", [])
    with warehouse.transaction() as tx:
        tx.marks["last_batch:user_logs"] = 7
    with pytest.raises(RuntimeError, match="is missing"):
        delivery.stream_user_logs_ingest(spark, data_dir, warehouse_dir)


@pytest.mark.parametrize(
    "stream",
    [
        delivery.stream_order_status_upsert,
        delivery.stream_unpaid_orders,
        payroll.stream_rate_history,
        payroll.stream_log_work,
    ],
)
def test_small_batch_writes_few_rows_and_only_rate_history_is_stateful(
    spark, data_dir, warehouse, warehouse_dir, stream
):
    def ingest_batch(ids, minutes):
        event_time = NOON + timedelta(minutes=minutes)
        add_input_file(data_dir, "order_statuses", [(n, 2, event_time) for n in ids])
        calls = [
            {
                "call_id": 1000 * n + minutes + procedure_index,
                "called_at": event_time,
                "proc_name": procedure,
            }
            | {
                "employee_id": str(n),
                "project_id": str(n),
                "rate": 600 + minutes,
                "work_hours": 1,
            }
            for n in ids
            for procedure_index, procedure in enumerate(("set_rate", "log_work"))
        ]
        add_input_file(data_dir, "call_log", calls)
        stream(spark, data_dir, warehouse_dir)

    add_input_file(data_dir, "delivery_orders", [(n, NOON) for n in range(5000)])
    for table in ("employees", "projects"):
        add_input_file(data_dir, table, [])
    ingest_batch(range(5000), 60)
    ingest_batch(range(0, 5000, 625), 10)
    assert 8 <= count_rows_written(warehouse) <= 5 * 8
    assert warehouse.root.names("_streams/*/state") == ["state"] * (
        stream is payroll.stream_rate_history
    )
