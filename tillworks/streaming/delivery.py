"""Entry points that incrementally update delivery tables from streams of payments, statuses, orders and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.delivery import log_store, recording
from tillworks.delivery.tables import PAID, DeliveryTables
from tillworks.functions.dates import day_of
from tillworks.sources.calls import filter_procedure_calls
from tillworks.sources.key_reads import read_rows_by_keys
from tillworks.sources.tables import stream_table
from tillworks.sources.upserts import replace_rows_by_key, remove, upsert
from tillworks.sources.warehouse import Transaction, Warehouse
from tillworks.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

CURRENT_STATUSES = "current_order_statuses"
PAYMENT_TIMES = "order_payment_times"
OVERDUE_ORDERS = "overdue_orders"
DAILY_EVENTS = "daily_event_counts"

_TIMED_ORDER_SCHEMA = """
    order_id bigint, order_dt timestamp_ntz, city_id bigint, final_cost decimal(12,2), paid_at timestamp_ntz"""
_SCHEMAS = {
    CURRENT_STATUSES: "order_id bigint, status_id int, status_dt timestamp_ntz, paid_at timestamp_ntz",
    PAYMENT_TIMES: _TIMED_ORDER_SCHEMA,
    OVERDUE_ORDERS: _TIMED_ORDER_SCHEMA,
    DAILY_EVENTS: "log_date date, event string, n_events bigint, n_signed_in bigint, last_datetime timestamp_ntz",
}


def stream_add_payment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Record each incoming payment and its paid status exactly once, and return the joined records."""
    warehouse = Warehouse(spark, warehouse_dir)
    payments = recording.as_initial_rows(DeliveryTables.load(spark, data_dir).payments)
    with warehouse.transaction({"payments": payments}) as tx:
        recording.prepare_payments(tx)
    call_log = stream_table(spark, data_dir, "call_log", pace.files_per_batch)
    calls = filter_procedure_calls(
        call_log, "add_payment", *recording.PAYMENT_ARGUMENTS
    )
    run_stream(warehouse, "add_payment", calls, recording.record_payments, pace)

    snapshot = warehouse.snapshot()
    payments_with_status = snapshot.read("payments").join(
        snapshot.read("order_statuses").drop("order_id"), "call_id"
    )
    return payments_with_status.select(
        "call_id",
        "payment_id",
        "order_id",
        "payment_sum",
        "payment_timestamp",
        "status_id",
        "status_dt",
    )


def stream_order_status_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Upsert each order's latest status and first payment time, and return the resulting table."""
    warehouse = _ensure_tables_exist(Warehouse(spark, warehouse_dir), CURRENT_STATUSES)
    latest = F.max(F.struct("status_dt", "status_id"))
    aggregations = {
        "status_id": latest["status_id"],
        "status_dt": latest["status_dt"],
        "paid_at": F.min("paid_at"),
    }

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        upsert(tx, CURRENT_STATUSES, batch, ["order_id"], aggregations)

    statuses = stream_table(
        spark, data_dir, "order_statuses", pace.files_per_batch
    ).dropna()
    paid_at = F.when(F.col("status_id") == PAID, F.col("status_dt"))
    run_stream(
        warehouse,
        "order_statuses",
        statuses.withColumn("paid_at", paid_at),
        process_batch,
        pace,
    )
    return warehouse.read(CURRENT_STATUSES)


def stream_unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    minutes: int = 30,
) -> DataFrame:
    """Maintain and return the table of orders not paid within ``minutes`` of being placed.

    Orders and payments are both upserted into ``order_payment_times``, which stores whichever side arrives first.
    Unlike a stream-stream join this needs neither a watermark nor any stream state, and an arbitrarily late
    status can still remove its order from the overdue table.
    """
    warehouse = _ensure_tables_exist(
        Warehouse(spark, warehouse_dir), PAYMENT_TIMES, OVERDUE_ORDERS
    )
    order_columns = ("order_dt", "city_id", "final_cost")
    aggregations = {name: F.max(name) for name in order_columns} | {
        "paid_at": F.min("paid_at")
    }
    deadline = F.col("order_dt") + F.make_dt_interval(mins=F.lit(minutes))
    is_overdue = deadline.isNotNull() & (
        F.isnull("paid_at") | (F.col("paid_at") > deadline)
    )

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        upserted = upsert(tx, PAYMENT_TIMES, batch, ["order_id"], aggregations)
        no_longer_overdue = read_rows_by_keys(
            tx, OVERDUE_ORDERS, upserted.where(~is_overdue).select("order_id")
        )
        remove(tx, OVERDUE_ORDERS, no_longer_overdue.select("order_id"))
        replace_rows_by_key(
            tx, OVERDUE_ORDERS, upserted.where(is_overdue), ["order_id"]
        )

    orders = stream_table(
        spark, data_dir, "delivery_orders", pace.files_per_batch
    ).select("order_id", *order_columns)
    statuses = stream_table(spark, data_dir, "order_statuses", pace.files_per_batch)
    payments = (
        statuses.where(F.col("status_id") == PAID)
        .selectExpr("order_id", "status_dt AS paid_at")
        .dropna()
    )
    run_stream(
        warehouse,
        "unpaid_orders",
        orders.unionByName(payments, allowMissingColumns=True),
        process_batch,
        pace,
    )
    return warehouse.read(OVERDUE_ORDERS)


def stream_user_logs_ingest(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Ingest events into the quarterly log store, then return the daily counts maintained alongside it."""
    warehouse = _ensure_tables_exist(Warehouse(spark, warehouse_dir), DAILY_EVENTS)
    aggregations = {
        "n_events": F.sum("n_events"),
        "n_signed_in": F.sum("n_signed_in"),
        "last_datetime": F.max("last_datetime"),
    }

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        counts = log_store.append_by_quarter(tx, batch).select(
            day_of("datetime").alias("log_date"),
            "event",
            F.lit(1).alias("n_events"),
            F.isnotnull("user_id").cast("int").alias("n_signed_in"),
            F.col("datetime").alias("last_datetime"),
        )
        upsert(tx, DAILY_EVENTS, counts, ["log_date", "event"], aggregations)

    run_stream(
        warehouse,
        "user_logs",
        stream_table(spark, data_dir, "user_logs", pace.files_per_batch),
        process_batch,
        pace,
    )
    return warehouse.read(DAILY_EVENTS)


def _ensure_tables_exist(warehouse: Warehouse, *names: str) -> Warehouse:
    """Create any missing tables so that they can be read before the first batch."""
    with warehouse.transaction() as tx:
        for name in names:
            tx.create(name, _SCHEMAS[name])
    return warehouse
