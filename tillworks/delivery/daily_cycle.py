"""Daily batch processing for the delivery database: apply each day's calls, then report on the stored tables.

Only the first report joins the full tables. Later reports are incremental: each starts from the previous report
and looks up only the orders that have been placed or paid since.
"""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.delivery import recording
from tillworks.delivery.tables import PAID, with_paid_flag
from tillworks.functions.arithmetic import or_zero
from tillworks.functions.dates import day_of, timestamp_literal
from tillworks.operators.mutations import union_all
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import stage
from tillworks.sources.calls import get_unapplied_calls, filter_procedure_calls
from tillworks.sources.key_reads import KeySet
from tillworks.sources.warehouse import Snapshot, Transaction

REPORT_TABLE = "daily_city_report"

# Counts of seed orders dated after the start of the first report day, by city and last midnight before the order.
_POSTDATED_COUNTS_TABLE = "postdated_order_counts"
_CLOSED_DAYS = "closed_days"
# Closed days whose report is stale because an earlier day was closed after it was written.
_STALE_DAYS = "stale_days"
# Maps each procedure to the table that tracks its applied calls.
_TABLE_BY_PROCEDURE = {"insert_order": "orders", "add_payment": "payments"}
# The id and timestamp columns that a call populates in each of those tables.
_ID_AND_TIME_COLUMNS = {
    "orders": ("order_id", "order_dt"),
    "payments": ("payment_id", "payment_timestamp"),
}
_COUNT_COLUMNS = ("n_orders", "n_since_midnight", "n_unpaid", "n_payments")
_REPORT_SCHEMA = """
    business_date date, city_id bigint, n_orders bigint, n_since_midnight bigint, n_unpaid bigint, n_payments bigint,
    max_payment decimal(12,2), min_payment decimal(12,2)"""


class _IdWatermark(NamedTuple):
    """The recorded rows a report covers: all below ``first_open_id``, plus those of its days up to ``last_id``."""

    first_open_id: int
    last_id: int


def create_report_if_missing(tx: Transaction) -> None:
    """Create an empty report table if it does not exist."""
    tx.create(REPORT_TABLE, _REPORT_SCHEMA, "business_date")


def get_pending_days(snapshot: Snapshot, call_log: DataFrame) -> list[date]:
    """Return, in order, unclosed days with calls, days with late-arriving calls, and later or stale closed days."""
    call_date = day_of("called_at")
    closed_days = _marked_days(snapshot, _CLOSED_DAYS)
    calls_by_table = {
        table: filter_procedure_calls(call_log, procedure)
        for procedure, table in _TABLE_BY_PROCEDURE.items()
    }
    open_day_calls = [
        df.where(~call_date.isin(closed_days)) for df in calls_by_table.values()
    ]
    late_calls = (
        [
            get_unapplied_calls(snapshot, table, df)
            for table, df in calls_by_table.items()
        ]
        if closed_days
        else []
    )
    pending_days = {
        row[0]
        for row in union_all([*open_day_calls, *late_calls])
        .select(call_date)
        .distinct()
        .collect()
    }
    invalidated_days = {
        day for day in closed_days if day > min(pending_days, default=date.max)
    }
    return sorted(pending_days | invalidated_days | _marked_days(snapshot, _STALE_DAYS))


def close_day(tx: Transaction, call_log: DataFrame, day: date) -> None:
    """Append the day's orders, payments and paid statuses, and overwrite its report partition.

    A day can be reprocessed. Its report always excludes rows recorded for later days, and those days are marked
    stale because their cumulative totals include this day's.
    """
    called_at = F.col("called_at")
    recording.record_calls(
        tx,
        call_log.where(
            (called_at >= timestamp_literal(day)) & (called_at < _end_of_day(day))
        ),
    )
    watermarks_by_day = tx.marks[recording.ORDER_METADATA_KEY].setdefault(
        "reported", {}
    )
    previous_day = max(
        (iso_date for iso_date in watermarks_by_day if iso_date < day.isoformat()),
        default=None,
    )
    watermarks = {
        table: _IdWatermark(*ids)
        for table, ids in watermarks_by_day.get(previous_day, {}).items()
    }

    def write_report() -> None:
        report = (
            _compute_incremental_report(
                tx, date.fromisoformat(previous_day), watermarks, day
            )
            if previous_day
            else _compute_full_report(tx, day)
        )
        tx.replace_partitions(REPORT_TABLE, report, [day.isoformat()])

    _, watermarks_by_day[day.isoformat()] = run_concurrently(
        tx.spark,
        write_report,
        lambda: {
            table: _get_watermark(tx, table, watermarks.get(table), day)
            for table in _ID_AND_TIME_COLUMNS
        },
    )

    closed_days = _marked_days(tx, _CLOSED_DAYS) | {day}
    stale_days = (_marked_days(tx, _STALE_DAYS) - {day}) | {
        closed_day for closed_day in closed_days if closed_day > day
    }
    tx.marks |= {
        _CLOSED_DAYS: sorted(map(date.isoformat, closed_days)),
        _STALE_DAYS: sorted(map(date.isoformat, stale_days)),
    }


def compute_city_metrics(
    orders: DataFrame, payments: DataFrame, order_statuses: DataFrame, day: date
) -> DataFrame:
    """Aggregate by city: total, since-midnight and unpaid order counts, and the payment count, maximum and minimum."""
    payments_by_order = payments.groupBy("order_id").agg(
        F.count("*").alias("n_payments"),
        F.max("payment_sum").alias("highest"),
        F.min("payment_sum").alias("lowest"),
    )
    return (
        with_paid_flag(orders, order_statuses)
        .join(payments_by_order, "order_id", "left")
        .groupBy(F.lit(day).alias("business_date"), "city_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.count_if(F.col("order_dt") > timestamp_literal(day)).alias(
                "n_since_midnight"
            ),
            F.count_if(~F.col("marked_paid")).alias("n_unpaid"),
            or_zero(F.sum("n_payments")).alias("n_payments"),
            F.max("highest").alias("max_payment"),
            F.min("lowest").alias("min_payment"),
        )
    )


def _compute_full_report(tx: Transaction, day: date) -> DataFrame:
    """Compute the report for ``day`` from the full tables, and save postdated seed order counts for later reports."""
    postdated_orders = tx.read(
        "orders", F.isnull("call_id") & (F.col("order_dt") > timestamp_literal(day))
    )
    last_midnight = (
        (F.col("order_dt") - F.expr("INTERVAL 1 MICROSECOND"))
        .cast("date")
        .alias("last_midnight")
    )
    tx.replace(
        _POSTDATED_COUNTS_TABLE,
        postdated_orders.groupBy("city_id", last_midnight).agg(
            F.count("*").alias("n_since_midnight")
        ),
    )
    time_columns = {
        "orders": "order_dt",
        "payments": "payment_timestamp",
        "order_statuses": "status_dt",
    }
    return compute_city_metrics(
        *(
            tx.read(name, _is_recorded_by(time_column, day))
            for name, time_column in time_columns.items()
        ),
        day,
    )


def _get_watermark(
    snapshot: Snapshot, table: str, previous: _IdWatermark | None, day: date
) -> _IdWatermark:
    """Return the watermark for ``day``. It uses ids because scans can prune row groups by id but not timestamp_ntz."""
    (id_column, time_column), last_id = map(
        F.col, _ID_AND_TIME_COLUMNS[table]
    ), recording.last_id(snapshot, table)
    later_rows = snapshot.read(
        table, F.isnotnull("call_id") & (time_column >= _end_of_day(day))
    )
    first_id = (
        (
            later_rows.where(id_column >= previous.first_open_id)
            if previous
            else later_rows
        )
        .agg(F.min(id_column))
        .first()[0]
    )
    return _IdWatermark(last_id + 1 if first_id is None else first_id, last_id)


def _compute_incremental_report(
    snapshot: Snapshot,
    previous_day: date,
    watermarks: dict[str, _IdWatermark],
    day: date,
) -> DataFrame:
    """Compute the report for ``day`` from the ``previous_day`` report and the rows that it did not cover."""

    def is_new(table: str) -> Column:
        id_column, time_column = map(F.col, _ID_AND_TIME_COLUMNS[table])
        is_uncounted = (time_column >= _end_of_day(previous_day)) | (
            id_column > watermarks[table].last_id
        )
        return (
            (id_column >= watermarks[table].first_open_id)
            & is_uncounted
            & (time_column < _end_of_day(day))
        )

    order_ids = union_all(
        snapshot.read(table, is_new(table)).select("order_id")
        for table in _ID_AND_TIME_COLUMNS
    )
    affected_keys = KeySet(stage(order_ids.dropna().distinct()))
    orders, payments = (
        affected_keys.rows(snapshot, table)
        .where(_is_recorded_by(time_column, day))
        .withColumn("is_new", is_new(table))
        for table, (_, time_column) in _ID_AND_TIME_COLUMNS.items()
    )
    orders_since_midnight = snapshot.read(
        "orders", is_new("orders") & (F.col("order_dt") > timestamp_literal(day))
    )
    partial_metrics = [
        snapshot.read(REPORT_TABLE, F.col("business_date") == previous_day).drop(
            "business_date", "n_since_midnight"
        ),
        snapshot.read(_POSTDATED_COUNTS_TABLE, F.col("last_midnight") >= day),
        orders_since_midnight.select("city_id", F.lit(1).alias("n_since_midnight")),
        _compute_order_deltas(
            orders, payments, affected_keys.rows(snapshot, "order_statuses")
        ),
    ]
    count_exprs = [or_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
    return (
        union_all(partial_metrics, missing_as_null=True)
        .groupBy(F.lit(day).alias("business_date"), "city_id")
        .agg(
            *count_exprs,
            F.max("max_payment").alias("max_payment"),
            F.min("min_payment").alias("min_payment"),
        )
    )


def _compute_order_deltas(
    orders: DataFrame, payments: DataFrame, order_statuses: DataFrame
) -> DataFrame:
    """Compute each order's change to its city's metrics from the orders and payments flagged ``is_new``."""
    is_new = F.col("is_new")
    is_recorded = F.isnotnull("call_id")
    # A recorded payment is always written with a paid status, so the payment implies the status.
    was_paid = (is_recorded & ~is_new).alias("was_paid")
    facts = [
        orders.select("order_id", "city_id", is_new.alias("is_new_order")),
        payments.select(
            "order_id", "payment_sum", is_new.alias("is_new_payment"), was_paid
        ),
        order_statuses.where((F.col("status_id") == PAID) & ~is_recorded).selectExpr(
            "order_id", "true AS was_paid"
        ),
    ]
    is_new_order = F.max("is_new_order")
    n_new_payments = F.count_if("is_new_payment")
    was_unpaid = F.count_if("was_paid") == 0
    unpaid_delta = (was_unpaid & (n_new_payments == 0)).cast("int") - (
        was_unpaid & ~is_new_order
    ).cast("int")
    return (
        union_all(facts, missing_as_null=True)
        .groupBy("order_id")
        .agg(
            F.max("city_id").alias("city_id"),
            is_new_order.cast("int").alias("n_orders"),
            unpaid_delta.alias("n_unpaid"),
            # Payments that arrive before their order are counted from the day the order is placed.
            F.when(is_new_order, F.count("is_new_payment"))
            .otherwise(n_new_payments)
            .alias("n_payments"),
            F.max("payment_sum").alias("max_payment"),
            F.min("payment_sum").alias("min_payment"),
        )
        .dropna(subset="n_orders")
    )


def _is_recorded_by(time_column: str, day: date) -> Column:
    """Return a predicate matching all seed rows, regardless of date, and rows from calls up to the end of ``day``."""
    return F.isnull("call_id") | (F.col(time_column) < _end_of_day(day))


def _end_of_day(day: date) -> Column:
    return timestamp_literal(day + timedelta(1))


def _marked_days(snapshot: Snapshot, metadata_key: str) -> set[date]:
    return {
        date.fromisoformat(iso_date)
        for iso_date in snapshot.marks.get(metadata_key, [])
    }
