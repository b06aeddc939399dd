"""Entry points that write delivery tables. Each creates a new warehouse if no ``warehouse_dir`` is given.

The tables in ``data_dir`` are the seed data. Once a table exists in the warehouse, that copy takes precedence.
"""

from __future__ import annotations

import functools
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillworks.delivery import (
    age_groups,
    daily_cycle,
    dump,
    log_store,
    lookups,
    migration,
    order_mart,
    pricing,
    recording,
    reports,
    statements,
    suite,
    tuning,
)
from tillworks.delivery.parameters import DEFAULT_PARAMETERS, ReportParameters
from tillworks.delivery.tables import DeliveryTables
from tillworks.operators.profiling import profile_columns
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import scratch_scope
from tillworks.sources.csv_ranges import SPLIT_BYTES
from tillworks.sources.tables import load_table, filter_by_values
from tillworks.sources.warehouse import Snapshot, Warehouse


def append_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new orders from the call log, with ids continuing from the current maximum, and return all orders."""
    with Warehouse(spark, warehouse_dir).transaction(
        _order_seeds(spark, data_dir)
    ) as tx:
        recording.record_orders(tx, load_table(spark, data_dir, "call_log"))
    return tx.read("orders").drop("order_items", "call_id")


def add_payment(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record the logged payments, each with its paid status, and return all payments."""
    with Warehouse(spark, warehouse_dir).transaction(
        _payment_seeds(spark, data_dir)
    ) as tx:
        recording.record_payments(tx, load_table(spark, data_dir, "call_log"))
    return recording.payments_with_statuses(tx)


def delivery_daily_cycle(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Close each pending day of the call log in order, and return the city report for all days."""
    warehouse = _open_seeded_warehouse(spark, data_dir, warehouse_dir)
    call_log = load_table(spark, data_dir, "call_log")
    for day in daily_cycle.get_pending_days(warehouse.snapshot(), call_log):
        with scratch_scope(spark), warehouse.transaction() as tx:
            daily_cycle.close_day(tx, call_log, day)
    return warehouse.read(daily_cycle.REPORT_TABLE)


def close_delivery_day(
    spark: SparkSession, data_dir: str, warehouse_dir: str, day: date
) -> DataFrame:
    """Record one day's orders and payments in a single transaction, and return end-of-day metrics by city."""
    with _open_seeded_warehouse(spark, data_dir, warehouse_dir).transaction() as tx:
        daily_cycle.close_day(tx, load_table(spark, data_dir, "call_log"), day)
    return filter_by_values(tx.read(daily_cycle.REPORT_TABLE), business_date=day)


def delivery_live_lookups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record the logged orders and payments in tables bucketed by order id, and look up every referenced order."""
    snapshot = _get_recorded_snapshot(spark, data_dir, warehouse_dir)
    return lookups.order_summaries(snapshot, lookups.get_recorded_order_ids(snapshot))


def live_order_info(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record the logged orders and payments, and return each order's current status using a bucketed join."""
    tables = DeliveryTables.load(spark, data_dir).as_stored_in(
        _get_recorded_snapshot(spark, data_dir, warehouse_dir)
    )
    return tables.per_order(reports.current_statuses, reports.current_statuses_by_rank)


def live_unpaid_orders(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Record the logged orders and payments, and return outstanding amounts by city using a bucketed join."""
    tables = DeliveryTables.load(spark, data_dir).as_stored_in(
        _get_recorded_snapshot(spark, data_dir, warehouse_dir)
    )
    return reports.debts_per_city(tables.per_order(reports.with_status_summary))


def delivery_order_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the order mart: one denormalised row per order with its city, user, dishes, payments and statuses."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return tx.replace(
            order_mart.MART_TABLE,
            order_mart.build_order_mart(
                DeliveryTables.load(spark, data_dir, warehouse_dir)
            ),
        )


def order_mart_report(
    spark: SparkSession,
    warehouse_dir: str,
    report: str,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
) -> DataFrame:
    """Run unpaid_orders, unpaid_status_rows, cities_by_sales or age_group_preferences using only the order mart."""
    if report not in order_mart.REPORTS:
        raise ValueError(f"the report must be one of {', '.join(order_mart.REPORTS)}")
    return order_mart.REPORTS[report](
        Warehouse(spark, warehouse_dir).read(order_mart.MART_TABLE), parameters
    )


def delivery_lookup_layouts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    order_ids: tuple[int, ...] = (153, 12345),
    city_id: int = 4,
    month: int = 12,
    day: int = 31,
) -> DataFrame:
    """Optimise the layout of orders, payments and users, then run the order, payment and birthday lookups.

    Appends preserve the layout. Rerun this after restoring a dump, or once the tables have grown severalfold.
    """
    source_tables = DeliveryTables.load(spark, data_dir)
    seeds = {
        "users": source_tables.users,
        "payments": recording.as_initial_rows(source_tables.payments),
    }
    with Warehouse(spark, warehouse_dir).transaction(
        seeds | _order_seeds(spark, data_dir)
    ) as tx:
        lookups.store_layouts(tx)
    return lookups.run_lookups(tx, order_ids, city_id, month, day)


def read_order(spark: SparkSession, warehouse_dir: str, order_id: int) -> DataFrame:
    """Look up a stored order by id."""
    return lookups.find_by_order(
        Warehouse(spark, warehouse_dir).snapshot(), "orders", [order_id]
    )


def read_order_payments(
    spark: SparkSession, warehouse_dir: str, order_id: int
) -> DataFrame:
    """Return the stored payments for an order."""
    return lookups.find_by_order(
        Warehouse(spark, warehouse_dir).snapshot(), "payments", [order_id]
    )


def read_order_statuses(
    spark: SparkSession, warehouse_dir: str, order_id: int
) -> DataFrame:
    """Return the stored statuses for an order."""
    return lookups.find_by_order(
        Warehouse(spark, warehouse_dir).snapshot(), "order_statuses", [order_id]
    )


def read_birthdays(
    spark: SparkSession, warehouse_dir: str, city_id: int, month: int, day: int
) -> DataFrame:
    """Return a city's users with the given birthday, from the users table clustered by birthday."""
    return lookups.find_birthdays(
        Warehouse(spark, warehouse_dir).snapshot(), city_id, month, day
    )


def dish_price_timeline(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the dish price periods as a history table with at most one price per dish and day."""
    dishes = DeliveryTables.load(spark, data_dir, warehouse_dir).nested_dishes
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return tx.replace("dish_price_timeline", pricing.build_price_timeline(dishes))


def retype_birth_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Migrate user birth dates from string to date, and return the conversion outcome for each value."""
    seeds = {"users": load_table(spark, data_dir, "delivery_users")}
    with Warehouse(spark, warehouse_dir).transaction(seeds) as tx:
        migration.migrate_birth_dates(tx)
    return migration.birth_date_outcomes(tx)


def age_group_preferences(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_PARAMETERS.as_of,
) -> DataFrame:
    """Refresh the age group preferences summary for the day before ``as_of``."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return age_groups.refresh(
            tx, DeliveryTables.load(spark, data_dir, warehouse_dir), as_of
        )


def age_group_preferences_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_PARAMETERS.as_of,
    days: int = 3,
) -> DataFrame:
    """Run the last ``days`` daily refreshes in order, each on one day's orders, and return the summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    for days_ago in reversed(range(days)):
        with warehouse.transaction() as tx:
            age_groups.refresh(tx, tables, as_of - timedelta(days_ago))
    return warehouse.read(age_groups.SUMMARY_TABLE)


def age_group_preferences_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = DEFAULT_PARAMETERS.as_of.year,
) -> DataFrame:
    """Backfill the age group preferences summary for a full year, as if it had been refreshed daily."""
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    preferences = age_groups.preferences_between(
        DeliveryTables.load(spark, data_dir, warehouse_dir), start_date, end_date
    )
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return age_groups.overwrite_date_range(tx, preferences, start_date, end_date)


def partition_user_logs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the event log partitioned by calendar quarter, and summarise each quarter."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return log_store.period_summary(
            log_store.store_by_quarter(tx, load_table(spark, data_dir, "user_logs"))
        )


def cluster_user_logs(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    visitor_uuid: str = "7c1e5a90-3b64-4d2f-9a18-5e0c6f2b8d47",
) -> DataFrame:
    """Write the event log sorted by visitor, and return one visitor's history from it."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        log_store.store_by_visitor(
            tx, DeliveryTables.load(spark, data_dir, warehouse_dir).user_logs
        )
    return log_store.read_visitor(tx, visitor_uuid)


def presorted_user_actions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the event log sorted by visitor if needed, and number each visitor's events without re-sorting."""
    user_logs = DeliveryTables.load(spark, data_dir, warehouse_dir).user_logs
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        if not log_store.is_sorted_copy(tx, user_logs):
            log_store.store_by_visitor(tx, user_logs)
    return log_store.presorted_actions(tx)


def import_user_logs(
    spark: SparkSession,
    export: str,
    warehouse_dir: str | None = None,
    windows_line_ends: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load an event log CSV export into the quarterly table, splitting large files, and summarise each quarter."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return log_store.period_summary(
            dump.import_log(tx, export, _line_end(windows_line_ends), split_bytes)
        )


def read_logs_between(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: datetime = datetime(2021, 7, 1),
    end: datetime = datetime(2021, 12, 28),
) -> DataFrame:
    """Return the events in ``[start, end)`` from the quarterly table, populating it first if needed."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        log_store.store_by_quarter(tx, load_table(spark, data_dir, "user_logs"))
    return log_store.read_between(tx, start, end)


def read_visitor_history(
    spark: SparkSession, warehouse_dir: str, visitor_uuid: str
) -> DataFrame:
    """Return one visitor's events in time order from the visitor log table."""
    return log_store.read_visitor(
        Warehouse(spark, warehouse_dir).snapshot(), visitor_uuid
    )


def read_user_actions(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each visitor's events, numbered in time order, from the visitor log table including appended rows."""
    return log_store.stored_actions(Warehouse(spark, warehouse_dir).snapshot())


def slowest_statements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Return the top ``n`` logged statements by total execution time, and also write them as CSV."""
    slowest = statements.get_slowest_statements(
        statements.extract_executions(load_table(spark, data_dir, "call_log")), n
    )
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        return statements.top_by_total_time(
            tx.replace_csv("slowest_statements", slowest), n
        )


def delivery_schema_migration(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = DEFAULT_PARAMETERS.as_of,
) -> DataFrame:
    """Migrate the delivery database in one transaction, leaving the source tables unchanged, and return a summary."""
    source_tables = DeliveryTables.load(spark, data_dir)
    seeds = {
        "users": source_tables.users,
        **_order_seeds(spark, data_dir),
        **_payment_seeds(spark, data_dir),
    }
    with Warehouse(spark, warehouse_dir).transaction(seeds) as tx:
        migration.migrate(
            tx, source_tables, load_table(spark, data_dir, "call_log"), as_of
        )
    return migration.table_summary(tx)


def write_delivery_dump(spark: SparkSession, data_dir: str, dump_dir: str) -> DataFrame:
    """Write the delivery tables as a CSV dump, and profile every column for comparison after a restore."""
    tables = dump.flatten(DeliveryTables.load(spark, data_dir))
    dump.write_dump(spark, tables, dump_dir)
    return profile_columns(tables)


def restore_delivery_dump(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    windows_line_ends: bool = False,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Restore the CSV dump in ``data_dir`` into eight typed tables, and profile every column."""
    warehouse = Warehouse(spark, warehouse_dir)
    return profile_columns(
        dump.restore_dump(
            warehouse, data_dir, _line_end(windows_line_ends), split_bytes
        )
    )


def delivery_report_suite(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
    partners: DataFrame | None = None,
) -> DataFrame:
    """Write the fifteen standard reports and a CSV of the five slowest, and return each report's row count."""
    tables = _snapshot_tables(spark, data_dir, warehouse_dir, partners)
    return suite.run_suite(Warehouse(spark, warehouse_dir), tables, parameters).drop(
        "seconds"
    )


def delivery_workload_tuning(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
    n: int = 5,
    readings: int = 2,
    partners: DataFrame | None = None,
) -> DataFrame:
    """Optimise table layouts for the slowest standard reports, and compare run times and results."""
    tables = _snapshot_tables(spark, data_dir, warehouse_dir, partners)
    return tuning.tune_slowest(
        Warehouse(spark, warehouse_dir), tables, parameters, n, readings
    )


def _order_seeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return seed orders with nested line items. Payments can arrive after the order, so they have their own table."""
    return {
        "orders": recording.as_initial_rows(
            load_table(spark, data_dir, "delivery_orders").drop("payments")
        )
    }


def _payment_seeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = DeliveryTables.load(spark, data_dir)
    return {
        name: recording.as_initial_rows(getattr(tables, name))
        for name in ("payments", "order_statuses")
    }


def _open_seeded_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction(
        _order_seeds(spark, data_dir) | _payment_seeds(spark, data_dir)
    ) as tx:
        run_concurrently(
            spark,
            lambda: recording.prepare_orders(tx),
            lambda: recording.prepare_payments(tx),
        )
        daily_cycle.create_report_if_missing(tx)
    return warehouse


def _get_recorded_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Snapshot:
    with _open_seeded_warehouse(spark, data_dir, warehouse_dir).transaction() as tx:
        recording.record_calls(tx, load_table(spark, data_dir, "call_log"))
    return tx


def _line_end(windows_line_ends: bool) -> str:
    return "\r\n" if windows_line_ends else "\n"


def _snapshot_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    partners: DataFrame | None,
) -> DeliveryTables:
    """Return all tables with cached file listings, so that every report sees the same data."""
    tables = DeliveryTables(
        functools.cache(functools.partial(load_table, spark, data_dir))
    )
    if warehouse_dir:
        tables = tables.as_stored_in(Warehouse(spark, warehouse_dir).snapshot())
    return tables if partners is None else tables.replacing(partners=partners)
