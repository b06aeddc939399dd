"""Migrate the delivery database to its new schema in a single commit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.delivery import age_groups, log_store, recording
from tillworks.delivery.tables import DeliveryTables
from tillworks.functions.dates import strict_date
from tillworks.operators.mutations import retype_column, union_all
from tillworks.plans.concurrency import run_concurrently
from tillworks.sources.warehouse import Snapshot, Transaction

UNREADABLE_BIRTH_DATES = "unreadable_birth_dates"

# Maps each migrated table to (time column, id column). The id column is None if the table has no sequence.
_MIGRATED_TABLE_COLUMNS = {
    "orders": ("order_dt", "order_id"),
    "payments": ("payment_timestamp", "payment_id"),
    "order_statuses": ("status_dt", None),
    "users": ("birth_date", None),
    log_store.BY_QUARTER_TABLE: ("datetime", None),
    age_groups.SUMMARY_TABLE: ("report_date", None),
}


def migrate_birth_dates(tx: Transaction) -> None:
    """Convert ``users.birth_date`` to a date and quarantine unparseable values, unless already migrated."""
    if not tx.has(UNREADABLE_BIRTH_DATES):
        users, invalid_rows = retype_column(tx.read("users"), "birth_date", strict_date)
        tx.replace_all(
            {
                "users": users,
                UNREADABLE_BIRTH_DATES: invalid_rows.select("user_id", "birth_date"),
            }
        )


def birth_date_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return each user's migrated birth date and its outcome: converted, missing or invalid."""
    invalid_users = snapshot.read(UNREADABLE_BIRTH_DATES).select(
        "user_id", F.lit(True).alias("invalid")
    )
    outcome = (
        F.when(F.col("invalid"), "invalid")
        .when(F.isnull("birth_date"), "missing")
        .otherwise("converted")
    )
    users = snapshot.read("users").join(invalid_users, "user_id", "left")
    return users.select("user_id", "birth_date", outcome.alias("outcome"))


def migrate(
    tx: Transaction, source_tables: DeliveryTables, call_log: DataFrame, as_of: date
) -> None:
    """Run all migration steps. Each step is idempotent and skips data already in the warehouse."""

    def migrate_orders_users_and_summary() -> None:
        run_concurrently(
            tx.spark,
            lambda: recording.record_orders(tx, call_log),
            lambda: migrate_birth_dates(tx),
        )
        age_groups.refresh(tx, source_tables.as_stored_in(tx), as_of)

    run_concurrently(
        tx.spark,
        migrate_orders_users_and_summary,
        lambda: recording.record_payments(tx, call_log),
        lambda: log_store.store_by_quarter(tx, source_tables.user_logs),
    )


def table_summary(snapshot: Snapshot) -> DataFrame:
    """Return the row count, non-null date count, latest date and maximum id of each migrated table."""

    def summarize_table(
        table: str, time_column: str, id_column: str | None
    ) -> DataFrame:
        return snapshot.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count(time_column).alias("n_dated"),
            F.max(time_column).cast("date").alias("last_date"),
            (F.max(id_column) if id_column else F.lit(None).cast("bigint")).alias(
                "max_id"
            ),
        )

    return union_all(
        summarize_table(table, *columns)
        for table, columns in _MIGRATED_TABLE_COLUMNS.items()
    )
