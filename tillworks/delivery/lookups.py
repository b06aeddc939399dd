"""Point lookups for orders, payments, statuses and birthdays that avoid full table scans.

Lookups read the same tables that jobs and streams append to, so writes are visible immediately. An order id maps
to one range partition and one bucket, so a lookup reads one file per write to that range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.delivery import migration, recording
from tillworks.delivery.tables import BIRTH_MONTH, BIRTHDAY, birth_date
from tillworks.functions.arithmetic import or_zero
from tillworks.operators.mutations import conform_to_schema, union_all
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import stage
from tillworks.sources.key_reads import KeySet, find
from tillworks.sources.layouts import cluster_by_keys
from tillworks.sources.warehouse import Snapshot, Transaction

_LOOKUP_RESULT_SCHEMA = """
    table_name string, row_id string, order_dt timestamp_ntz, payment_sum decimal(12,2), birth_date date,
    n_stored bigint"""


def store_layouts(tx: Transaction) -> None:
    """Rebucket ``orders`` and ``payments`` by order id for their current size, and cluster ``users`` by birthday."""

    def write_users() -> None:
        migration.migrate_birth_dates(tx)
        users = _with_birthdays(tx.read("users"))
        tx.replace(
            "users",
            cluster_by_keys(users, [BIRTH_MONTH, BIRTHDAY, "city_id"]),
            BIRTH_MONTH,
        )

    run_concurrently(tx.spark, lambda: recording.rebucket_order_tables(tx), write_users)


def find_by_order(
    snapshot: Snapshot, table: str, order_ids: Sequence[int]
) -> DataFrame:
    """Return the current rows for the given orders from ``orders``, ``payments`` or ``order_statuses``."""
    return find(snapshot, table, "order_id", order_ids).drop("call_id")


def find_birthdays(snapshot: Snapshot, city_id: int, month: int, day: int) -> DataFrame:
    """Return a city's users with the given birthday. Once ``users`` is partitioned, only that month is scanned."""
    users = snapshot.read("users")
    users = users if BIRTHDAY in users.columns else _with_birthdays(users)
    birthday_filter = (F.col(BIRTH_MONTH) == month) & (
        F.col(BIRTHDAY) == month * 100 + day
    )
    return users.where(birthday_filter & (F.col("city_id") == city_id)).drop(
        BIRTH_MONTH, BIRTHDAY
    )


def run_lookups(
    snapshot: Snapshot, order_ids: Sequence[int], city_id: int, month: int, day: int
) -> DataFrame:
    """Union the order, payment and birthday lookup results, adding the source table's row count to each row."""

    def format_results(
        table: str, df: DataFrame, id_column: str, detail_column: str
    ) -> DataFrame:
        constants = {"table_name": table, "n_stored": snapshot.read(table).count()}
        return conform_to_schema(
            df.select(F.col(id_column).alias("row_id"), detail_column),
            StructType.fromDDL(_LOOKUP_RESULT_SCHEMA),
            constants,
        )

    return union_all(
        [
            format_results(
                "orders",
                find_by_order(snapshot, "orders", order_ids),
                "order_id",
                "order_dt",
            ),
            format_results(
                "payments",
                find_by_order(snapshot, "payments", order_ids),
                "payment_id",
                "payment_sum",
            ),
            format_results(
                "users",
                find_birthdays(snapshot, city_id, month, day),
                "user_id",
                "birth_date",
            ),
        ]
    )


def get_recorded_order_ids(snapshot: Snapshot) -> DataFrame:
    """Return the ``order_id`` of every order and payment recorded from the call log."""
    return union_all(
        snapshot.read(name, F.isnotnull("call_id")).select("order_id")
        for name in ("orders", "payments")
    )


def order_summaries(snapshot: Snapshot, order_ids: DataFrame) -> DataFrame:
    """Look up orders in bulk, returning one row per id with its ``origin`` and payment and status aggregates."""
    lookup_keys = KeySet(stage(order_ids.select("order_id").dropna().distinct()))
    orders, payments, statuses = (
        lookup_keys.rows(snapshot, name) for name in recording.ORDER_TABLES
    )
    facts = [
        lookup_keys.keys,
        orders.select(
            "order_id", F.isnotnull("call_id").alias("is_new"), "order_dt", "final_cost"
        ),
        payments.select(
            "order_id", F.lit(True).alias("is_payment"), "payment_id", "payment_sum"
        ),
        statuses.select("order_id", F.lit(True).alias("is_status"), "status_dt"),
    ]
    is_new = F.max("is_new")
    return (
        union_all(facts, missing_as_null=True)
        .groupBy("order_id")
        .agg(
            F.when(is_new, "new")
            .when(~is_new, "old")
            .otherwise("unknown")
            .alias("origin"),
            F.max("order_dt").alias("order_dt"),
            F.max("final_cost").alias("final_cost"),
            F.count("is_payment").alias("n_payments"),
            or_zero(F.sum("payment_sum")).cast("decimal(22,2)").alias("paid_total"),
            F.count("is_status").alias("n_statuses"),
            F.max("payment_id").alias("last_payment_id"),
            F.max("status_dt").alias("last_status_dt"),
        )
    )


def _with_birthdays(users: DataFrame) -> DataFrame:
    """Add the birth month and ``birthday`` (month * 100 + day), which are 0 and null for missing or invalid dates."""
    date_of_birth = birth_date(users)
    return users.withColumns(
        {
            BIRTH_MONTH: or_zero(F.month(date_of_birth)),
            BIRTHDAY: F.month(date_of_birth) * 100 + F.dayofmonth(date_of_birth),
        }
    )
