"""Transaction steps that record new orders and payments.

New rows store their source ``call_id``, so each table tracks which calls have been applied to it. Orders,
payments and statuses share a layout keyed on order id for efficient lookups and joins.
"""

from __future__ import annotations

import dataclasses
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from tillworks.delivery.tables import PAID
from tillworks.functions.arithmetic import or_zero
from tillworks.operators.constraints import (
    find_primary_key_violations,
    require_no_violations,
)
from tillworks.operators.ordering import assign_sequence
from tillworks.operators.spreading import lookup
from tillworks.plans.concurrency import run_concurrently
from tillworks.sources.calls import (
    CALL_ORDER_COLUMNS,
    get_deduplicated_calls,
    get_unapplied_calls,
)
from tillworks.sources.key_layout import KeyLayout, build_range_layout
from tillworks.sources.schemas import INPUT_SCHEMAS
from tillworks.sources.warehouse import Snapshot, Transaction

ORDER_TABLES = ("orders", "payments", "order_statuses")
PAYMENT_ARGUMENTS = ("order_id", "payment_sum")

# Key in ``marks`` for metadata that becomes stale when the three order tables are overwritten with different data.
ORDER_METADATA_KEY = "order_books"

_CALL_ID = StructField("call_id", LongType())
_PAYMENT_TIMESTAMP = StructField("payment_timestamp", TimestampNTZType())


def as_initial_rows(rows: DataFrame) -> DataFrame:
    """Add a null ``call_id`` to initial-load rows. Storing it lets scans for recorded calls skip their files."""
    return rows.withColumn(_CALL_ID.name, F.lit(None).cast(_CALL_ID.dataType))


def last_id(snapshot: Snapshot, table: str) -> int:
    """Return the id high-water mark of ``orders`` or ``payments`` as of the last recorded batch of calls."""
    return snapshot.marks[ORDER_METADATA_KEY][f"last_id:{table}"]


def rebucket_order_tables(tx: Transaction) -> None:
    """Rewrite orders, payments and any stored statuses with buckets and ranges sized for the current data."""
    _get_order_metadata(tx).pop("layout", None)
    layout = _get_or_create_layout(tx, "orders")
    has_statuses = (
        tx.has("order_statuses") and not tx.tables["order_statuses"].awaits_seed
    )
    table_names = ORDER_TABLES if has_statuses else ("orders", "payments")
    run_concurrently(
        tx.spark,
        *[
            partial(tx.replace, name, tx.read(name), layout=layout)
            for name in table_names
        ],
    )


def record_calls(tx: Transaction, call_log: DataFrame) -> None:
    """Record new orders and payments concurrently."""
    run_concurrently(
        tx.spark,
        lambda: record_orders(tx, call_log),
        lambda: record_payments(tx, call_log),
    )


def record_orders(tx: Transaction, call_log: DataFrame) -> None:
    """Append one row to ``orders`` per new call, using the call's timestamp and assigning ids in call order."""
    calls = get_unapplied_calls(
        tx, "orders", get_deduplicated_calls(call_log, "insert_order", "new_order")
    )
    calls_with_ids, _ = run_concurrently(
        tx.spark,
        lambda: _with_next_ids(tx, "orders", "order_id", calls),
        lambda: prepare_orders(tx),
    )
    tx.append(
        "orders",
        calls_with_ids.select(
            "order_id", F.col("called_at").alias("order_dt"), "new_order.*", "call_id"
        ),
    )


def prepare_orders(tx: Transaction) -> None:
    """Create ``orders`` if missing and validate its primary key once. Sequence-generated ids cannot violate it."""
    tx.create("orders", layout=_get_or_create_layout(tx, "orders"))
    tx.add_column("orders", _CALL_ID)
    if not _get_order_metadata(tx).get("is_key_checked"):
        require_no_violations(
            {"orders key": find_primary_key_violations(tx.read("orders"), ["order_id"])}
        )
        _get_order_metadata(tx)["is_key_checked"] = True


def prepare_payments(tx: Transaction) -> None:
    """Create ``payments`` and ``order_statuses`` if missing, and add the columns that new payments populate."""
    layout = _get_or_create_layout(tx, "payments")
    run_concurrently(
        tx.spark,
        lambda: tx.create("payments", layout=layout),
        lambda: tx.create(
            "order_statuses", INPUT_SCHEMAS["order_statuses"], layout=layout
        ),
    )
    for table, column in (
        ("payments", _PAYMENT_TIMESTAMP),
        ("payments", _CALL_ID),
        ("order_statuses", _CALL_ID),
    ):
        tx.add_column(table, column)


def record_payments(tx: Transaction, call_log: DataFrame) -> None:
    """Append a payment and a paid status with the same timestamp for each new call, without validation."""
    calls = get_unapplied_calls(
        tx,
        "payments",
        get_deduplicated_calls(call_log, "add_payment", *PAYMENT_ARGUMENTS),
    )
    calls_with_ids, _ = run_concurrently(
        tx.spark,
        lambda: _with_next_ids(tx, "payments", "payment_id", calls),
        lambda: prepare_payments(tx),
    )
    payments = tx.append(
        "payments", calls_with_ids.withColumnRenamed("called_at", "payment_timestamp")
    )
    paid_status_columns = [
        F.lit(PAID).alias("status_id"),
        F.col("payment_timestamp").alias("status_dt"),
    ]
    tx.append(
        "order_statuses", payments.select("order_id", *paid_status_columns, "call_id")
    )


def payments_with_statuses(snapshot: Snapshot) -> DataFrame:
    """Return each stored payment with its order's count of paid statuses."""
    paid_statuses = snapshot.read("order_statuses").where(
        (F.col("status_id") == PAID) & F.col("order_id").isNotNull()
    )
    payments_with_counts = lookup(
        snapshot.read("payments"),
        paid_statuses.groupBy("order_id").count(),
        ["order_id"],
        "left",
    )
    return payments_with_counts.select(
        "payment_id",
        "order_id",
        "payment_sum",
        "payment_timestamp",
        or_zero("count").alias("n_paid_statuses"),
    )


def _get_order_metadata(tx: Transaction) -> dict:
    return tx.marks.setdefault(ORDER_METADATA_KEY, {})


def _get_or_create_layout(tx: Transaction, table: str) -> KeyLayout:
    """Return the layout shared by the three order tables, sizing it from whichever is stored first."""
    if "layout" not in _get_order_metadata(tx):
        _get_order_metadata(tx).setdefault(
            "layout", dataclasses.asdict(build_range_layout(tx.read(table), "order_id"))
        )
    return KeyLayout(**_get_order_metadata(tx)["layout"])


def _with_next_ids(
    tx: Transaction, table: str, id_column: str, calls: DataFrame
) -> DataFrame:
    """Assign sequential ids after the table's high-water mark, which is saved so only the first batch scans for it."""
    metadata = _get_order_metadata(tx)
    last_id_key = f"last_id:{table}"
    if last_id_key not in metadata:
        metadata[last_id_key] = tx.read(table).agg(or_zero(F.max(id_column))).first()[0]
    calls_with_ids, metadata[last_id_key] = assign_sequence(
        calls, id_column, CALL_ORDER_COLUMNS, after=metadata[last_id_key]
    )
    return calls_with_ids
