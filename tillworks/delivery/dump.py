"""CSV dump and restore for the delivery database, with one directory for each of eight flat tables."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.delivery import log_store, recording
from tillworks.delivery.tables import DeliveryTables
from tillworks.operators.mutations import union_all
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import stage
from tillworks.sources.csv_files import MALFORMED_RECORD_COLUMN, write_csv
from tillworks.sources.csv_ranges import SPLIT_BYTES, read_csv_in_ranges
from tillworks.sources.files import Folder
from tillworks.sources.schemas import INPUT_SCHEMAS
from tillworks.sources.warehouse import Transaction, Warehouse

DUMP_SCHEMAS = {
    "orders": """
        order_id bigint, order_dt timestamp_ntz, user_id string, device_type string, city_id bigint,
        total_cost decimal(12,2), discount decimal(12,2), final_cost decimal(12,2)""",
    "order_items": "order_id bigint, item bigint, count int",
    "payments": "order_id bigint, payment_id bigint, payment_sum decimal(12,2)",
    "dishes": "object_id bigint, name string, rest_id string, spicy int, fish int, meat int",
    "dishes_prices": "dishes_id bigint, price decimal(12,2), date_begin timestamp_ntz, date_end timestamp_ntz",
    "order_statuses": INPUT_SCHEMAS["order_statuses"],
    "users": INPUT_SCHEMAS["delivery_users"],
    "user_logs": INPUT_SCHEMAS["user_logs"],
}


def flatten(tables: DeliveryTables) -> dict[str, DataFrame]:
    """Return the eight flat tables of a dump, keyed by name."""
    sources = {
        "orders": tables.orders,
        "order_items": tables.order_lines,
        "payments": tables.payments,
        "dishes": tables.dishes,
        "dishes_prices": tables.dish_prices.withColumnRenamed("object_id", "dishes_id"),
        "order_statuses": tables.order_statuses,
        "users": tables.users,
        "user_logs": tables.user_logs,
    }
    return {
        name: df.select(_get_dump_schema(name).names) for name, df in sources.items()
    }


def write_dump(
    spark: SparkSession, tables: Mapping[str, DataFrame], dump_dir: str
) -> None:
    """Write each table to ``<dump_dir>/<table>`` via a temporary directory. A restart skips completed tables."""
    dump_folder = Folder(spark, dump_dir)

    def write_table(name: str) -> None:
        temp_dir = f"_draft-{uuid.uuid4().hex}"
        write_csv(tables[name], dump_folder.path(temp_dir))
        dump_folder.promote(temp_dir, name)

    run_concurrently(
        spark,
        *[
            partial(write_table, name)
            for name in tables
            if not dump_folder.exists(name)
        ],
    )


def restore_dump(
    warehouse: Warehouse,
    dump_dir: str,
    line_sep: str = "\n",
    split_bytes: int = SPLIT_BYTES,
) -> dict[str, DataFrame]:
    """Restore a dump into typed warehouse tables, and return the stored tables.

    Files larger than ``split_bytes`` are split across tasks. Records that don't match their schema are written to
    ``malformed_records``.
    """

    def restore_table(name: str) -> DataFrame:
        records = read_csv_in_ranges(
            tx.spark,
            f"{dump_dir}/{name}",
            _get_dump_schema(name),
            line_sep,
            split_bytes,
        )
        return tx.replace_with_sound(name, records, MALFORMED_RECORD_COLUMN).select(
            F.lit(name).alias("table_name"), MALFORMED_RECORD_COLUMN
        )

    with warehouse.transaction() as tx:
        # Invalidate both, as they are derived from the tables that the dump replaces.
        tx.marks.pop(recording.ORDER_METADATA_KEY, None)
        tx.tables.pop(log_store.BY_VISITOR_TABLE, None)
        malformed_dfs = run_concurrently(
            tx.spark, *[partial(restore_table, name) for name in DUMP_SCHEMAS]
        )
        tx.replace("malformed_records", union_all(malformed_dfs))
    return {name: tx.read(name) for name in DUMP_SCHEMAS}


def import_log(
    tx: Transaction,
    export_path: str,
    line_sep: str = "\n",
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Append a CSV export's new events to the quarterly log table, and return the table.

    Overwrites ``malformed_log_records`` with the records that don't match the schema.
    """
    records = stage(
        read_csv_in_ranges(
            tx.spark, export_path, _get_dump_schema("user_logs"), line_sep, split_bytes
        )
    )
    tx.replace(
        "malformed_log_records",
        records.select(MALFORMED_RECORD_COLUMN).where(
            F.isnotnull(MALFORMED_RECORD_COLUMN)
        ),
    )
    return log_store.store_by_quarter(
        tx,
        records.where(F.isnull(MALFORMED_RECORD_COLUMN)).drop(MALFORMED_RECORD_COLUMN),
    )


def _get_dump_schema(table: str) -> StructType:
    return StructType.fromDDL(DUMP_SCHEMAS[table])
