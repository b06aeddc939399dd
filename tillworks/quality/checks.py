"""Entry points that detect constraint violations in the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.cafe.model import RESTAURANT_TYPES
from tillworks.delivery.tables import STATUS_NAMES, ordered_items
from tillworks.operators.constraints import (
    Domain,
    domain_violations,
    find_foreign_key_violations,
    find_primary_key_violations,
)
from tillworks.operators.mutations import union_all
from tillworks.payroll.projects import MAX_HOURS, MIN_HOURS
from tillworks.sources.tables import load_table, load_tables
from tillworks.sources.warehouse import Warehouse

PRIMARY_KEYS = {
    "raw_sales": ["cafe_name", "report_date"],
    "call_log": ["call_id"],
    "delivery_orders": ["order_id"],
    "employees": ["id"],
}

# Maps each child column to the parent column it references. order_items is the array nested in each order.
FOREIGN_KEYS = {
    "raw_menu.cafe_name": "raw_sales.cafe_name",
    "work_logs.employee_id": "employees.id",
    "work_logs.project_id": "projects.id",
    "order_statuses.order_id": "delivery_orders.order_id",
    "delivery_orders.user_id": "delivery_users.user_id",
    "order_items.item": "dishes.object_id",
}

DOMAINS = {
    "raw_sales": [
        Domain("cafe_name"),
        Domain("report_date"),
        Domain("type", allowed=RESTAURANT_TYPES),
    ],
    "employees": [Domain("rate")],
    "work_logs": [
        Domain("employee_id"),
        Domain("project_id"),
        Domain("work_date"),
        Domain("work_hours", allowed=range(MIN_HOURS, MAX_HOURS + 1)),
    ],
    "order_statuses": [Domain("status_id", nullable=True, allowed=STATUS_NAMES.keys())],
}


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return primary keys that are duplicated or contain a null, cast to strings, with their row counts."""

    def build_report(table: str, key_columns: list[str]) -> DataFrame:
        second_key = F.col(key_columns[1]) if len(key_columns) > 1 else F.lit(None)
        return find_primary_key_violations(
            load_table(spark, data_dir, table), key_columns
        ).select(
            F.lit(table).alias("table_name"),
            F.col(key_columns[0]).cast("string").alias("key_1"),
            second_key.cast("string").alias("key_2"),
            "n_rows",
            "problem",
        )

    return union_all(
        build_report(table, key_columns) for table, key_columns in PRIMARY_KEYS.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign key values, cast to strings, with their child row counts."""
    table_names = {
        column.split(".")[0]
        for foreign_key in FOREIGN_KEYS.items()
        for column in foreign_key
    }
    tables = load_tables(spark, data_dir, *table_names - {"order_items"})
    tables["order_items"] = ordered_items(tables["delivery_orders"])

    def build_report(child: str, parent: str) -> DataFrame:
        (child_table, child_column), (parent_table, parent_column) = child.split(
            "."
        ), parent.split(".")
        orphans = find_foreign_key_violations(
            tables[child_table], child_column, tables[parent_table], parent_column
        )
        return orphans.select(
            F.lit(child).alias("child_column"),
            F.col("orphan_value").cast("string"),
            "n_rows",
        )

    return union_all(
        build_report(child, parent) for child, parent in FOREIGN_KEYS.items()
    )


def check_domains(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write rows that fail not-null or allowed-value checks to ``<table>_violations``, and return counts by value."""
    invalid_rows_by_table = {
        f"{table}_violations": domain_violations(
            load_table(spark, data_dir, table), domains
        )
        for table, domains in DOMAINS.items()
    }
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        stored_tables = tx.replace_all(invalid_rows_by_table)
    violations = union_all(
        stored_tables[f"{table}_violations"].select(
            F.lit(table).alias("table_name"), F.inline("violations")
        )
        for table in DOMAINS
    )
    return violations.groupBy(violations.columns).agg(F.count("*").alias("n_rows"))
