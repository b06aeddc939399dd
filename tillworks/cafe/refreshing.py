"""Refresh the stored yearly report after merges and compare it with the previous version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.cafe.loading import (
    REPORTS_VERSION,
    TOP_RESTAURANTS_VIEW,
    YEARLY_CHANGES,
    store_fact_reports,
)
from tillworks.sources.warehouse import Snapshot, Warehouse


def refresh_and_compare(warehouse: Warehouse) -> DataFrame:
    """Rebuild the yearly report from the stored tables and compare each row with the previous refresh.

    ``is_new`` and ``old_avg_check`` are based on the previous report. ``old_place`` is the restaurant's rank at
    that time, and ``place`` is its current rank. Both come from the ranking view, which needs no refresh.
    """
    current = warehouse.snapshot()
    if REPORTS_VERSION not in current.marks:
        raise LookupError(
            f"{warehouse.root.location} has no stored reports to compare with"
        )
    previous = warehouse.snapshot(current.marks[REPORTS_VERSION])
    with warehouse.transaction() as tx:
        store_fact_reports(tx)

    def read_ranks(snapshot: Snapshot, alias: str) -> DataFrame:
        return snapshot.read(TOP_RESTAURANTS_VIEW).select(
            "restaurant_name", F.col("place").alias(alias)
        )

    join_keys = ["restaurant_name", "year"]
    old_report = current.read(YEARLY_CHANGES).selectExpr(
        *join_keys, "false AS is_new", "avg_check AS old_avg_check"
    )
    return (
        tx.read(YEARLY_CHANGES)
        .join(old_report, join_keys, "left")
        .join(read_ranks(previous, "old_place"), "restaurant_name", "left")
        .join(read_ranks(current, "place"), "restaurant_name", "left")
        .select(
            *join_keys,
            "is_new",
            "old_avg_check",
            "avg_check",
            "avg_check_change_percentage",
            "old_place",
            "place",
        )
        .fillna(True, "is_new")
    )
