"""Entry points for warehouse maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.layouts import rebalance_for_write
from tillworks.sources.literals import create_literal_df
from tillworks.sources.warehouse import AMENDMENTS, Warehouse


def list_tables(
    spark: SparkSession, warehouse_dir: str, version: int | None = None
) -> DataFrame:
    """List the tables and their write counts at the given version (latest by default)."""
    snapshot = Warehouse(spark, warehouse_dir).snapshot(version)
    rows = [
        (
            snapshot.version,
            name,
            len(table.writes),
            table.partition_by,
            table.schema.simpleString(),
        )
        for name, table in snapshot.tables.items()
    ]
    return create_literal_df(
        spark,
        rows,
        "version int, name string, n_writes int, partition_by string, columns string",
    )


def read_table(
    spark: SparkSession, warehouse_dir: str, table: str, version: int | None = None
) -> DataFrame:
    """Read a stored table or view at the given version (latest by default)."""
    return Warehouse(spark, warehouse_dir).snapshot(version).read(table)


def compact_table(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """Compact a table fragmented by small appends or amendments into well-sized files."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        df = tx.read(table)
        partition_by = tx.tables[table].partition_by
        layout = tx.layout(table)
        needs_compaction = len(tx.tables[table].writes) > 1 or tx.has(
            table + AMENDMENTS
        )
        return (
            tx.replace(
                table, rebalance_for_write(df, partition_by), partition_by, layout
            )
            if needs_compaction
            else df
        )


def list_unused_folders(
    spark: SparkSession, warehouse_dir: str, versions_to_keep: int = 1
) -> DataFrame:
    """List directories referenced only by older versions or orphaned by failed runs. Nothing is deleted."""
    folders = Warehouse(spark, warehouse_dir).unused_folders(versions_to_keep)
    return create_literal_df(spark, [(folder,) for folder in folders], "folder string")
