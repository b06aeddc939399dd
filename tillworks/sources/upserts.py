"""Upserts and deletes by key, with an amortized write cost proportional to the batch size.

New row versions are appended to an amendments table, which is merged with the base table on read. Amendments are
compacted into the base table only once they outgrow it. Each row written therefore costs at most two rewritten
rows, regardless of batch size or key distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.mutations import REMOVED, REVISION
from tillworks.sources.key_layout import KeyLayout
from tillworks.sources.key_reads import KeySet, read_rows_by_keys
from tillworks.sources.layouts import cluster_by_keys
from tillworks.sources.warehouse import AMENDMENTS, Transaction


def update_rows(
    tx: Transaction,
    name: str,
    keys: KeySet,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to the rows with the given keys and store the result.

    ``transform`` may add rows for these keys, but must leave all other rows unchanged. A table that exists only
    as a seed is written once in full, with the transform already applied.
    """
    key_columns = keys.keys.columns
    if not tx.has_files(name):
        tx.replace(name, transform(tx.read(name)), layout=KeyLayout(key_columns[0]))
    elif not keys.is_empty:
        replace_rows_by_key(tx, name, transform(keys.rows(tx, name)), key_columns)


def upsert(
    tx: Transaction,
    name: str,
    batch: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Merge a batch into a table, creating it if absent, and return the merged rows for the batch's keys.

    ``aggregations`` maps each non-key column to an aggregate over a key's existing and new rows.
    """
    if tx.has_files(name):
        batch = read_rows_by_keys(tx, name, batch.select(*keys).distinct()).unionByName(
            batch
        )
    merged = batch.groupBy(*keys).agg(
        *[expr.alias(column) for column, expr in aggregations.items()]
    )
    return replace_rows_by_key(tx, name, merged, keys)


def replace_rows_by_key(
    tx: Transaction, name: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Write one row per key, replacing any existing rows for that key, and return the rows read back from storage."""
    if not tx.has_files(name):
        tx.create(name, rows.schema, layout=KeyLayout(keys[0]))
        return tx.append(name, rows.sortWithinPartitions(*keys))
    return _write_amendment(tx, name, rows.withColumn(REMOVED, F.lit(False)), keys)


def remove(tx: Transaction, name: str, keys: DataFrame) -> None:
    """Remove the stored rows that match a row of ``keys``."""
    if tx.has_files(name):
        _write_amendment(tx, name, keys.withColumn(REMOVED, F.lit(True)), keys.columns)


def _write_amendment(
    tx: Transaction, name: str, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    amendments_table = name + AMENDMENTS
    layout = KeyLayout(keys[0])
    if not tx.has(amendments_table):
        tx.marks[amendments_table] = {
            "keys": list(keys),
            "revision": 0,
            "room": tx.read(name).count(),
        }
        tx.create(
            amendments_table,
            tx.tables[name].schema.add(REVISION, "long").add(REMOVED, "boolean"),
            layout=layout,
        )
    metadata = tx.marks[amendments_table]
    metadata["revision"] += 1
    appended = tx.append(
        amendments_table, rows, defaults={REVISION: metadata["revision"]}
    )
    metadata["room"] -= appended.count()
    if metadata["room"] < 0:
        tx.replace(name, cluster_by_keys(tx.read(name), keys), layout=layout)
    return appended.drop(REVISION, REMOVED)
