"""Event log storage: a quarterly table for time range queries, and a visitor table for history lookups.

Every append to the quarterly table is propagated to the visitor table. That table is bucketed by ``slice``, which
for most visitors covers the full history. A skewed visitor's history is split into multiple slices, each storing
its row offset in ``rows_before``.

Appends leave existing sorted rows unchanged, so only the affected visitors need renumbering.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import or_zero
from tillworks.operators.ordering import order_groups, find_skewed_groups
from tillworks.operators.spreading import broadcast_if_small, fits_broadcast, lookup
from tillworks.plans.staging import stage
from tillworks.sources import layouts
from tillworks.sources.files import compute_files_digest
from tillworks.sources.key_layout import KeyLayout, compute_bucket_count
from tillworks.sources.warehouse import Snapshot, Transaction

BY_QUARTER_TABLE = "user_logs"
BY_VISITOR_TABLE = "user_logs_by_visitor"

# Metadata key for the digest of the log files known to be loaded into the quarterly table.
_LOADED_MARK = "user_logs_loaded"
# Metadata key for the input files and output directories of the last sort by visitor.
_SORTED_MARK = "user_logs_sorted"

# A declared sort order is NULLS FIRST, so an is-null flag precedes each column that needs NULLS LAST.
_SLICE = ["visitor_uuid", "slice"]
_WITHIN_SLICE = ["is_undated", "datetime", "is_unnamed", "event"]
_TIME_ORDER = ["datetime", "event"]


def store_by_quarter(tx: Transaction, user_logs: DataFrame) -> DataFrame:
    """Write the full log partitioned by quarter, with an extra partition for null timestamps.

    Rows already written by a stream or an earlier run are retained and not duplicated.
    """
    digest = compute_files_digest(user_logs)
    if not tx.has(BY_QUARTER_TABLE):
        append_by_quarter(tx, user_logs)
    elif tx.tables[BY_QUARTER_TABLE].partition_by is None:
        restored_logs = tx.read(BY_QUARTER_TABLE)
        merged_logs = restored_logs.unionByName(user_logs.exceptAll(restored_logs))
        tx.replace(
            BY_QUARTER_TABLE,
            layouts.add_quarter_partition(merged_logs, "datetime"),
            layouts.PERIOD_COLUMN,
        )
        _sync_visitor_store(tx, user_logs.exceptAll(restored_logs))
    elif not digest or tx.marks.get(_LOADED_MARK) != digest:
        append_by_quarter(
            tx,
            user_logs.exceptAll(tx.read(BY_QUARTER_TABLE).drop(layouts.PERIOD_COLUMN)),
        )
    tx.marks[_LOADED_MARK] = digest
    return tx.read(BY_QUARTER_TABLE)


def read_full_log(snapshot: Snapshot, load_seed: Callable[[], DataFrame]) -> DataFrame:
    """Return the stored log. If only a stream has written to it, include any missing rows from ``load_seed``."""
    if not snapshot.has(BY_QUARTER_TABLE):
        return load_seed()
    stored_logs = snapshot.read(BY_QUARTER_TABLE).drop(layouts.PERIOD_COLUMN)
    return (
        stored_logs
        if _is_fully_loaded(snapshot)
        else stored_logs.unionByName(load_seed().exceptAll(stored_logs))
    )


def append_by_quarter(tx: Transaction, user_logs: DataFrame) -> DataFrame:
    """Append rows to their quarter partitions by event time, and return them as stored."""
    new_events = tx.append(
        BY_QUARTER_TABLE,
        layouts.add_quarter_partition(user_logs, "datetime"),
        layouts.PERIOD_COLUMN,
    )
    _sync_visitor_store(tx, new_events.drop(layouts.PERIOD_COLUMN))
    return new_events


def read_between(
    snapshot: Snapshot, start: date | datetime | None, end: date | datetime | None
) -> DataFrame:
    """Return the events in ``[start, end)``, pruning partitions outside the range."""
    return layouts.filter_time_range(
        snapshot.read(BY_QUARTER_TABLE), "datetime", start, end
    )


def store_by_visitor(tx: Transaction, user_logs: DataFrame) -> None:
    """Write the full log with one file per bucket, sorted by visitor and time."""
    layout = KeyLayout(
        "slice",
        compute_bucket_count(tx.spark, user_logs.count()),
        order=_SLICE + _WITHIN_SLICE,
    )
    tx.replace(BY_VISITOR_TABLE, _with_slice_keys(user_logs), layout=layout)
    digest = compute_files_digest(user_logs)
    is_in_sync = (
        bool(digest)
        and tx.has(BY_QUARTER_TABLE)
        and digest == compute_files_digest(tx.read(BY_QUARTER_TABLE))
    )
    tx.marks[_SORTED_MARK] = {
        "files": digest,
        "folders": tx.tables[BY_VISITOR_TABLE].folders,
        "is_in_step": is_in_sync,
    }


def read_visitor(snapshot: Snapshot, visitor_uuid: str) -> DataFrame:
    """Return one visitor's events in time order. Scans a single bucket unless the history is split into slices."""
    visitor_filter = F.col("visitor_uuid") == visitor_uuid
    events = snapshot.read(
        BY_VISITOR_TABLE if snapshot.has(BY_VISITOR_TABLE) else BY_QUARTER_TABLE,
        visitor_filter,
    )
    if snapshot.layout(BY_VISITOR_TABLE):
        is_first_slice = F.col("slice") == F.xxhash64(F.lit(visitor_uuid))
        first_slice = snapshot.read_bucketed(BY_VISITOR_TABLE).where(
            visitor_filter & is_first_slice
        )
        events = (
            first_slice
            if first_slice.dropna(subset="rows_before").isEmpty()
            else events
        )
    return events.select("event", "datetime").orderBy(F.asc_nulls_last("datetime"))


def is_sorted_copy(snapshot: Snapshot, user_logs: DataFrame) -> bool:
    """Return whether the visitor table holds exactly these rows and is unchanged since ``store_by_visitor``."""
    sort_metadata = snapshot.marks.get(_SORTED_MARK)
    is_unchanged = (
        sort_metadata
        and snapshot.has(BY_VISITOR_TABLE)
        and sort_metadata["folders"] == snapshot.tables[BY_VISITOR_TABLE].folders
    )
    return bool(
        is_unchanged
        and sort_metadata["files"]
        and sort_metadata["files"] == compute_files_digest(user_logs)
    )


def is_visitor_store_in_sync(snapshot: Snapshot) -> bool:
    """Return whether the quarterly table is fully loaded and the visitor table is known to hold the same rows."""
    return bool(
        snapshot.layout(BY_VISITOR_TABLE)
        and snapshot.marks[_SORTED_MARK].get("is_in_step")
        and _is_fully_loaded(snapshot)
    )


def presorted_actions(snapshot: Snapshot) -> DataFrame:
    """Number each visitor's events in the presorted table. Its layout matches the window, avoiding a shuffle or sort."""
    return _number_events_by_slice(snapshot.read_bucketed(BY_VISITOR_TABLE))


def stored_actions(snapshot: Snapshot) -> DataFrame:
    """Number each visitor's events in the visitor table, including rows appended since it was sorted.

    If the set of visitors with new rows is small enough to broadcast, only their histories are shuffled and sorted.
    Otherwise, or after a compaction, each bucket is sorted locally and only skewed visitors are shuffled.
    """
    events = snapshot.read(BY_VISITOR_TABLE, F.isnotnull("visitor_uuid"))
    visitor_key = ["visitor_uuid"]
    folders = snapshot.tables[BY_VISITOR_TABLE].folders
    presorted_folders = snapshot.marks[_SORTED_MARK]["folders"]
    if folders == presorted_folders:
        return presorted_actions(snapshot)

    def renumber_events(bucketed_events: DataFrame, visitors: DataFrame) -> DataFrame:
        unaffected_events = _number_events_by_slice(
            lookup(bucketed_events, visitors, visitor_key, "left_anti")
        )
        affected_events = lookup(
            events.select(*visitor_key, *_TIME_ORDER),
            visitors,
            visitor_key,
            "left_semi",
        )
        return unaffected_events.union(
            order_groups(affected_events, visitor_key, _TIME_ORDER)
            .with_row_number("step")
            .rows.select(unaffected_events.columns)
        )

    if folders[:1] == presorted_folders:
        affected_visitors = stage(
            snapshot.read_bucketed(BY_VISITOR_TABLE, folders[1:])
            .select(visitor_key)
            .distinct()
        )
        if fits_broadcast(affected_visitors):
            return renumber_events(
                snapshot.read_bucketed(BY_VISITOR_TABLE, presorted_folders),
                F.broadcast(affected_visitors),
            )
    # Slices from different writes overlap in time, and a visitor may be skewed only across all writes combined.
    skewed_visitors = (
        events.dropna(subset="rows_before")
        .select(visitor_key)
        .union(find_skewed_groups(events, visitor_key).select(visitor_key))
    )
    return renumber_events(
        snapshot.read_bucketed(BY_VISITOR_TABLE),
        broadcast_if_small(stage(skewed_visitors.distinct())),
    )


def period_summary(stored_logs: DataFrame) -> DataFrame:
    """Return the row count, distinct visitor count and time range of each quarter partition."""
    return stored_logs.groupBy(layouts.PERIOD_COLUMN).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("visitor_uuid").alias("n_visitors"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def _is_fully_loaded(snapshot: Snapshot) -> bool:
    return (
        _LOADED_MARK in snapshot.marks
        or not snapshot.tables[BY_QUARTER_TABLE].awaits_seed
    )


def _number_events_by_slice(bucketed_events: DataFrame) -> DataFrame:
    step = or_zero("rows_before") + F.row_number().over(
        Window.partitionBy(*_SLICE).orderBy(*_WITHIN_SLICE)
    )
    return bucketed_events.where("visitor_uuid IS NOT NULL").select(
        "visitor_uuid", step.alias("step"), "event", "datetime"
    )


def _with_slice_keys(user_logs: DataFrame) -> DataFrame:
    events = (
        order_groups(user_logs, ["visitor_uuid"], _TIME_ORDER)
        .with_rows_before("rows_before")
        .rows
    )
    # xxhash64 ignores nulls, so the key of a visitor's first slice can be computed from the id alone.
    slice_key = F.xxhash64("visitor_uuid", F.nullif("rows_before", F.lit(0)))
    return events.withColumns(
        {
            "slice": slice_key,
            "is_undated": F.isnull("datetime"),
            "is_unnamed": F.isnull("event"),
        }
    )


def _sync_visitor_store(tx: Transaction, new_events: DataFrame) -> None:
    """Append the quarterly table's new rows to the visitor table.

    The visitor table may have been built from log files that are only now being ingested. To avoid duplicates,
    the two tables are diffed on each append until they are first found to be in sync.
    """
    if not tx.layout(BY_VISITOR_TABLE):
        return
    sort_metadata = tx.marks[_SORTED_MARK]
    stored_logs = tx.read(BY_QUARTER_TABLE).select(new_events.columns)
    if not sort_metadata.get("is_in_step"):
        new_events = stage(
            stored_logs.exceptAll(tx.read(BY_VISITOR_TABLE).select(new_events.columns))
        )
    if not new_events.isEmpty():
        tx.append(BY_VISITOR_TABLE, _with_slice_keys(new_events))
    sort_metadata["is_in_step"] = (
        sort_metadata.get("is_in_step")
        or stored_logs.count() == tx.read(BY_VISITOR_TABLE).count()
    )
