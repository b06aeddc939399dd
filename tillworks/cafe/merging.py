"""Incremental batch merges into the cafe warehouse, with the same result as a full load of all batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.cafe import accounts, model, reports
from tillworks.cafe.loading import (
    MERGED_BATCHES,
    PRIMARY_KEYS,
    TENURES,
    check_written_rows,
    with_stored_menu_lists,
)
from tillworks.functions.arithmetic import or_zero
from tillworks.operators.mutations import union_all
from tillworks.operators.spreading import broadcast_if_small, lookup
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import scratch_scope, stage
from tillworks.sources.key_reads import KeySet, read_rows_by_keys
from tillworks.sources.upserts import replace_rows_by_key, remove, upsert
from tillworks.sources.warehouse import Snapshot, Transaction, Warehouse

_SALE_COLUMNS = [*PRIMARY_KEYS["sales"], "avg_check", "n_reports"]
# Join key for sales. Restaurant comes first because joins sort by the key, and it has far fewer ties than date.
_RESTAURANT_DAY_KEY = ["restaurant_uuid", "date"]


def merge_batch(
    warehouse: Warehouse,
    batch_id: str,
    raw_sales: DataFrame,
    *,
    with_account: bool = False,
) -> None:
    """Upsert a batch of reports into the four dimension and fact tables, unless ``batch_id`` is already merged.

    Every table is merged by minimum, maximum or sum, so batches may arrive in any order, and only the affected
    keys are written. Reports of a cafe that has no valid type yet are held for a later batch. Duplicate reports
    and those with a missing name or date or an invalid type are quarantined. If the written rows violate a key
    or restaurant type constraint, ConstraintError is raised and nothing is committed.
    """
    with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
        merged_batches = tx.marks.setdefault(MERGED_BATCHES, [])
        if batch_id in merged_batches:
            return
        merged_batches.append(batch_id)
        # Stage the batch so that each table reads only the few columns it needs, without recomputing the input.
        batch = stage(raw_sales)
        written = _merge_tables(tx, batch)
        reconcile_actions = (
            [lambda: accounts.write_reconciliation(tx, len(merged_batches), batch)]
            if with_account
            else []
        )
        run_concurrently(
            tx.spark, lambda: check_written_rows(tx, written), *reconcile_actions
        )


def _merge_tables(tx: Transaction, raw_sales: DataFrame) -> dict[str, DataFrame]:
    """Merge a batch into all tables, and return the rows written to each dimension and fact table."""
    opening_reports, incomplete = run_concurrently(
        tx.spark,
        lambda: stage(_resolve_opening_reports(tx, raw_sales)),
        lambda: stage(model.incomplete_reports(raw_sales)),
    )
    restaurants = model.restaurants_opened_by(opening_reports)
    changed = opening_reports.where("is_changed").drop("is_changed")
    changed_cafes = changed.select("cafe_name")
    released = _get_released_reports(tx, changed_cafes)
    pending = union_all([raw_sales, *released])

    def merge_reports() -> DataFrame:
        classified = stage(
            model.classify_incomplete_reports(
                union_all([incomplete, *released]), restaurants
            )
        )
        return _merge_reports(
            tx, pending, classified, model.unusable_reports(incomplete), changed_cafes
        )

    merge_actions = {
        "sales": merge_reports,
        "restaurants": lambda: _merge_restaurants(
            tx, model.restaurants_opened_by(changed)
        ),
        "managers": lambda: _merge_managers(tx, raw_sales),
        TENURES: lambda: _merge_tenures(
            tx, model.of_restaurants(model.tenures_in(pending), restaurants)
        ),
    }
    written = run_concurrently(
        tx.spark,
        *merge_actions.values(),
        lambda: replace_rows_by_key(tx, "opening_reports", changed, ["cafe_name"]),
        lambda: tx.append(
            "invalid_type_reports", model.invalid_type_reports(incomplete)
        ),
    )
    return dict(zip(merge_actions, written))


def _resolve_opening_reports(tx: Transaction, raw_sales: DataFrame) -> DataFrame:
    """Return the opening report of each cafe in the batch that now has one, with an ``is_changed`` flag."""
    if not tx.has_files("opening_reports"):
        return model.opening_reports(raw_sales).withColumn("is_changed", F.lit(True))
    stored = read_rows_by_keys(
        tx, "opening_reports", raw_sales.select("cafe_name").distinct()
    )
    opening_reports = model.opening_reports(
        raw_sales.select(stored.columns).unionByName(stored)
    )
    row_struct = F.struct(*stored.columns)
    joined = opening_reports.join(
        stored.select("cafe_name", row_struct.alias("old")), "cafe_name", "left"
    )
    return joined.withColumn("is_changed", ~row_struct.eqNullSafe(F.col("old"))).drop(
        "old"
    )


def _get_released_reports(tx: Transaction, changed_cafes: DataFrame) -> list[DataFrame]:
    return (
        [stage(read_rows_by_keys(tx, "held_reports", changed_cafes))]
        if tx.has("held_reports")
        else []
    )


def _merge_reports(
    tx: Transaction,
    pending: DataFrame,
    classified: DataFrame,
    unusable: DataFrame,
    changed_cafes: DataFrame,
) -> DataFrame:
    """Route each pending report to the sales, held or quarantine table, and return the sales that were written."""

    def update_held_reports() -> None:
        remove(tx, "held_reports", changed_cafes)
        tx.append(
            "held_reports",
            classified.where(F.col("reason") == model.UNKNOWN_RESTAURANT).drop(
                "reason"
            ),
        )

    def quarantine(duplicates: DataFrame) -> None:
        duplicates = duplicates.select(
            *pending.columns, F.lit(model.SURPLUS_REPORT).alias("reason")
        )
        tx.append("rejected_reports", unusable.unionByName(duplicates))

    def merge_sales() -> DataFrame:
        inserts, updates, duplicates = _reconcile_with_stored_sales(
            tx, stage(model.ranked_reports(pending, classified))
        )
        return run_concurrently(
            tx.spark,
            lambda: _store_sales(tx, inserts, updates),
            lambda: quarantine(duplicates),
        )[0]

    return run_concurrently(tx.spark, merge_sales, update_held_reports)[0]


def _reconcile_with_stored_sales(
    tx: Transaction, ranked: DataFrame
) -> tuple[DataFrame, DataFrame | None, DataFrame]:
    """Return the sales to insert, the sales to update (None if there are none) and the duplicate reports.

    A stored sale superseded by a higher check becomes a duplicate report with only its cafe name, date and old check.
    """
    deduplicated = ranked.where("NOT is_surplus")
    duplicates = ranked.where("is_surplus")
    if (
        not tx.has_files("sales")
        or (stored := stage(_stored_sales(tx, deduplicated))).isEmpty()
    ):
        return deduplicated.select(_SALE_COLUMNS), None, duplicates
    stored = broadcast_if_small(stored).withColumnsRenamed(
        {"avg_check": "old_check", "n_reports": "n_old"}
    )
    matched = stage(deduplicated.join(stored, _RESTAURANT_DAY_KEY))
    max_check = F.greatest("avg_check", "old_check")
    is_check_unchanged = max_check.eqNullSafe(F.col("old_check"))
    superseded = matched.where(~is_check_unchanged).selectExpr(
        "report_date", "cafe_name", "old_check AS avg_check"
    )
    return (
        deduplicated.join(stored, _RESTAURANT_DAY_KEY, "left_anti").select(
            _SALE_COLUMNS
        ),
        matched.withColumns(
            {"avg_check": max_check, "n_reports": F.col("n_reports") + F.col("n_old")}
        ).select(_SALE_COLUMNS),
        union_all(
            [duplicates, matched.where(is_check_unchanged), superseded],
            missing_as_null=True,
        ),
    )


def _stored_sales(tx: Transaction, days: DataFrame) -> DataFrame:
    keys = days.select(PRIMARY_KEYS["sales"])
    return lookup(
        KeySet(keys).candidates(tx, "sales"), keys, _RESTAURANT_DAY_KEY, "left_semi"
    )


def _store_sales(
    tx: Transaction, inserts: DataFrame, updates: DataFrame | None
) -> DataFrame:
    """Append new sales and amend only existing ones, so that inserts alone never trigger a table rewrite."""
    key = PRIMARY_KEYS["sales"]
    # Sales are never deleted, so an existing amendment cannot mask an appended row.
    inserted = (
        tx.append("sales", inserts)
        if tx.has_files("sales")
        else replace_rows_by_key(tx, "sales", inserts, key)
    )
    return (
        inserted
        if updates is None
        else inserted.unionByName(replace_rows_by_key(tx, "sales", updates, key))
    )


def _merge_restaurants(tx: Transaction, changed: DataFrame) -> DataFrame:
    return replace_rows_by_key(
        tx,
        "restaurants",
        with_stored_menu_lists(tx, changed),
        PRIMARY_KEYS["restaurants"],
    )


def _merge_managers(tx: Transaction, raw_sales: DataFrame) -> DataFrame:
    managers = model.extract_managers(raw_sales)
    if not tx.has_files("managers"):
        return replace_rows_by_key(tx, "managers", managers, PRIMARY_KEYS["managers"])
    managers = stage(managers)
    stored = read_rows_by_keys(tx, "managers", managers.select("manager_uuid"))
    return tx.append("managers", managers.join(stored, "manager_uuid", "left_anti"))


def _merge_tenures(tx: Transaction, tenures: DataFrame) -> DataFrame:
    aggregations = {"start_date": F.min("start_date"), "end_date": F.max("end_date")}
    return upsert(tx, TENURES, stage(tenures), PRIMARY_KEYS[TENURES], aggregations)


def yearly_summary(snapshot: Snapshot) -> DataFrame:
    """Return sales totals per stored restaurant and year with sales, plus the number of tenures overlapping that year."""
    years = F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    manager_counts = (
        snapshot.read(TENURES)
        .withColumn("year", years)
        .groupBy("restaurant_uuid", "year")
        .count()
    )
    totals = reports.yearly_totals(snapshot.read("sales")).join(
        manager_counts, ["restaurant_uuid", "year"], "left"
    )
    return model.with_restaurant_details(totals, snapshot.read("restaurants")).select(
        "restaurant_name",
        "year",
        "restaurant_type",
        "n_sales",
        "check_total",
        or_zero("count").alias("n_managers"),
    )
