"""Full load of the cafe warehouse: dimensions, facts, quarantine tables, constraint checks and materialised reports.

``opening_reports`` and ``held_reports`` store the state that incremental merges need: the report from which
each restaurant was created, and the reports that are held until their cafe has a valid type.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.cafe import geography, menus, model, reports
from tillworks.operators.constraints import (
    Domain,
    domain_violations,
    find_foreign_key_violations,
    find_primary_key_violations,
    require_no_violations,
)
from tillworks.operators.mutations import union_all
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import stage
from tillworks.sources.key_layout import KeyLayout
from tillworks.sources.key_reads import KeySet, read_rows_by_keys
from tillworks.sources.warehouse import AMENDMENTS, Snapshot, Transaction, Warehouse

TENURES = "restaurant_manager_work_dates"
# One row per restaurant and menu document, so a restaurant's menus do not have to fit in a single row.
MENUS = "menu_documents"
TOP_RESTAURANTS_VIEW = "top_restaurants_by_avg_check"
YEARLY_CHANGES = "yearly_avg_check_changes"

# Metadata keys in ``marks``: the batches merged since the last full load, and the version that refreshed the reports.
MERGED_BATCHES = "report_batches"
REPORTS_VERSION = "reports_version"

# The reconciliation table for those batches, and the metadata key that lists the reconciled batch numbers.
ACCOUNTS = "merge_accounts"
ACCOUNTED_BATCHES = "accounted_batches"

PRIMARY_KEYS = {
    "restaurants": ["restaurant_uuid"],
    "managers": ["manager_uuid"],
    TENURES: ["restaurant_uuid", "manager_uuid"],
    "sales": ["date", "restaurant_uuid"],
}
# Each entry is (child table, join key, parent table).
FOREIGN_KEYS = [
    (TENURES, "restaurant_uuid", "restaurants"),
    (TENURES, "manager_uuid", "managers"),
    ("sales", "restaurant_uuid", "restaurants"),
    (MENUS, "restaurant_uuid", "restaurants"),
]

_RESTAURANT_TYPE_DOMAIN = Domain("restaurant_type", allowed=model.RESTAURANT_TYPES)
_RESTAURANT_KEY_LAYOUT = KeyLayout("restaurant_uuid")


def check_constraints(tx: Transaction) -> None:
    """Raise ConstraintError if a stored cafe table violates a primary key, foreign key or restaurant type constraint."""
    tables = {name: tx.read(name) for name in PRIMARY_KEYS if tx.has(name)}
    violations = {
        f"{name} key": find_primary_key_violations(df, PRIMARY_KEYS[name])
        for name, df in tables.items()
    }
    for child, column, parent in FOREIGN_KEYS:
        if tx.has(child):
            violations[f"{child}.{column}"] = find_foreign_key_violations(
                tx.read(child), column, tables[parent], column
            )
    if "restaurants" in tables:
        violations["restaurant type"] = domain_violations(
            tables["restaurants"], [_RESTAURANT_TYPE_DOMAIN]
        )
    require_no_violations(violations)


def check_written_rows(tx: Transaction, written: Mapping[str, DataFrame]) -> None:
    """Check constraints for only the rows ``written`` to each table, against each other and the stored rows."""

    def read_candidates(name: str, df: DataFrame, key_columns: list[str]) -> DataFrame:
        return KeySet(df.select(key_columns)).candidates(tx, name)

    def find_key_violations(name: str) -> DataFrame:
        key = PRIMARY_KEYS[name]
        amendments_table = name + AMENDMENTS
        # An amendment replaces the stored row with the same key, so it can only conflict within its own batch.
        dfs = (
            [tx.read_written(amendments_table)]
            if tx.has_written(amendments_table)
            else []
        )
        if tx.has_written(name) or not dfs:
            dfs.append(
                KeySet(written[name].select(key)).candidates(
                    tx.without_amendments(name), name
                )
            )
        return union_all(find_primary_key_violations(df, key) for df in dfs)

    def find_orphans(child: str, column: str, parent: str) -> DataFrame:
        return find_foreign_key_violations(
            written[child],
            column,
            read_candidates(parent, written[child], [column]),
            column,
        )

    checks = {f"{name} key": partial(find_key_violations, name) for name in written}
    checks |= {
        f"{fk[0]}.{fk[1]}": partial(find_orphans, *fk)
        for fk in FOREIGN_KEYS
        if fk[0] in written
    }
    if "restaurants" in written:
        checks["restaurant type"] = partial(
            domain_violations, written["restaurants"], [_RESTAURANT_TYPE_DOMAIN]
        )
    require_no_violations(
        dict(zip(checks, run_concurrently(tx.spark, *checks.values())))
    )


def load_restaurants(tx: Transaction, raw_sales: DataFrame) -> DataFrame:
    """Write each cafe's opening report and the restaurant derived from it, and quarantine invalid-type reports."""
    opening_reports, _ = run_concurrently(
        tx.spark,
        lambda: tx.replace(
            "opening_reports",
            model.opening_reports(raw_sales),
            layout=KeyLayout("cafe_name"),
        ),
        lambda: tx.replace(
            "invalid_type_reports", model.invalid_type_reports(raw_sales)
        ),
    )
    restaurants = with_stored_menu_lists(
        tx, model.restaurants_opened_by(opening_reports)
    )
    return tx.replace("restaurants", restaurants, layout=_RESTAURANT_KEY_LAYOUT)


def with_stored_menu_lists(snapshot: Snapshot, restaurants: DataFrame) -> DataFrame:
    """Copy the stored ``menu`` arrays onto the new restaurant rows, if the stored table has that column."""
    if (
        snapshot.has("restaurants")
        and "menu" in snapshot.tables["restaurants"].schema.names
    ):
        stored = read_rows_by_keys(
            snapshot, "restaurants", restaurants.select("restaurant_uuid")
        )
        return menus.with_menu_lists(restaurants, stored)
    return restaurants


def load_menus(tx: Transaction, raw_menu: DataFrame) -> DataFrame:
    """Write each valid menu document with the key of its stored restaurant, and quarantine the rest."""
    rejected = tx.replace_with_sound(
        MENUS, menus.validate_documents(raw_menu, tx.read("restaurants")), "reason"
    )
    tx.replace("rejected_menus", rejected.drop("restaurant_uuid"))
    return tx.read(MENUS)


def load_managers(tx: Transaction, raw_sales: DataFrame) -> DataFrame:
    """Write all managers, regardless of which cafe they reported for."""
    return tx.replace(
        "managers", model.extract_managers(raw_sales), layout=KeyLayout("manager_uuid")
    )


def load_tenures(tx: Transaction, raw_sales: DataFrame) -> DataFrame:
    """Write the manager tenures for the stored restaurants."""
    tenures = model.of_restaurants(model.tenures_in(raw_sales), tx.read("restaurants"))
    return tx.replace(TENURES, tenures, layout=_RESTAURANT_KEY_LAYOUT)


def load_sales(tx: Transaction, raw_sales: DataFrame) -> DataFrame:
    """Write the sales for the stored restaurants, and quarantine all other reports.

    This also resets the merge history, so previously merged batches can be merged again.
    """
    for metadata_key in (MERGED_BATCHES, ACCOUNTED_BATCHES):
        tx.marks.pop(metadata_key, None)
    tx.tables.pop(ACCOUNTS, None)
    classified = stage(
        model.classify_incomplete_reports(raw_sales, tx.read("restaurants"))
    )
    duplicates = tx.replace_with_sound(
        "sales", model.ranked_sales(raw_sales, classified), "surplus"
    )
    duplicate_reports = duplicates.select(
        "surplus.*", F.lit(model.SURPLUS_REPORT).alias("reason")
    )
    tx.replace_all(
        {
            "rejected_reports": classified.where("reason IS NOT NULL").unionByName(
                duplicate_reports
            ),
            "held_reports": classified.where(
                F.col("reason") == model.UNKNOWN_RESTAURANT
            ).drop("reason"),
        }
    )
    return tx.read("sales")


def load_in_full(
    warehouse: Warehouse,
    raw_sales: DataFrame,
    raw_menu: DataFrame,
    districts: DataFrame,
) -> None:
    """Rebuild all tables, quarantines and materialised reports, check constraints, and commit them as one version."""

    def load_menus_and_refresh_reports() -> None:
        load_menus(tx, raw_menu)
        store_restaurant_reports(tx, districts)

    with warehouse.transaction() as tx:
        # Drop the old table, as its stale menu arrays would be inconsistent with the new documents.
        tx.tables.pop("restaurants", None)
        _load_dimensions(tx, raw_sales)
        run_concurrently(
            tx.spark, lambda: _load_facts(tx, raw_sales), load_menus_and_refresh_reports
        )
        check_constraints(tx)


def load_reports(warehouse: Warehouse, raw_sales: DataFrame) -> None:
    """Run the steps of ``load_in_full`` that depend only on the daily reports."""
    with warehouse.transaction() as tx:
        _load_dimensions(tx, raw_sales)
        _load_facts(tx, raw_sales)
        check_constraints(tx)


def _load_dimensions(tx: Transaction, raw_sales: DataFrame) -> None:
    run_concurrently(
        tx.spark,
        lambda: load_restaurants(tx, raw_sales),
        lambda: load_managers(tx, raw_sales),
    )


def _load_facts(tx: Transaction, raw_sales: DataFrame) -> None:
    run_concurrently(
        tx.spark, lambda: load_sales(tx, raw_sales), lambda: load_tenures(tx, raw_sales)
    )
    store_fact_reports(tx)


def store_restaurant_reports(tx: Transaction, districts: DataFrame) -> None:
    """Refresh the materialised reports on restaurant locations and, if menus are stored, on their menus."""
    restaurants = tx.read("restaurants")

    def refresh_menu_reports() -> None:
        documents = menus.of_restaurants(tx.read(MENUS), restaurants)
        run_concurrently(
            tx.spark,
            lambda: tx.replace(
                "largest_menu_category", menus.top_by_category_size(documents)
            ),
            lambda: tx.replace("priciest_dish", menus.priciest_dishes(documents)),
        )

    run_concurrently(
        tx.spark,
        lambda: tx.replace("closest_pair", geography.closest_restaurants(restaurants)),
        lambda: tx.replace(
            "district_extremes", geography.extreme_districts(districts, restaurants)
        ),
        *([refresh_menu_reports] if tx.has(MENUS) else []),
    )


def store_fact_reports(tx: Transaction) -> None:
    """Refresh the materialised reports on sales and tenures, and register the ranking by average check as a view."""
    restaurants = tx.read("restaurants")
    tx.replace_all(
        {
            YEARLY_CHANGES: reports.yearly_check_changes(tx.read("sales"), restaurants),
            "manager_turnover": reports.highest_turnover(tx.read(TENURES), restaurants),
        }
    )
    tx.views[TOP_RESTAURANTS_VIEW] = reports.top_by_avg_check_query()
    tx.marks[REPORTS_VERSION] = tx.version + 1


def restaurant_summary(snapshot: Snapshot) -> DataFrame:
    """Return one row per stored restaurant, with its menu, manager and sales aggregates."""
    tenures = snapshot.read(TENURES).join(
        snapshot.read("managers"), "manager_uuid", "left_semi"
    )
    manager_counts = tenures.groupBy("restaurant_uuid").agg(
        F.count("*").alias("n_managers")
    )
    sales_stats = (
        snapshot.read("sales")
        .groupBy("restaurant_uuid")
        .agg(
            F.count("*").alias("n_sales"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("avg_check").alias("check_total"),
        )
    )
    menu_counts = (
        snapshot.read(MENUS)
        .groupBy("restaurant_uuid")
        .agg(F.count("*").alias("n_menus"))
    )
    count_columns = ["n_menus", "n_managers", "n_sales"]
    return (
        snapshot.read("restaurants")
        .join(menu_counts, "restaurant_uuid", "left")
        .join(manager_counts, "restaurant_uuid", "left")
        .join(sales_stats, "restaurant_uuid", "left")
        .select(
            "name",
            "restaurant_uuid",
            "restaurant_type",
            *count_columns,
            "first_date",
            "last_date",
            "check_total",
        )
        .fillna(0, count_columns)
    )
