"""Entry points that write cafe tables. Each creates a new warehouse if ``warehouse_dir`` is omitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.cafe import accounts, loading, menus, merging, model, refreshing, reports
from tillworks.cafe.tables import CafeTables
from tillworks.plans.concurrency import run_concurrently
from tillworks.sources.tables import load_table, load_tables
from tillworks.sources.warehouse import Warehouse


def cafe_warehouse_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the whole cafe warehouse from raw reports and menus, and summarise it per restaurant."""
    warehouse = Warehouse(spark, warehouse_dir)
    loading.load_in_full(
        warehouse, **load_tables(spark, data_dir, "raw_sales", "raw_menu", "districts")
    )
    return loading.restaurant_summary(warehouse.snapshot())


def merge_report_batch(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str,
    batch_id: str,
    with_account: bool = False,
) -> DataFrame:
    """Merge a batch of raw reports into the warehouse, and summarise the warehouse per restaurant and year."""
    warehouse = Warehouse(spark, warehouse_dir)
    merging.merge_batch(
        warehouse,
        batch_id,
        load_table(spark, data_dir, "raw_sales"),
        with_account=with_account,
    )
    return merging.yearly_summary(warehouse.snapshot())


def read_merge_accounts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each cafe's counts of loaded, held and quarantined reports as of every reconciled batch."""
    return accounts.read_reconciliations(Warehouse(spark, warehouse_dir).snapshot())


def refresh_cafe_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str
) -> DataFrame:
    """Refresh the materialised reports to include newly merged batches, and return the top restaurants."""
    districts = load_table(spark, data_dir, "districts")
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        run_concurrently(
            spark,
            lambda: loading.store_restaurant_reports(tx, districts),
            lambda: loading.store_fact_reports(tx),
        )
    return tx.read(loading.TOP_RESTAURANTS_VIEW)


def refresh_yearly_changes(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Refresh the yearly snapshot after merges, and return a before/after comparison of its rows and the ranking."""
    return refreshing.refresh_and_compare(Warehouse(spark, warehouse_dir))


def build_restaurants(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the restaurant dimension: one row per cafe name, with the type and location of its first valid report."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        restaurants = loading.load_restaurants(
            tx, load_table(spark, data_dir, "raw_sales")
        )
        loading.check_constraints(tx)
    return restaurants.drop("menu")


def build_managers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the manager dimension: one row per name and phone."""
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        managers = loading.load_managers(tx, load_table(spark, data_dir, "raw_sales"))
        loading.check_constraints(tx)
    return managers


def build_manager_tenures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each manager's first and last report date per restaurant, along with both dimension tables."""
    raw_sales = load_table(spark, data_dir, "raw_sales")
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        restaurants, managers = run_concurrently(
            spark,
            lambda: loading.load_restaurants(tx, raw_sales),
            lambda: loading.load_managers(tx, raw_sales),
        )
        tenures = loading.load_tenures(tx, raw_sales)
        loading.check_constraints(tx)
    detail_columns = [
        "restaurant_name",
        F.col("name").alias("manager_name"),
        F.col("phone").alias("manager_phone"),
    ]
    joined = model.with_restaurant_details(tenures, restaurants).join(
        managers, "manager_uuid"
    )
    return joined.select(
        "restaurant_uuid", "manager_uuid", *detail_columns, "start_date", "end_date"
    )


def build_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one sale per restaurant and day, and quarantine the reports that would violate that key."""
    raw_sales = load_table(spark, data_dir, "raw_sales")
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        restaurants = loading.load_restaurants(tx, raw_sales)
        sales = loading.load_sales(tx, raw_sales)
        loading.check_constraints(tx)
    return model.with_restaurant_details(sales, restaurants).select(
        "date", "restaurant_uuid", "restaurant_name", "avg_check", "n_reports"
    )


def attach_menus(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add an array of menu documents to each stored restaurant, and quarantine invalid documents.

    If the restaurants table does not exist, it is first loaded from the raw reports.
    """
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        if not tx.has("restaurants"):
            loading.load_restaurants(tx, load_table(spark, data_dir, "raw_sales"))
        documents = loading.load_menus(tx, load_table(spark, data_dir, "raw_menu"))
        restaurants_with_menus = menus.with_menus(tx.read("restaurants"), documents)
        restaurants = tx.replace(
            "restaurants", restaurants_with_menus, layout=tx.layout("restaurants")
        )
        loading.check_constraints(tx)
    return restaurants.select(
        "name", "restaurant_type", "menu", F.size("menu").alias("n_menus")
    )


def yearly_avg_check_changes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    excluded_year: int = reports.EXCLUDED_YEAR,
) -> DataFrame:
    """Refresh the stored snapshot of yearly average checks and their year-over-year change."""
    tables = CafeTables(spark, data_dir, warehouse_dir)
    changes = reports.yearly_check_changes(
        tables.sales, tables.restaurants, excluded_year
    )
    with Warehouse(spark, warehouse_dir).transaction() as tx:
        stored = tx.replace(loading.YEARLY_CHANGES, changes)
    return stored.orderBy("restaurant_name", "year")
