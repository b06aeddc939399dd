"""Entry points for read-only cafe queries.

Queries read the raw tables by default. If ``warehouse_dir`` is given, its tables are used where available.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.cafe import geography, loading, menus, reports
from tillworks.cafe.tables import CafeTables
from tillworks.sources.tables import load_table


def top_restaurants_by_avg_check(
    spark: SparkSession, data_dir: str, n: int = 3, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top restaurants of each type by average check, and register a temp view of the same name."""
    tables = CafeTables(spark, data_dir, warehouse_dir)
    ranking = reports.top_by_avg_check(tables.sales, tables.restaurants, n)
    ranking.createOrReplaceTempView(loading.TOP_RESTAURANTS_VIEW)
    return ranking


def manager_turnover(
    spark: SparkSession, data_dir: str, n: int = 3, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the restaurants that have had the most managers."""
    tables = CafeTables(spark, data_dir, warehouse_dir)
    return reports.highest_turnover(tables.tenures, tables.restaurants, n)


def manager_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each cafe's history into continuous periods under one manager, showing every change of manager."""
    return reports.compute_manager_stints(load_table(spark, data_dir, "raw_sales"))


def avg_check_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_date: date = date(2024, 12, 31),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the linear trend of each restaurant's average check and its forecast for a given date."""
    tables = CafeTables(spark, data_dir, warehouse_dir)
    return reports.check_trends(tables.sales, tables.restaurants, forecast_date)


def flatten_menu(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten the JSON menus into rows of restaurant, category, dish and price."""
    return menus.menu_entries(CafeTables(spark, data_dir, warehouse_dir).documents)


def largest_menu_category(
    spark: SparkSession,
    data_dir: str,
    restaurant_type: str = menus.PIZZERIA,
    category: str = menus.PIZZA,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the restaurants with the most dishes in a category, including ties (default: pizzas in pizzerias)."""
    return menus.top_by_category_size(
        CafeTables(spark, data_dir, warehouse_dir).documents, restaurant_type, category
    )


def priciest_dish(
    spark: SparkSession,
    data_dir: str,
    restaurant_type: str = menus.PIZZERIA,
    category: str = menus.PIZZA,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each restaurant's most expensive dish in a category (default: pizzas in pizzerias)."""
    return menus.priciest_dishes(
        CafeTables(spark, data_dir, warehouse_dir).documents, restaurant_type, category
    )


def closest_pair(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the closest pair of restaurants of the same type."""
    return geography.closest_restaurants(
        CafeTables(spark, data_dir, warehouse_dir).restaurants
    )


def nearest_competitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each restaurant's nearest neighbour of the same type."""
    return geography.nearest_competitors(
        CafeTables(spark, data_dir, warehouse_dir).restaurants
    )


def restaurant_clusters(
    spark: SparkSession,
    data_dir: str,
    metres: float = 150.0,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Cluster nearby restaurants into connected components, such as streets and food courts."""
    return geography.cluster_restaurants(
        CafeTables(spark, data_dir, warehouse_dir).restaurants, metres
    )


def district_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the restaurants in each district."""
    tables = CafeTables(spark, data_dir, warehouse_dir)
    return geography.restaurants_per_district(tables.districts, tables.restaurants)


def district_extremes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the districts with the most and the fewest restaurants."""
    tables = CafeTables(spark, data_dir, warehouse_dir)
    return geography.extreme_districts(tables.districts, tables.restaurants)


def district_yearly_checks(
    spark: SparkSession,
    data_dir: str,
    excluded_year: int = reports.EXCLUDED_YEAR,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the yearly average check of the restaurants in each district."""
    tables = CafeTables(spark, data_dir, warehouse_dir)
    return geography.yearly_checks_per_district(
        tables.districts, tables.restaurants, tables.sales, excluded_year
    )
