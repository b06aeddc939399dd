"""Reports on average checks and managers. Each aggregates by key before joining restaurant names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.cafe.model import RESTAURANT_TYPES, with_restaurant_details
from tillworks.functions.arithmetic import percentage, ratio

# The year excluded from year-over-year comparisons.
EXCLUDED_YEAR = 2023


def top_by_avg_check(sales: DataFrame, restaurants: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` restaurants of each type by unrounded average check, nulls first."""
    return sales.sparkSession.sql(
        top_by_avg_check_query(n), sales=sales, restaurants=restaurants
    )


def top_by_avg_check_query(n: int = 3) -> str:
    """Build the ranking SQL over ``{sales}`` and ``{restaurants}``, which can be stored as a warehouse view."""
    # These casts make Spark divide to 17 decimal places, enough to distinguish any two different averages.
    # The LIMIT drops no rows. It gives Spark a bound on the row count, so the sort avoids a shuffle.
    return f"""
        WITH means AS (
            SELECT restaurant_uuid,
                   try_divide(CAST(sum(avg_check) AS decimal(20,2)), CAST(count(avg_check) AS decimal(14,0))) AS mean
            FROM {{sales}} GROUP BY restaurant_uuid
        ), ranked AS (
            SELECT name AS restaurant_name, restaurant_type,
                   row_number() OVER (PARTITION BY restaurant_type ORDER BY mean DESC NULLS FIRST, name) AS place,
                   CAST(mean AS decimal(12,2)) AS avg_check
            FROM means JOIN {{restaurants}} USING (restaurant_uuid)
        )
        SELECT * FROM ranked WHERE place <= {n:d}
        ORDER BY array_position(array{RESTAURANT_TYPES}, restaurant_type), place
        LIMIT {n * len(RESTAURANT_TYPES):d}"""


def yearly_totals(sales: DataFrame, excluded_year: int | None = None) -> DataFrame:
    """Aggregate by restaurant and year: ``n_sales``, plus ``check_total`` and ``n_checks`` over non-null checks."""
    if excluded_year is not None:
        # Filter on a date range to allow predicate pushdown.
        sales = sales.where(
            ~F.col("date").between(
                date(excluded_year, 1, 1), date(excluded_year, 12, 31)
            )
        )
    return sales.groupBy("restaurant_uuid", F.year("date").alias("year")).agg(
        F.count("*").alias("n_sales"),
        F.sum("avg_check").alias("check_total"),
        F.count("avg_check").alias("n_checks"),
    )


def yearly_check_changes(
    sales: DataFrame, restaurants: DataFrame, excluded_year: int | None = EXCLUDED_YEAR
) -> DataFrame:
    """Return each year's average check and its change from the previous year with data, using rounded averages."""
    check = F.col("avg_check")
    prev_check = F.col("prev_year_avg_check")
    yearly_checks = (
        yearly_totals(sales, excluded_year)
        .select(
            "restaurant_uuid",
            "year",
            ratio(F.col("check_total"), F.col("n_checks")).alias("avg_check"),
        )
        .withColumn(
            "prev_year_avg_check",
            F.lag(check).over(Window.partitionBy("restaurant_uuid").orderBy("year")),
        )
    )
    pct_change = percentage(check - prev_check, prev_check, "decimal(18,2)").alias(
        "avg_check_change_percentage"
    )
    return with_restaurant_details(yearly_checks, restaurants).select(
        "year", "restaurant_name", "restaurant_type", check, prev_check, pct_change
    )


def highest_turnover(
    tenures: DataFrame, restaurants: DataFrame, n: int = 3
) -> DataFrame:
    """Return the ``n`` restaurants with the most distinct managers."""
    manager_counts = tenures.groupBy("restaurant_uuid").agg(
        F.count("*").alias("manager_changes")
    )
    turnover = with_restaurant_details(manager_counts, restaurants).select(
        "restaurant_name", "manager_changes"
    )
    return turnover.orderBy(F.desc("manager_changes"), "restaurant_name").limit(n)


def compute_manager_stints(reports: DataFrame) -> DataFrame:
    """Group each cafe's report dates into consecutive runs under one manager (gaps and islands).

    If a day has several managers, the smallest (name, phone) pair is used. Reports are first reduced to one
    row per cafe and day, so each window partition is bounded by the number of days.
    """
    daily_managers = (
        reports.select("cafe_name", "report_date", "manager", "manager_phone")
        .dropna()
        .groupBy("cafe_name", "report_date")
        .agg(F.min(F.struct("manager", "manager_phone")).alias("in_charge"))
    )
    window = Window.partitionBy("cafe_name").orderBy("report_date")
    return (
        daily_managers.withColumn(
            "handover", ~F.col("in_charge").eqNullSafe(F.lag("in_charge").over(window))
        )
        .withColumn("stint_no", F.count_if("handover").over(window).cast("int"))
        .groupBy(
            "cafe_name", "stint_no", "in_charge.manager", "in_charge.manager_phone"
        )
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
            F.count("*").alias("n_days"),
        )
    )


def check_trends(
    sales: DataFrame, restaurants: DataFrame, forecast_date: date
) -> DataFrame:
    """Fit a least-squares line to each restaurant's daily checks and evaluate it at ``forecast_date``."""
    # Measure days relative to the forecast date so that the intercept is the forecast.
    check = F.col("avg_check")
    day_offset = F.datediff("date", F.lit(forecast_date))
    trends = (
        sales.where(check.isNotNull())
        .groupBy("restaurant_uuid")
        .agg(
            F.count("*").alias("n_days"),
            (F.regr_slope(check, day_offset) * 365).alias("yearly_change"),
            F.regr_intercept(check, day_offset).alias("forecast_check"),
        )
        .where(F.col("n_days") >= 2)
    )
    return with_restaurant_details(trends, restaurants).select(
        "restaurant_name", "n_days", "yearly_change", "forecast_check"
    )
