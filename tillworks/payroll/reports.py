"""Payroll and project reports. Work logs are aggregated before joins to avoid skew on project or employee keys."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import or_zero
from tillworks.functions.dates import day_of
from tillworks.operators.ranking import top_per_group
from tillworks.payroll.history import OPENING_DATE
from tillworks.sources.calls import CALL_ORDER_COLUMNS

# Hours per pay period paid at the base rate, and the rate multiplier for overtime.
REGULAR_HOURS = 160
OVERTIME_FACTOR = Decimal("1.25")

# Default pay period for the entry points.
PERIOD_START = date(2023, 10, 1)
PERIOD_END = date(2023, 10, 31)


def is_owed() -> Column:
    """Return a predicate for work logs that are unpaid and not flagged for review. Null flags don't match."""
    return (F.col("required_review") == F.lit(False)) & (
        F.col("is_paid") == F.lit(False)
    )


def compute_salaries(
    work_logs: DataFrame, employees: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each employee's pay, including overtime, for hours owed from ``start`` to ``end`` inclusive."""
    hours = F.col("worked_hours")
    return _sum_owed_hours(work_logs, employees, start, end).select(
        "employee_id", "employee_name", hours, _salary(hours)
    )


def compute_incremental_salaries(
    work_logs: DataFrame,
    employees: DataFrame,
    prior_payouts: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Like ``compute_salaries``, but count hours from the period's prior payouts toward the overtime threshold."""
    hours = F.col("worked_hours")
    prior_hours = or_zero("earlier_hours")
    paid_hours = prior_payouts.groupBy("employee_id").agg(
        F.sum(hours).alias("earlier_hours")
    )
    owed_hours = _sum_owed_hours(work_logs, employees, start, end).join(
        paid_hours, "employee_id", "left"
    )
    return owed_hours.select(
        "employee_id", "employee_name", hours, _salary(hours, prior_hours)
    )


def _salary(hours: Column, prior_hours: Column | int = 0) -> Column:
    """Return the pay for ``hours``, given ``prior_hours`` already paid in the same period."""
    overtime = F.greatest(hours + prior_hours, F.lit(REGULAR_HOURS)) - F.greatest(
        F.lit(prior_hours), F.lit(REGULAR_HOURS)
    )
    return (
        ((hours + overtime * F.lit(OVERTIME_FACTOR - 1)) * F.col("rate"))
        .cast("decimal(28,2)")
        .alias("salary")
    )


def _sum_owed_hours(
    work_logs: DataFrame, employees: DataFrame, start: date, end: date
) -> DataFrame:
    return (
        work_logs.where(is_owed() & F.col("work_date").between(start, end))
        .groupBy("employee_id")
        .agg(F.sum("work_hours").alias("worked_hours"))
        .join(_select_employee_rates(employees), "employee_id")
    )


def get_top_workers(
    work_logs: DataFrame, employees: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top ``n`` employees by hours per project. Employees with the same name are grouped together."""
    total_hours = F.sum("work_hours").alias("work_hours")
    hours_by_name = (
        work_logs.where("project_id IS NOT NULL")
        .groupBy("project_id", "employee_id")
        .agg(total_hours)
        .join(_select_employee_rates(employees), "employee_id")
        .groupBy("project_id", "employee_name")
        .agg(total_hours)
    )
    order_by = [F.desc_nulls_first("work_hours"), F.asc_nulls_last("employee_name")]
    top_workers = top_per_group(hours_by_name, ["project_id"], order_by, n)
    return top_workers.select(
        "project_id",
        "place",
        "employee_name",
        F.col("work_hours").alias("total_work_hours"),
    )


def compute_pay_at_historical_rates(
    work_logs: DataFrame, employees: DataFrame, settings: DataFrame
) -> DataFrame:
    """Compute monthly pay for hours owed at each day's effective rate and at the latest rate, with no overtime premium.

    Hours and rate settings are each aggregated to one row per employee and day, then unioned into one timeline.
    This avoids a range join, and the number of calendar days bounds each employee's window partition.
    """
    day = F.col("day")
    daily_rate_settings = (
        settings.where("rate IS NOT NULL")
        .groupBy("employee_id", day_of("called_at").alias("day"))
        .agg(F.max_by("rate", F.struct(*CALL_ORDER_COLUMNS)).alias("set_rate"))
    )
    daily_hours = (
        work_logs.where(is_owed() & F.col("work_date").isNotNull())
        .groupBy("employee_id", F.col("work_date").alias("day"))
        .agg(F.sum("work_hours").alias("hours"))
    )
    timeline = (
        daily_hours.unionByName(daily_rate_settings, allowMissingColumns=True)
        .unionByName(
            employees.selectExpr("id AS employee_id", "rate AS opening_rate"),
            allowMissingColumns=True,
        )
        .where("employee_id IS NOT NULL")
    )
    running_window = Window.partitionBy("employee_id").orderBy(day)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_set_rate = F.last("set_rate", ignorenulls=True)
    opening_rate = F.max("opening_rate").over(full_window)
    rate_columns = {
        "rate": F.coalesce(
            last_set_rate.over(running_window),
            F.when(day >= OPENING_DATE, opening_rate),
        ),
        "latest_rate": F.coalesce(last_set_rate.over(full_window), opening_rate),
    }
    hours = F.col("hours")
    return (
        timeline.withColumns(rate_columns)
        .where("hours IS NOT NULL AND rate IS NOT NULL")
        .groupBy("employee_id", F.trunc(day, "month").alias("month_start"))
        .agg(
            F.sum(hours).alias("worked_hours"),
            F.sum(hours * F.col("rate")).alias("historical_pay"),
            F.sum(hours * F.col("latest_rate")).alias("latest_rate_pay"),
        )
    )


def compute_budget_burn(
    projects: DataFrame, work_logs: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute each project's hours, labour cost, team size and the first date its hours exceeded the estimate."""
    estimates = projects.select(F.col("id").alias("project_id"), "estimated_time")
    hours = or_zero(F.sum("work_hours")).alias("hours")
    totals = (
        work_logs.groupBy("project_id", "employee_id")
        .agg(hours)
        .join(_select_employee_rates(employees), "employee_id", "left")
        .groupBy("project_id")
        .agg(
            F.sum("hours").alias("logged_hours"),
            F.sum(F.col("hours") * F.col("rate")).alias("labour_cost"),
            F.count("employee_id").alias("team_size"),
        )
    )
    overruns = (
        work_logs.where("work_date IS NOT NULL")
        .groupBy("project_id", "work_date")
        .agg(hours)
        .withColumn(
            "so_far",
            F.sum("hours").over(Window.partitionBy("project_id").orderBy("work_date")),
        )
        .join(estimates, "project_id")
        .where("so_far > estimated_time")
        .groupBy("project_id")
        .agg(F.min("work_date").alias("overrun_date"))
    )
    joined = estimates.join(totals, "project_id", "left").join(
        overruns, "project_id", "left"
    )
    return joined.fillna(0, ["logged_hours", "labour_cost", "team_size"])


def _select_employee_rates(employees: DataFrame) -> DataFrame:
    return employees.selectExpr("id AS employee_id", "name AS employee_name", "rate")
