"""Read-only entry points for payroll reports.

If ``warehouse_dir`` is given, tables stored there take precedence over those in ``data_dir``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.payroll import indexing, reports
from tillworks.sources.calls import filter_procedure_calls
from tillworks.sources.tables import load_table, load_tables, filter_by_values
from tillworks.sources.warehouse import Warehouse


def calculate_month_salary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = reports.PERIOD_START,
    end: date = reports.PERIOD_END,
) -> DataFrame:
    """Return each employee's pay for a period's unpaid, unflagged hours, including overtime, sorted by name."""
    tables = _current(spark, data_dir, warehouse_dir, "work_logs", "employees")
    return reports.compute_salaries(**tables, start=start, end=end).orderBy(
        F.asc_nulls_last("employee_name")
    )


def best_project_workers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    n: int = 3,
    project_id: str | None = None,
) -> DataFrame:
    """Return the top ``n`` employees by logged hours for each project, optionally filtered to ``project_id``."""
    tables = _current(spark, data_dir, warehouse_dir, "work_logs", "employees")
    return reports.get_top_workers(
        filter_by_values(tables["work_logs"], project_id=project_id),
        tables["employees"],
        n,
    )


def salary_at_historical_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pay for unpaid hours at the rate in effect on each work date with pay at the latest rate."""
    settings = filter_procedure_calls(
        load_table(spark, data_dir, "call_log"), "set_rate", "employee_id", "rate"
    )
    tables = load_tables(spark, data_dir, "work_logs", "employees")
    return reports.compute_pay_at_historical_rates(**tables, settings=settings)


def project_budget_burn(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each project's hours and labour cost against its estimate, and the date it exceeded the estimate."""
    return reports.compute_budget_burn(
        **_current(spark, data_dir, warehouse_dir, "projects", "work_logs", "employees")
    )


def indexing_salary_rounds(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    percent: int = indexing.PERCENT,
) -> DataFrame:
    """Return the number of indexation rounds needed to double the mean rate, and each employee's final rate."""
    return indexing.index_until_doubled(
        **_current(spark, data_dir, warehouse_dir, "employees"), percent=percent
    )


def _current(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *names: str
) -> dict[str, DataFrame]:
    seeds = load_tables(spark, data_dir, *names)
    if warehouse_dir is None:
        return seeds
    snapshot = Warehouse(spark, warehouse_dir).snapshot(seeds=seeds)
    return {name: snapshot.read(name) for name in names}
