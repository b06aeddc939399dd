"""Entry points that write to payroll tables. Each creates a new warehouse if ``warehouse_dir`` is omitted.

The tables in ``data_dir`` provide the initial state. A table stored in the warehouse takes precedence.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.payroll import indexing, projects, rates, reports, steps
from tillworks.plans.concurrency import run_concurrently
from tillworks.sources.tables import load_table, load_tables
from tillworks.sources.warehouse import Snapshot, Transaction, Warehouse


def update_employees_rate(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    min_rate: int = rates.MIN_RATE,
) -> DataFrame:
    """Apply the logged batches of percentage changes in order, and return each employee's old and new rate."""
    with _open_transaction(spark, data_dir, warehouse_dir, "employees") as tx:
        steps.init_history(tx)
        steps.change_rates(tx, load_table(spark, data_dir, "call_log"), min_rate)
    first_rate = F.min_by("old_rate", F.struct(*rates.CHANGE_ORDER)).alias("first_rate")
    n_changes = F.count_if(F.isnull("reason")).alias("n_changes")
    change_summary = (
        tx.read("rate_changes").groupBy("employee_id").agg(first_rate, n_changes)
    )
    employees = tx.read("employees").withColumnRenamed("id", "employee_id")
    old_rate = (
        F.coalesce("first_rate", "rate")
        .cast(employees.schema["rate"].dataType)
        .alias("old_rate")
    )
    joined = employees.join(change_summary, "employee_id", "left")
    return joined.select("employee_id", old_rate, "rate", "n_changes").fillna(
        0, "n_changes"
    )


def indexing_salary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    percent: int = indexing.PERCENT,
    effective_date: date = reports.PERIOD_START,
) -> DataFrame:
    """Apply indexation to all rates, with a larger raise for those below the mean. Idempotent per effective date."""
    with _open_transaction(spark, data_dir, warehouse_dir, "employees") as tx:
        steps.init_history(tx)
        return steps.index_rates(tx, effective_date, percent)


def upsert_employees(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the logged hires and rate settings into the employees table, and return the action taken per row."""
    with _open_transaction(spark, data_dir, warehouse_dir, "employees") as tx:
        return steps.set_rates(
            tx, load_table(spark, data_dir, "call_log")
        ).withColumnRenamed("id", "employee_id")


def seed_rate_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize the rate history from the current rates, as the first rate change would, and return it."""
    with _open_transaction(spark, data_dir, warehouse_dir, "employees") as tx:
        steps.init_history(tx)
    return _read_rate_versions(tx)


def employee_rate_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize the rate history if needed, apply the logged hires and rate settings, and return the history."""
    with _open_transaction(spark, data_dir, warehouse_dir, "employees") as tx:
        steps.set_rates(tx, load_table(spark, data_dir, "call_log"))
    return _read_rate_versions(tx)


def capture_rate_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize the rate history if needed, apply the logged percentage changes, and return the history."""
    with _open_transaction(spark, data_dir, warehouse_dir, "employees") as tx:
        steps.init_history(tx)
        steps.change_rates(tx, load_table(spark, data_dir, "call_log"))
    return _read_rate_versions(tx)


def payroll_rate_replay(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    indexing_date: date = reports.PERIOD_END + timedelta(1),
    percent: int = indexing.PERCENT,
) -> DataFrame:
    """Replay hires, rate settings and percentage changes in call order, then apply indexation to all rates.

    Return the rate history with the cause of each change.
    """
    with _open_transaction(spark, data_dir, warehouse_dir, "employees") as tx:
        steps.replay_rates(tx, load_table(spark, data_dir, "call_log"))
        steps.index_rates(tx, indexing_date, percent)
    return tx.read(steps.HISTORY_TABLE).select(
        "employee_id", "version", "cause", "old_rate", "rate", "from_date"
    )


def close_project(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Close the requested projects, pay their bonuses, and return the outcome of each request."""
    snapshot = _close_projects(spark, data_dir, warehouse_dir)
    project_states = snapshot.read("projects").selectExpr(
        "id AS project_id", "is_active"
    )
    outcomes = snapshot.read("project_closures").join(
        project_states, "project_id", "left"
    )
    return outcomes.select("call_id", "project_id", "outcome", "is_active")


def project_bonus(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Close the requested projects, and return the unused hours awarded to each team member as a bonus."""
    return _close_projects(spark, data_dir, warehouse_dir).read("project_bonuses")


def log_work(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate submitted work entries, append the valid ones to the work logs, and return each entry's outcome."""
    with _open_transaction(
        spark, data_dir, warehouse_dir, "projects", "work_logs"
    ) as tx:
        steps.log_work(tx, load_table(spark, data_dir, "call_log"))
    return tx.read("work_entries").drop("called_at")


def payroll_call_replay(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay work entries and project closures in call order, and return a summary of each project."""
    with _open_transaction(
        spark, data_dir, warehouse_dir, "projects", "work_logs"
    ) as tx:
        steps.replay_calls(tx, load_table(spark, data_dir, "call_log"))
    return projects.summarize_project_activity(
        tx.read("projects"),
        tx.read("work_logs"),
        tx.read("project_closures").where("outcome = 'closed'"),
        tx.read("work_entries"),
        tx.read("project_bonuses"),
    )


def pay_month_salary(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = reports.PERIOD_START,
    end: date = reports.PERIOD_END,
) -> DataFrame:
    """Record a period's salaries and mark their hours as paid to exclude them from later salary sheets."""
    with _open_transaction(
        spark, data_dir, warehouse_dir, "employees", "work_logs"
    ) as tx:
        steps.pay_salaries(tx, start, end)
    return tx.read("payouts").where(
        (F.col("period_start") == start) & (F.col("period_end") == end)
    )


def payroll_month_end_run(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    start: date = reports.PERIOD_START,
    end: date = reports.PERIOD_END,
    percent: int = indexing.PERCENT,
) -> DataFrame:
    """Run month-end payroll from rate changes to the salary sheet, committing all tables in one transaction.

    Closures are applied before work entries, so a project closed in this run rejects all of the run's entries.
    If this run initializes the rate history, the history starts from the indexed rates.
    """
    call_log = load_table(spark, data_dir, "call_log")

    def process_rates(tx: Transaction) -> None:
        steps.change_rates(tx, call_log)
        steps.index_rates(tx, start, percent)
        steps.set_rates(tx, call_log)

    def process_hours(tx: Transaction) -> None:
        steps.close_projects(tx, call_log)
        steps.log_work(tx, call_log)

    with _open_transaction(
        spark, data_dir, warehouse_dir, "employees", "projects", "work_logs"
    ) as tx:
        # Safe to run concurrently: the only shared table is the quarantine, and both branches only append to it.
        run_concurrently(spark, lambda: process_rates(tx), lambda: process_hours(tx))
        employees = tx.read("employees")
        work_logs = tx.read("work_logs")
        tx.replace_all(
            {
                "salary_sheet": reports.compute_salaries(
                    work_logs, employees, start, end
                ),
                "best_project_workers": reports.get_top_workers(work_logs, employees),
            }
        )
    version_counts = (
        tx.read(steps.HISTORY_TABLE)
        .groupBy("employee_id")
        .agg(F.count("*").alias("n_history_rows"))
    )
    return (
        employees.selectExpr("id AS employee_id", "name AS employee_name", "rate")
        .join(version_counts, "employee_id", "left")
        .join(tx.read("salary_sheet").drop("employee_name"), "employee_id", "left")
        .fillna(0, "n_history_rows")
    )


def _open_transaction(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, *opening_tables: str
) -> AbstractContextManager[Transaction]:
    seeds = load_tables(spark, data_dir, *opening_tables)
    if "work_logs" in seeds:
        seeds["work_logs"] = steps.with_work_month(seeds["work_logs"])
    return Warehouse(spark, warehouse_dir).transaction(seeds)


def _read_rate_versions(snapshot: Snapshot) -> DataFrame:
    rate = F.col("rate").cast(snapshot.read("employees").schema["rate"].dataType)
    return snapshot.read(steps.HISTORY_TABLE).select(
        "id", "employee_id", "version", rate, "from_date"
    )


def _close_projects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Snapshot:
    with _open_transaction(
        spark, data_dir, warehouse_dir, "projects", "work_logs"
    ) as tx:
        steps.close_projects(tx, load_table(spark, data_dir, "call_log"))
    return tx
