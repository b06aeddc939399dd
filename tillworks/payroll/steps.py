"""Payroll procedures implemented as transaction steps, composed by batch and streaming jobs.

Each step takes the full call log, skips calls already recorded in its journal table, and writes the
journal first. Table updates and ``rejected_calls`` are then derived from the persisted journal.
Steps read and write only the employees, projects, history and work logs that their calls reference.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import UNDATED, timestamp_literal
from tillworks.operators.spreading import balanced_lookup
from tillworks.payroll import history, indexing, projects, rates, reports
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import stage
from tillworks.sources.calls import (
    CALL_ORDER_COLUMNS,
    get_deduplicated_calls,
    get_unapplied_calls,
)
from tillworks.sources.key_layout import KeyLayout
from tillworks.sources.key_reads import KeySet
from tillworks.sources.schemas import INPUT_SCHEMAS
from tillworks.sources.upserts import update_rows
from tillworks.sources.warehouse import Transaction

HISTORY_TABLE = "employee_rate_history"
WORK_MONTH = "work_month"
ENTRY_ARGUMENTS = ("employee_id", "project_id", "work_date", "work_hours")
SETTING_ARGUMENTS = ("employee_id", "employee_name", "rate")

EMPLOYEE_LAYOUT = KeyLayout("employee_id")

_CHANGE_RATES = "update_employees_rate"
_SET_RATE = "set_rate"
_LOG_DEFAULTS = {"required_review": False, "is_paid": False}
_PAYOUTS_SCHEMA = """
    employee_id string, employee_name string, worked_hours bigint, salary decimal(28,2), period_start date,
    period_end date"""


def change_rates(
    tx: Transaction, call_log: DataFrame, min_rate: int = rates.MIN_RATE
) -> None:
    """Apply lists of percentage changes to ``employees`` and record each change in ``rate_changes``."""
    requests = _ingest_changes(tx, call_log)
    employee_keys = _build_key_set(requests, "employee_id")
    applied = tx.append(
        "rate_changes",
        rates.apply_changes(
            employee_keys.candidates(tx, "employees"), requests, min_rate
        ),
    )
    run_concurrently(
        tx.spark,
        lambda: update_rows(
            tx,
            "employees",
            employee_keys,
            lambda df: rates.with_final_rates(df, applied),
        ),
        lambda: _append_history(tx, applied, rates.CHANGE_ORDER, _CHANGE_RATES),
        lambda: _quarantine(
            tx,
            _CHANGE_RATES,
            applied.select(requests.columns).where("reason IS NOT NULL"),
        ),
    )


def replay_rates(
    tx: Transaction, call_log: DataFrame, min_rate: int = rates.MIN_RATE
) -> None:
    """Apply and record hires, rate settings and percentage changes as if run sequentially in call order."""
    ingest_steps = [
        partial(step, tx, call_log) for step in (_ingest_changes, _ingest_settings)
    ]
    requests, settings, _ = run_concurrently(
        tx.spark, *ingest_steps, lambda: init_history(tx)
    )
    changes = rates.union_with_settings(requests, settings)
    employee_keys = _build_key_set(changes, "employee_id")
    applied = stage(
        rates.apply_changes(
            employee_keys.candidates(tx, "employees"), changes, min_rate
        )
    )
    is_percentage = F.isnull("set_to")
    cause = F.when(is_percentage, _CHANGE_RATES).otherwise(_SET_RATE)

    def upsert_employees(employees: DataFrame) -> DataFrame:
        return rates.with_final_rates(
            rates.merge_settings(employees, settings).drop("action"), applied
        )

    run_concurrently(
        tx.spark,
        lambda: tx.append("rate_changes", applied.where(is_percentage).drop("set_to")),
        lambda: update_rows(tx, "employees", employee_keys, upsert_employees),
        lambda: _append_history(tx, applied, rates.CHANGE_ORDER, cause),
        lambda: _quarantine(
            tx,
            _CHANGE_RATES,
            applied.select(requests.columns).where("reason IS NOT NULL"),
        ),
    )


def index_rates(
    tx: Transaction, effective_date: date, percent: int = indexing.PERCENT
) -> DataFrame:
    """Apply rate indexation to ``employees`` once per effective date, and return the result for each employee."""
    applied_dates = tx.marks.setdefault("indexings", [])
    effective_ts = timestamp_literal(effective_date)
    if effective_date.isoformat() not in applied_dates:
        employees = tx.read("employees")
        indexed = indexing.index_rates(employees, percent)
        changes = indexed.select(
            effective_ts.alias("called_at"), F.col("id").alias("employee_id"), "*"
        )
        raise_steps = F.posexplode(F.array("lifted_rate", "rate")).alias("step", "rate")
        raises = changes.select("called_at", "employee_id", raise_steps)
        run_concurrently(
            tx.spark,
            lambda: tx.replace(
                "employees", indexed.select(employees.columns), layout=KeyLayout("id")
            ),
            lambda: tx.append(
                "indexings",
                changes.select(
                    "called_at", "employee_id", "old_rate", "rate", "n_raises"
                ),
            ),
            lambda: _append_history(
                tx, raises, ["called_at", "step"], "indexing_salary"
            ),
        )
        applied_dates.append(effective_date.isoformat())
    return (
        tx.read("indexings").where(F.col("called_at") == effective_ts).drop("called_at")
    )


def init_history(tx: Transaction) -> None:
    """Initialize the rate history from current rates if it doesn't exist. Later steps append their changes to it."""
    if tx.has(HISTORY_TABLE):
        return
    employees = tx.read("employees")
    employees_without_rate = employees.where("rate IS NULL").withColumn(
        "reason", F.lit("missing_rate")
    )
    run_concurrently(
        tx.spark,
        lambda: tx.replace(
            HISTORY_TABLE,
            history.build_initial_versions(employees),
            layout=EMPLOYEE_LAYOUT,
        ),
        lambda: tx.replace("employees_without_history", employees_without_rate),
    )


def set_rates(tx: Transaction, call_log: DataFrame) -> DataFrame:
    """Upsert hires and rate settings into ``employees``, and return the employees with this run's ``action``.

    The history is initialized first, since previous rates and hire dates can't be recovered after the upsert.
    """
    settings, _ = run_concurrently(
        tx.spark, lambda: _ingest_settings(tx, call_log), lambda: init_history(tx)
    )
    existing_employees = tx.read("employees")
    employee_keys = _build_key_set(settings, "employee_id")
    run_concurrently(
        tx.spark,
        lambda: update_rows(
            tx,
            "employees",
            employee_keys,
            lambda df: rates.merge_settings(df, settings).drop("action"),
        ),
        lambda: _append_history(tx, settings, CALL_ORDER_COLUMNS, _SET_RATE),
    )
    return rates.merge_settings(existing_employees, settings)


def close_projects(tx: Transaction, call_log: DataFrame) -> None:
    """Apply closures to ``projects`` and append the bonus rows to ``work_logs``."""
    _finalize_closures(tx, _ingest_closures(tx, call_log))


def log_work(
    tx: Transaction, call_log: DataFrame, closures: DataFrame | None = None
) -> DataFrame:
    """Append valid entries to ``work_logs``, and return all new entries with their outcome."""
    calls = get_unapplied_calls(
        tx,
        "work_entries",
        get_deduplicated_calls(call_log, "log_work", *ENTRY_ARGUMENTS),
    )
    validated = projects.validate_entries(
        _build_key_set(calls, "project_id").candidates(tx, "projects"), calls, closures
    )
    entries, _ = run_concurrently(
        tx.spark,
        lambda: tx.append("work_entries", validated),
        lambda: init_work_logs(tx),
    )
    accepted = entries.where("outcome = 'accepted'").select(
        *ENTRY_ARGUMENTS, "required_review"
    )
    rejected = entries.where("outcome <> 'accepted'").withColumnRenamed(
        "outcome", "reason"
    )
    run_concurrently(
        tx.spark,
        lambda: tx.append(
            "work_logs", with_work_month(accepted), defaults=_LOG_DEFAULTS
        ),
        lambda: _quarantine(tx, "log_work", rejected),
    )
    return entries


def replay_calls(tx: Transaction, call_log: DataFrame) -> None:
    """Apply work entries and project closures as if run sequentially in call order.

    Only a project's first closure changes its state, so each entry only needs to be compared with that call.
    All accepted entries precede the closure and therefore count toward the bonus.
    """
    validated = _ingest_closures(tx, call_log)
    log_work(tx, call_log, validated.where("outcome = 'closed'"))
    _finalize_closures(tx, validated)


def pay_salaries(tx: Transaction, start: date, end: date) -> None:
    """Append the pay owed for a period to ``payouts`` and mark those hours as paid to prevent double payment.

    Hours with no matching employee or rate remain unpaid. Overtime is calculated across all payouts
    within the period. Only the ``work_logs`` month partitions that overlap the period are rewritten.
    """
    init_work_logs(tx)
    tx.create("payouts", _PAYOUTS_SCHEMA)
    months = {
        (start + timedelta(days)).strftime("%Y-%m")
        for days in range((end - start).days + 1)
    }
    work_logs = tx.read("work_logs").where(F.col(WORK_MONTH).isin(sorted(months)))
    prior_payouts = tx.read("payouts").where(
        (F.col("period_start") >= start) & (F.col("period_end") <= end)
    )
    salaries = reports.compute_incremental_salaries(
        work_logs, tx.read("employees"), prior_payouts, start, end
    ).where("salary IS NOT NULL")
    new_payouts = tx.append(
        "payouts", salaries, defaults={"period_start": start, "period_end": end}
    )

    is_payable = (
        reports.is_owed() & F.col("work_date").between(start, end)
    ).eqNullSafe(True)
    payees = new_payouts.select("employee_id", F.lit(True).alias("is_paid"))
    updated_logs = balanced_lookup(
        work_logs.where(is_payable).drop("is_paid"), payees, ["employee_id"], "left"
    )
    tx.replace_partitions(
        "work_logs",
        work_logs.where(~is_payable).unionByName(updated_logs.fillna(False, "is_paid")),
        months,
    )


def init_work_logs(tx: Transaction) -> None:
    """Create ``work_logs`` if missing, partitioned by month for payouts and clustered by project for closures."""
    tx.create(
        "work_logs",
        f"{INPUT_SCHEMAS['work_logs']}, {WORK_MONTH} string",
        WORK_MONTH,
        KeyLayout("project_id"),
    )


def with_work_month(work_logs: DataFrame) -> DataFrame:
    """Add the ``work_month`` partition column."""
    return work_logs.withColumn(
        WORK_MONTH,
        F.coalesce(F.col("work_date").cast("string").substr(1, 7), F.lit(UNDATED)),
    )


def _build_key_set(
    calls: DataFrame, source_column: str, target_column: str = "id"
) -> KeySet:
    return KeySet(
        calls.select(F.col(source_column).alias(target_column)).dropna().distinct()
    )


def _ingest_changes(tx: Transaction, call_log: DataFrame) -> DataFrame:
    """Parse and journal new percentage changes, quarantine invalid rows and return the valid ones."""
    calls = get_unapplied_calls(
        tx,
        "rate_change_requests",
        get_deduplicated_calls(call_log, _CHANGE_RATES, "input_json"),
    )
    validated = tx.append("rate_change_requests", rates.parse_changes(calls))
    _quarantine(tx, _CHANGE_RATES, validated.where("reason IS NOT NULL"))
    return validated.where("reason IS NULL")


def _ingest_settings(tx: Transaction, call_log: DataFrame) -> DataFrame:
    """Journal new hires and rate settings, quarantine incomplete rows and return the valid ones."""
    calls = get_unapplied_calls(
        tx,
        "rate_settings",
        get_deduplicated_calls(call_log, _SET_RATE, *SETTING_ARGUMENTS),
    )
    validated = tx.append("rate_settings", rates.validate_settings(calls))
    _quarantine(tx, _SET_RATE, validated.where("reason IS NOT NULL"))
    return validated.where("reason IS NULL")


def _ingest_closures(tx: Transaction, call_log: DataFrame) -> DataFrame:
    calls = get_unapplied_calls(
        tx,
        "project_closures",
        get_deduplicated_calls(call_log, "close_project", "project_id"),
    )
    candidate_projects = _build_key_set(calls, "project_id").candidates(tx, "projects")
    return tx.append(
        "project_closures", projects.validate_closures(candidate_projects, calls)
    )


def _finalize_closures(tx: Transaction, validated: DataFrame) -> None:
    closures = validated.where("outcome = 'closed'")
    rejected = validated.where("outcome <> 'closed'").withColumnRenamed(
        "outcome", "reason"
    )
    project_keys = _build_key_set(closures, "project_id")
    project_logs = _build_key_set(closures, "project_id", "project_id").candidates(
        tx, "work_logs"
    )
    bonus_rows = projects.build_bonus_rows(
        project_keys.candidates(tx, "projects"), project_logs, closures
    )
    bonuses, *_ = run_concurrently(
        tx.spark,
        lambda: tx.append("project_bonuses", bonus_rows),
        lambda: update_rows(
            tx,
            "projects",
            project_keys,
            lambda df: projects.apply_closures(df, closures),
        ),
        lambda: _quarantine(tx, "close_project", rejected),
        lambda: init_work_logs(tx),
    )
    tx.append("work_logs", with_work_month(bonuses), defaults=_LOG_DEFAULTS)


def _append_history(
    tx: Transaction, settings: DataFrame, order_by: Sequence[str], cause: Column | str
) -> None:
    if tx.has(HISTORY_TABLE):
        existing_history = _build_key_set(
            settings, "employee_id", "employee_id"
        ).candidates(tx, HISTORY_TABLE)
        new_rates = settings.where("rate IS NOT NULL")
        tx.append(
            HISTORY_TABLE,
            history.build_new_versions(
                history.get_latest_versions(existing_history),
                new_rates,
                order_by,
                cause,
            ),
        )


def _quarantine(tx: Transaction, procedure: str, rejected: DataFrame) -> None:
    """Quarantine rejected rows with their ``reason``. Arguments are stored as JSON, as all procedures share the table."""
    argument_columns = [
        name for name in rejected.columns if name not in (*CALL_ORDER_COLUMNS, "reason")
    ]
    arguments = F.to_json(F.struct(*argument_columns)).alias("arguments")
    tx.append(
        "rejected_calls",
        rejected.select(
            *CALL_ORDER_COLUMNS,
            F.lit(procedure).alias("proc_name"),
            "reason",
            arguments,
        ),
    )
