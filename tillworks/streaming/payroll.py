"""Entry points that incrementally update payroll tables from the call log stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import or_zero
from tillworks.operators.spreading import lookup
from tillworks.payroll import history, steps
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.staging import stage
from tillworks.sources.calls import CALL_ORDER_COLUMNS, filter_procedure_calls
from tillworks.sources.key_reads import KeySet, read_rows_by_keys
from tillworks.sources.tables import load_table, stream_table
from tillworks.sources.upserts import replace_rows_by_key, remove, upsert
from tillworks.sources.warehouse import Transaction, Warehouse
from tillworks.streaming import rate_state
from tillworks.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, run_stream

LIVE_HISTORY = "live_rate_history"
ENTRY_TOTALS = "project_entry_totals"

# The initial rates and all raw rate settings, including duplicates: enough to replay an employee's history.
_OPENING_RATES = "opening_rates"
_LIVE_SETTINGS = "live_rate_settings"
# One row per detached employee (see ``rate_state``): their latest ``version`` and ``rate``, and the ``last_call`` seen.
_LATEST_RATES = "live_latest_rates"
_LATEST_RATES_SCHEMA = """
    employee_id string, version int, rate bigint, last_call struct<called_at timestamp_ntz, call_id bigint>"""
_HISTORY_KEY = ["employee_id", "version"]
_ENTRY_TOTALS_SCHEMA = """
    project_id string, n_closed bigint, n_invalid_hours bigint, n_accepted bigint, n_review bigint,
    accepted_hours bigint"""


def stream_rate_history(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    calls_kept: int = 32,
) -> DataFrame:
    """Maintain and return the rate history, built from hires and incoming rate settings.

    A late call can insert a change, cancel the next one and renumber all later versions. The stream state holds each
    employee's last ``calls_kept`` settings, so a batch needs no table reads unless a call is older than those. In
    that case, only that employee's stored settings are replayed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as tx:
        if not tx.has(LIVE_HISTORY):
            initial_versions = history.build_initial_versions(
                load_table(spark, data_dir, "employees")
            )
            init_table = partial(
                tx.replace, rows=initial_versions, layout=steps.EMPLOYEE_LAYOUT
            )
            run_concurrently(
                spark,
                partial(init_table, _OPENING_RATES),
                partial(init_table, LIVE_HISTORY),
            )

    (initial_rates_path,) = tx.locations(_OPENING_RATES)
    initial_rates = spark.readStream.schema(tx.tables[_OPENING_RATES].schema).parquet(
        initial_rates_path
    )
    call_log = stream_table(spark, data_dir, "call_log", pace.files_per_batch)
    settings = (
        filter_procedure_calls(call_log, "set_rate", "employee_id", "rate")
        .drop("proc_name")
        .dropna()
    )
    changes = rate_state.stream_history_changes(initial_rates, settings, calls_kept)
    run_stream(
        warehouse,
        "rate_history",
        changes.unionByName(settings, allowMissingColumns=True),
        _write_rate_batch,
        pace,
    )
    return warehouse.read(LIVE_HISTORY).select(
        *_HISTORY_KEY, F.col("rate").cast("int"), "from_date"
    )


def stream_log_work(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Route work entries to the logs or to quarantine as they arrive, and return running totals per project."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.transaction() as tx:
        steps.init_work_logs(tx)
        tx.create(ENTRY_TOTALS, _ENTRY_TOTALS_SCHEMA)
    metrics = _build_entry_total_increments()

    def process_batch(tx: Transaction, batch: DataFrame) -> None:
        increments = (
            steps.log_work(tx, batch)
            .withColumns(metrics)
            .select("project_id", *metrics)
        )
        upsert(
            tx,
            ENTRY_TOTALS,
            increments,
            ["project_id"],
            {name: F.sum(name) for name in metrics},
        )

    call_log = stream_table(spark, data_dir, "call_log", pace.files_per_batch)
    entries = filter_procedure_calls(call_log, "log_work", *steps.ENTRY_ARGUMENTS)
    run_stream(
        warehouse,
        "log_work",
        entries,
        process_batch,
        pace,
        {"projects": load_table(spark, data_dir, "projects")},
    )
    return warehouse.read(ENTRY_TOTALS)


def _write_rate_batch(tx: Transaction, batch: DataFrame) -> None:
    """Write a batch of raw rate settings (null ``kind``) and the history changes derived from them."""
    # Materialize the batch so the state is updated only once, no matter how often the batch is read.
    batch, kind = stage(batch), F.col("kind")
    settings = batch.where(kind.isNull()).select(
        *CALL_ORDER_COLUMNS, "employee_id", "rate"
    )
    tx.create(_LIVE_SETTINGS, settings.schema, layout=steps.EMPLOYEE_LAYOUT)
    tx.append(_LIVE_SETTINGS, settings)
    kinds = {row["kind"] for row in batch.select(kind).distinct().collect()}
    if rate_state.REMOVED in kinds:
        remove(
            tx,
            LIVE_HISTORY,
            batch.where(kind == rate_state.REMOVED).select(_HISTORY_KEY),
        )
    if rate_state.PUT in kinds:
        replace_rows_by_key(
            tx,
            LIVE_HISTORY,
            history.to_history_schema(batch.where(kind == rate_state.PUT)),
            _HISTORY_KEY,
        )
    if rate_state.DETACHED in kinds:
        detached_ids = batch.where(kind == rate_state.DETACHED).select("employee_id")
        _update_history_from_tables(
            tx,
            stage(
                lookup(settings, detached_ids, ["employee_id"], "left_semi").distinct()
            ),
        )


def _update_history_from_tables(tx: Transaction, settings: DataFrame) -> None:
    """Extend each employee's history from their latest stored row, or replay it if there is none or a call is late."""
    tx.create(_LATEST_RATES, _LATEST_RATES_SCHEMA, layout=steps.EMPLOYEE_LAYOUT)
    sort_key = F.struct(*CALL_ORDER_COLUMNS)
    bounds = settings.groupBy("employee_id").agg(
        F.min(sort_key).alias("first_new"), F.max(sort_key).alias("last_new")
    )
    employees = stage(
        bounds.join(
            read_rows_by_keys(tx, _LATEST_RATES, bounds.select("employee_id")),
            "employee_id",
            "left",
        )
    )
    is_in_order = (F.col("first_new") >= F.col("last_call")).eqNullSafe(True)
    base_versions = employees.where(is_in_order).select(*_HISTORY_KEY, "rate")

    replay_keys = KeySet(employees.where(~is_in_order).select("employee_id"))
    if not replay_keys.is_empty:
        initial_versions = replay_keys.rows(tx, _OPENING_RATES).select(
            base_versions.columns
        )
        stale_versions = replay_keys.rows(tx, LIVE_HISTORY).join(
            initial_versions, _HISTORY_KEY, "left_anti"
        )
        remove(tx, LIVE_HISTORY, stale_versions.select(_HISTORY_KEY))
        base_versions = base_versions.unionByName(initial_versions)
        in_order_settings = lookup(
            settings, replay_keys.keys, ["employee_id"], "left_anti"
        )
        settings = stage(
            in_order_settings.unionByName(
                replay_keys.rows(tx, _LIVE_SETTINGS).distinct()
            )
        )

    new_versions = replace_rows_by_key(
        tx,
        LIVE_HISTORY,
        history.build_new_versions(base_versions, settings),
        _HISTORY_KEY,
    )
    last_calls = employees.select(
        "employee_id", F.greatest("last_call", "last_new").alias("last_call")
    )
    latest_versions = history.get_latest_versions(
        base_versions.unionByName(new_versions.select(base_versions.columns))
    )
    replace_rows_by_key(
        tx,
        _LATEST_RATES,
        latest_versions.join(last_calls, "employee_id"),
        ["employee_id"],
    )


def _build_entry_total_increments() -> dict[str, Column]:
    """Return expressions for the amount each classified entry adds to its project's totals."""
    outcome = F.col("outcome")
    metrics = {
        "n_closed": outcome == "project_closed",
        "n_invalid_hours": outcome == "invalid_hours",
        "n_accepted": outcome == "accepted",
        "n_review": F.col("required_review"),
        "accepted_hours": F.when(outcome == "accepted", F.col("work_hours")),
    }
    return {name: or_zero(expr.cast("bigint")) for name, expr in metrics.items()}
