"""Call log helpers. Calls are timestamped requests to change payroll and delivery tables, delivered at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.warehouse import Snapshot

# Calls are applied in this order. Sorting by call_id alone is not sufficient.
CALL_ORDER_COLUMNS = ("called_at", "call_id")


def filter_procedure_calls(
    call_log: DataFrame, procedure: str, *argument_columns: str
) -> DataFrame:
    """Filter the call log to one procedure, keeping duplicates. Also supports streaming DataFrames."""
    return call_log.where(F.col("proc_name") == procedure).select(
        "call_id", "called_at", "proc_name", *argument_columns
    )


def get_deduplicated_calls(
    call_log: DataFrame, procedure: str, *argument_columns: str
) -> DataFrame:
    """Return a procedure's deduplicated calls with ``call_id``, ``called_at`` and the argument columns."""
    return (
        filter_procedure_calls(call_log, procedure, *argument_columns)
        .drop("proc_name")
        .distinct()
    )


def get_unapplied_calls(
    snapshot: Snapshot, journal_table: str, calls: DataFrame
) -> DataFrame:
    """Return the calls whose ``call_id`` is not yet in ``journal_table``.

    The journal is committed atomically with the changes made by its calls, so jobs are idempotent
    and safe to rerun after the log has grown.
    """
    if (
        not snapshot.has_files(journal_table)
        or "call_id" not in snapshot.tables[journal_table].schema.names
    ):
        return calls
    # IDs mostly increase over time, so this lower bound lets the scan skip most of a large journal.
    min_call_id = calls.agg(F.min("call_id")).first()[0]
    recent_entries = snapshot.read(journal_table).where(
        F.col("call_id") >= F.lit(min_call_id)
    )
    return calls.join(recent_entries.select("call_id"), "call_id", "left_anti")
