"""Versioned rate history: an initial row per employee, plus one per hire or actual rate change, with its cause."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import or_zero
from tillworks.functions.dates import day_of
from tillworks.functions.keys import surrogate_key
from tillworks.operators.ordering import order_groups
from tillworks.sources.calls import CALL_ORDER_COLUMNS

# Effective date assumed for rates that predate the history.
OPENING_DATE = date(2020, 12, 26)


def build_initial_versions(
    employees: DataFrame, from_date: date = OPENING_DATE
) -> DataFrame:
    """Build the version 1 history row for each employee with a non-null rate."""
    with_rate = employees.where("rate IS NOT NULL").withColumnRenamed(
        "id", "employee_id"
    )
    constants = {
        "version": 1,
        "cause": "opening",
        "old_rate": None,
        "from_date": from_date,
    }
    return to_history_schema(
        with_rate.withColumns({name: F.lit(value) for name, value in constants.items()})
    )


def get_latest_versions(history: DataFrame) -> DataFrame:
    """Return the latest ``version`` and ``rate`` for each employee."""
    return history.groupBy("employee_id").agg(
        F.max("version").alias("version"), F.max_by("rate", "version").alias("rate")
    )


def build_new_versions(
    latest: DataFrame,
    settings: DataFrame,
    order_by: Sequence[str] = CALL_ORDER_COLUMNS,
    cause: Column | str = "set_rate",
) -> DataFrame:
    """Build the history rows to append after ``latest``, skipping ``settings`` that leave the rate unchanged.

    Each employee's latest row sorts first and seeds the running total with its version number. This detects
    and numbers the changes in a single pass, without a join on the employee.
    """
    updates = settings.select(
        "employee_id",
        "rate",
        *order_by,
        F.lit(cause).alias("cause"),
        F.lit(True).alias("is_new"),
    )
    combined = updates.unionByName(
        latest.select("employee_id", "rate", "version", F.lit(False).alias("is_new")),
        allowMissingColumns=True,
    )
    rate, is_new = F.col("rate"), F.col("is_new")
    changes = (
        order_groups(combined, ["employee_id"], ["is_new", *order_by])
        .with_previous("old_rate", rate)
        .where(~rate.eqNullSafe(F.col("old_rate")))
        .with_running_total("next_version", or_zero("version") + is_new.cast("int"))
    )
    version_columns = {
        "version": F.col("next_version"),
        "from_date": day_of("called_at"),
    }
    return to_history_schema(changes.rows.where(is_new).withColumns(version_columns))


def to_history_schema(rows: DataFrame) -> DataFrame:
    """Cast rows to the history schema and add a surrogate key derived from employee id and version."""
    column_types = {
        "version": "int",
        "rate": "bigint",
        "from_date": "date",
        "cause": "string",
        "old_rate": "bigint",
    }
    versions = rows.select(
        "employee_id",
        *[F.col(name).cast(data_type) for name, data_type in column_types.items()],
    )
    return versions.select(
        surrogate_key("rate_history", "employee_id", "version").alias("id"), "*"
    )
