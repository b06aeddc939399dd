"""Updates to individual hourly rates: batches of percentage changes, and settings that assign an absolute rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import json_values
from tillworks.functions.arithmetic import truncated_quotient
from tillworks.operators.folding import fold_in_order
from tillworks.operators.mutations import update_from
from tillworks.sources.calls import CALL_ORDER_COLUMNS

# A percentage change is clamped to MIN_RATE, and rejected if the result would exceed MAX_RATE.
MIN_RATE = 500
MAX_RATE = 2**31 - 1

CHANGE_ORDER = (*CALL_ORDER_COLUMNS, "position")

_INTEGER_PERCENT_PATTERN = r"-?[0-9]{1,9}"


def parse_changes(calls: DataFrame) -> DataFrame:
    """Explode each call's JSON array into one row per element, with a rejection ``reason`` if it is invalid.

    ``position`` is 1-based. Input that isn't a JSON array yields one rejected row with a null ``position``.
    """
    payload = F.col("input_json")
    element = F.col("element")

    def parse_array(rows: DataFrame, within_limits: bool) -> DataFrame:
        is_array = json_values.is_array(payload, within_limits=within_limits)
        values = json_values.array_elements(
            json_values.preserve_scalars(payload, within_limits=within_limits)
        )
        return rows.select(
            *CALL_ORDER_COLUMNS, F.when(is_array, values).alias("elements")
        )

    elements = (
        json_values.parse_with_fallback(calls, "input_json", parse_array)
        .select(
            *CALL_ORDER_COLUMNS,
            F.array_size("elements").alias("size"),
            F.posexplode_outer("elements"),
        )
        .where("pos IS NOT NULL OR size IS NULL")
        .withColumn(
            "element",
            json_values.object_fields(F.col("col"), "employee_id", "rate_change"),
        )
    )
    parsed = elements.select(
        *CALL_ORDER_COLUMNS,
        (F.col("pos") + 1).alias("position"),
        json_values.string_text(element["employee_id"]).alias("employee_id"),
        json_values.scalar_matching(element["rate_change"], _INTEGER_PERCENT_PATTERN)
        .cast("int")
        .alias("rate_change"),
    )
    reason = (
        F.when(F.isnull("position"), "not_a_json_array")
        .when(F.isnull("employee_id"), "invalid_employee_id")
        .when(F.isnull("rate_change"), "invalid_rate_change")
    )
    return parsed.withColumn("reason", reason)


def apply_changes(
    employees: DataFrame, changes: DataFrame, min_rate: int = MIN_RATE
) -> DataFrame:
    """Apply valid changes in order, adding the rate before (``old_rate``) and after (``rate``) each one.

    Each result is clamped to ``min_rate`` and rounded, so percentages can't be multiplied together. A change
    that would exceed ``MAX_RATE`` is skipped and given a ``reason``. Both rates are null if the employee is
    unknown or has no rate. If ``changes`` has a ``set_to`` column, a non-null value overwrites the rate, so
    percentage changes after a hire take effect and those before it don't.
    """
    has_settings = "set_to" in changes.columns

    def adjust_rate(rate: Column, percent: Column) -> Column:
        scaled_rate = rate * (100 + percent)
        return F.when(scaled_rate < 100 * min_rate, min_rate).otherwise(
            truncated_quotient(scaled_rate + 50, 100)
        )

    def apply_change(rate: Column, change: Column) -> Column:
        proposed_rate = adjust_rate(rate, change["rate_change"])
        next_rate = F.when(proposed_rate <= MAX_RATE, proposed_rate).otherwise(rate)
        return F.coalesce(change["set_to"], next_rate) if has_settings else next_rate

    initial_states = employees.select(
        F.col("id").alias("employee_id"), F.col("rate").cast("bigint").alias("state")
    )
    change_events = changes.select(
        "employee_id", *CHANGE_ORDER, "rate_change", *["set_to"] * has_settings
    )
    exceeds_max_rate = adjust_rate(F.col("old_rate"), F.col("rate_change")) > MAX_RATE
    return (
        fold_in_order(
            change_events, initial_states, "employee_id", CHANGE_ORDER, apply_change
        )
        .withColumnsRenamed({"before": "old_rate", "after": "rate"})
        .withColumn("reason", F.when(exceeds_max_rate, "rate_too_high"))
    )


def union_with_settings(changes: DataFrame, settings: DataFrame) -> DataFrame:
    """Union percentage changes and valid rate settings into a single input for ``apply_changes``."""
    overrides = settings.select(
        "employee_id",
        *CALL_ORDER_COLUMNS,
        F.lit(0).alias("position"),
        F.col("rate").alias("set_to"),
    )
    return changes.unionByName(overrides, allowMissingColumns=True)


def with_final_rates(employees: DataFrame, applied_changes: DataFrame) -> DataFrame:
    """Update each employee's rate to the result of their last applied change."""
    last_rate = F.max_by("rate", F.struct(*CHANGE_ORDER)).cast(
        employees.schema["rate"].dataType
    )
    final_rates = applied_changes.groupBy(F.col("employee_id").alias("id")).agg(
        last_rate.alias("final_rate")
    )
    return update_from(employees, final_rates, ["id"], {"rate": F.col("final_rate")})


def validate_settings(calls: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to rate settings with a null employee id or rate."""
    reason = F.when(F.isnull("employee_id"), "missing_employee_id").when(
        F.isnull("rate"), "missing_rate"
    )
    return calls.withColumn("reason", reason)


def merge_settings(employees: DataFrame, settings: DataFrame) -> DataFrame:
    """Upsert valid rate settings, using the latest rate and latest non-null name for each employee.

    ``action`` records whether each row was inserted, updated or kept.
    """
    call_order = F.struct(*CALL_ORDER_COLUMNS)
    latest_settings = settings.groupBy(F.col("employee_id").alias("id")).agg(
        F.max_by("rate", call_order).alias("new_rate"),
        F.max_by(
            "employee_name", F.when(F.col("employee_name").isNotNull(), call_order)
        ).alias("new_name"),
    )
    action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("new_rate"), "kept")
        .otherwise("updated")
    )
    return (
        employees.withColumn("stored", F.lit(True))
        .join(latest_settings, "id", "full")
        .select(
            "id",
            F.coalesce("new_name", "name").alias("name"),
            F.coalesce("new_rate", "rate").alias("rate"),
            action.alias("action"),
        )
    )
