"""Wage indexation of all hourly rates.

Rates below the mean are raised first, by the base percentage plus extra percentage points. Every rate now at
or above the original mean is then raised by the base percentage, so a rate just below the mean is raised twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import rounded_quotient
from tillworks.plans.staging import stage

# Default indexation percentage, and the extra percentage points for rates below the mean.
PERCENT = 5
EXTRA_POINTS = 2


class _RateTotals(NamedTuple):
    """Sum and count of the non-null rates."""

    amount: int
    count: int

    @property
    def threshold(self) -> int:
        """The ceiling of the mean. An integer rate is below the exact mean if and only if it is below this value."""
        return -(-self.amount // self.count) if self.count else 0


def _sum_rates(rows: DataFrame, rate: Column, weight: Column) -> _RateTotals:
    sums = rows.agg(F.sum(rate.cast("decimal(19,0)") * weight), F.sum(weight)).first()
    return _RateTotals(*[int(value or 0) for value in sums])


def _raise_if_below(rate: Column, threshold: Column, percent: int) -> Column:
    return F.when(
        rate < threshold, rounded_quotient(rate * (100 + percent), 100)
    ).otherwise(rate)


def _index_rate(
    rate: Column, threshold: Column, percent: int, extra_points: int
) -> tuple[Column, Column]:
    """Return the rate after one indexation round and the number of raises applied."""
    is_below = rate < threshold
    interim_rate = _raise_if_below(rate, threshold, percent + extra_points)
    meets_threshold = interim_rate >= threshold
    final_rate = F.when(
        meets_threshold, rounded_quotient(interim_rate * (100 + percent), 100)
    ).otherwise(interim_rate)
    return final_rate, F.when(is_below & meets_threshold, 2).when(
        rate.isNotNull(), 1
    ).otherwise(0)


def index_rates(
    employees: DataFrame, percent: int = PERCENT, extra_points: int = EXTRA_POINTS
) -> DataFrame:
    """Return employees with their indexed ``rate`` (cast to bigint), ``old_rate`` and ``n_raises``.

    ``lifted_rate`` holds the intermediate rate after the first of the two steps.
    """
    rate = F.col("rate").cast("bigint")
    threshold = F.lit(
        _sum_rates(employees.where(rate.isNotNull()), rate, F.lit(1)).threshold
    )
    indexed_rate, n_raises = _index_rate(rate, threshold, percent, extra_points)
    audit_columns = {
        "old_rate": F.col("rate"),
        "lifted_rate": _raise_if_below(rate, threshold, percent + extra_points),
        "n_raises": n_raises,
    }
    return employees.withColumns({"rate": indexed_rate, **audit_columns})


def index_until_doubled(
    employees: DataFrame,
    percent: int = PERCENT,
    extra_points: int = EXTRA_POINTS,
    at_most: int = 30,
) -> DataFrame:
    """Repeat indexation until the sum of rates has doubled, for up to ``at_most`` rounds.

    A final rate depends only on the initial rate and the mean in each round. The loop therefore computes
    those means from a histogram of the initial rates, and ``employees`` is read only once more.
    """
    initial_state = F.struct(
        F.col("rate").cast("bigint").alias("rate"), F.lit(0).alias("n_double_raises")
    )

    def apply_round(state: Column, threshold: Column) -> Column:
        rate, n_raises = _index_rate(state["rate"], threshold, percent, extra_points)
        n_double_raises = state["n_double_raises"] + (n_raises == 2).cast("int")
        return F.struct(rate.alias("rate"), n_double_raises.alias("n_double_raises"))

    final_state = F.aggregate("thresholds", initial_state, apply_round)

    def apply_all_rounds(rows: DataFrame, thresholds: Sequence[int]) -> DataFrame:
        return rows.withColumn(
            "thresholds", F.lit(list(thresholds)).cast("array<bigint>")
        ).withColumn("final", final_state)

    histogram = stage(employees.where("rate IS NOT NULL").groupBy("rate").count())
    initial_totals = totals = _sum_rates(histogram, F.col("rate"), F.col("count"))
    thresholds: list[int] = []
    while totals.count and len(thresholds) < at_most:
        thresholds.append(totals.threshold)
        totals = _sum_rates(
            apply_all_rounds(histogram, thresholds), F.col("final.rate"), F.col("count")
        )
        if totals.amount >= 2 * initial_totals.amount:
            break
    return apply_all_rounds(employees, thresholds).select(
        F.col("id").alias("employee_id"),
        F.col("rate").alias("old_rate"),
        "final.*",
        F.lit(len(thresholds)).alias("n_rounds"),
    )
