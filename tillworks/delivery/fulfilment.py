"""Payment reconciliation and order stage durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.delivery.tables import (
    CREATED,
    DELIVERED,
    ON_THE_WAY,
    PAID,
    with_paid_flag,
)
from tillworks.functions.arithmetic import or_zero
from tillworks.functions.dates import seconds_between
from tillworks.operators.ranking import summarize_distribution

# Maps each order stage to its start and end statuses.
STAGES = {
    "payment": (CREATED, PAID),
    "kitchen": (PAID, ON_THE_WAY),
    "delivery": (ON_THE_WAY, DELIVERED),
}


def find_payment_discrepancies(
    order_balances: DataFrame, order_statuses: DataFrame
) -> DataFrame:
    """Return orders whose cost, payments and paid status disagree, with the first failed check as ``problem``."""
    n_payments, paid_total, cost, marked_paid = map(
        F.col, ("n_payments", "paid_total", "final_cost", "marked_paid")
    )
    problem = (
        F.when(n_payments.isNull(), "unknown_order")
        .when(n_payments == 0, F.when(marked_paid, "no_payment"))
        .when(~marked_paid, "no_status")
        .when(paid_total > cost, "overpaid")
        .when(paid_total < cost, "underpaid")
    )
    classified_orders = with_paid_flag(order_balances, order_statuses, "full").select(
        "order_id",
        cost,
        or_zero(n_payments).alias("n_payments"),
        or_zero(paid_total).alias("paid_total"),
        marked_paid,
        problem.alias("problem"),
    )
    return classified_orders.where("problem IS NOT NULL")


def stage_durations(orders: DataFrame, order_statuses: DataFrame) -> DataFrame:
    """Return the mean, median and p95 duration in seconds by city and stage, using each status's first timestamp."""
    status_codes = sorted(
        {code for boundary_codes in STAGES.values() for code in boundary_codes}
    )
    status = F.col("status_id")
    first_timestamps = [
        F.min(F.when(status == code, F.col("status_dt"))).alias(f"at_{code}")
        for code in status_codes
    ]
    stages = []
    for name, boundary_codes in STAGES.items():
        start, end = (F.col(f"at_{code}") for code in boundary_codes)
        seconds = F.when(start <= end, seconds_between(start, end))
        stages.append(F.struct(F.lit(name).alias("stage"), seconds.alias("seconds")))
    durations = (
        order_statuses.where(status.isin(status_codes))
        .groupBy("order_id")
        .agg(*first_timestamps)
        .join(orders, "order_id")
        .select("city_id", F.inline(F.array(*stages)))
        .where("seconds IS NOT NULL")
    )
    summary = summarize_distribution(
        durations,
        ["city_id", "stage"],
        "seconds",
        {"median_seconds": 50, "p95_seconds": 95},
    )
    return summary.withColumnsRenamed({"n": "n_orders", "mean": "mean_seconds"})
