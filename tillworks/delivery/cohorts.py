"""Monthly cohort retention analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import or_zero
from tillworks.functions.dates import day_of
from tillworks.plans.staging import stage


def monthly_retention(orders: DataFrame) -> DataFrame:
    """Return retention per cohort and month, from the cohort month to the latest order, including inactive months.

    A user's cohort is the month of their first order. Orders with a null user or timestamp are excluded. Orders
    are first aggregated by user and month, so each window partition is bounded by the number of months.
    """
    month = F.col("month")
    activity = stage(
        orders.where("user_id IS NOT NULL AND order_dt IS NOT NULL")
        .groupBy("user_id", F.trunc(day_of("order_dt"), "month").alias("month"))
        .agg(F.count("*").alias("n_orders"), F.sum("final_cost").alias("sales"))
        .withColumn("cohort_month", F.min(month).over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", month)
        .agg(
            F.count("*").alias("n_active"),
            F.sum("n_orders").alias("n_orders"),
            F.sum("sales").alias("sales"),
        )
    )
    latest_month = F.lit(activity.agg(F.max(month).cast("string")).first()[0]).cast(
        "date"
    )
    months = F.posexplode(
        F.sequence("cohort_month", latest_month, F.expr("INTERVAL 1 MONTH"))
    ).alias("months_since", "month")
    cohorts = activity.where(month == F.col("cohort_month")).withColumnRenamed(
        "n_active", "cohort_size"
    )
    date_spine = cohorts.select("cohort_month", "cohort_size", months)
    return date_spine.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        or_zero("n_active").alias("n_active"),
        or_zero("n_orders").alias("n_orders"),
        or_zero("sales").cast("decimal(22,2)").alias("total_sales"),
        (or_zero("n_active") / F.col("cohort_size")).alias("retention"),
    )
