"""Find the slowest database statements from their execution log."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERCENTILES = {"p50_time": 50, "p95_time": 95, "p99_time": 99}

# A KLL sketch of this size has a rank error of at most about 0.1%.
_SKETCH_SIZE = 4000
# Execution times have six decimal places, so in these units they are integers that fit in a long.
_TIME_RESOLUTION = Decimal("0.000001")


def extract_executions(call_log: DataFrame) -> DataFrame:
    """Return the deduplicated calls that have both a query text and an execution time."""
    valid_calls = call_log.where("query_text IS NOT NULL AND exec_time IS NOT NULL")
    return valid_calls.select(
        "call_id", "query_text", "exec_time", "row_count"
    ).distinct()


def get_slowest_statements(executions: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` statements with the highest total execution time, slowest first."""
    n_calls = F.count("*")
    total_time = F.sum("exec_time")
    totals = executions.groupBy("query_text").agg(
        n_calls.alias("calls"),
        total_time.alias("total_time"),
        (total_time.cast("double") / n_calls).alias("avg_time"),
        F.max("exec_time").alias("max_time"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("total_rows"),
    )
    return top_by_total_time(totals, n)


def top_by_total_time(totals: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` statements by total time, breaking ties by query text."""
    return totals.orderBy(F.desc("total_time"), "query_text").limit(n)


def latency_quantiles(executions: DataFrame) -> DataFrame:
    """Estimate each statement's latency percentiles using KLL sketches, which merge across tasks.

    Each estimate is an observed execution time, with no loss of precision.
    """

    def estimate_percentile(percent: int) -> Column:
        ticks = F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100))
        return (ticks * F.lit(_TIME_RESOLUTION)).cast(
            executions.schema["exec_time"].dataType
        )

    sketch = F.kll_sketch_agg_bigint(
        (F.col("exec_time") / F.lit(_TIME_RESOLUTION)).cast("bigint"), _SKETCH_SIZE
    )
    sketches = executions.groupBy("query_text").agg(
        F.count("*").alias("calls"), sketch.alias("sketch")
    )
    return sketches.withColumns(
        {name: estimate_percentile(percent) for name, percent in PERCENTILES.items()}
    ).drop("sketch")
