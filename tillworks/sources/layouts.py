"""Cluster and partition rows before a write so later reads can skip most files, Parquet's alternative to indexes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import UNDATED, timestamp_literal, quarter_label
from tillworks.operators.spreading import repartition_by_range_evenly

PERIOD_COLUMN = "period"


def cluster_by_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` across and within files, so that a filter on the leading keys skips row groups.

    To cluster on a derived value, such as the month of a date, add it as a column first.
    """
    return repartition_by_range_evenly(rows, keys).sortWithinPartitions(*keys)


def add_quarter_partition(rows: DataFrame, time_column: str) -> DataFrame:
    """Add the ``period`` column for a write partitioned by quarter.

    There is no shuffle. Each task sorts its own rows by time and writes one file per quarter it
    holds, so a large quarter is written with the same parallelism as it was read.
    """
    return rows.withColumn(
        PERIOD_COLUMN, quarter_label(F.col(time_column))
    ).sortWithinPartitions(PERIOD_COLUMN, time_column)


def filter_time_range(
    partitioned_df: DataFrame,
    time_column: str,
    start: date | datetime | None,
    end: date | datetime | None,
) -> DataFrame:
    """Filter a quarter-partitioned table to ``[start, end)``. None leaves that side unbounded.

    Spark doesn't know that ``period`` is derived from the time column, so filter on both to enable partition pruning.
    """
    timestamp = F.col(time_column)
    period = F.col(PERIOD_COLUMN)
    rows = partitioned_df.where(period != UNDATED)
    if start is not None:
        rows = rows.where(
            (timestamp >= timestamp_literal(start))
            & (period >= quarter_label(timestamp_literal(start)))
        )
    if end is not None:
        inclusive_end = timestamp_literal(end) - F.expr("INTERVAL 1 MICROSECOND")
        rows = rows.where(
            (timestamp <= inclusive_end) & (period <= quarter_label(inclusive_end))
        )
    return rows.drop(PERIOD_COLUMN)


def rebalance_for_write(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Rebalance rows to produce well-sized output files, per partition if ``partition_by`` is set."""
    return (
        rows.hint("rebalance", partition_by) if partition_by else rows.hint("rebalance")
    )
