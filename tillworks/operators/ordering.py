"""Skew-tolerant ordered window functions.

A window processes each group in a single task, which fails when one visitor or employee accounts for a large
share of a table. This module detects skewed groups by sampling and range-partitions their rows into slices.
The window runs within each slice, and a small lookup table propagates offsets and boundary values between
slices. All other groups use a regular window, with sampling as the only overhead.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillworks.operators.spreading import (
    lookup,
    get_shuffle_partitions,
    repartition_by_range_evenly,
)
from tillworks.plans.staging import stage
from tillworks.sources.literals import create_literal_df

MAX_GROUP_ROWS = "spark.tillworks.maxGroupRows"

_DEFAULT_MAX_GROUP_ROWS = 100_000
# Expected sample size for a group at the limit; large enough to reliably detect a group twice that size.
_SAMPLED_ROWS_AT_LIMIT = 200
# The window hash-partitions slices across tasks, so an even load requires several slices per task.
_SLICES_PER_TASK = 4
_SLICE = "_slice"
_CARRY = "_carry"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a single task may process."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(_DEFAULT_MAX_GROUP_ROWS)))


def find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample ``rows`` and return the ``keys`` and estimated ``n_rows`` of groups too large for one task."""
    max_rows = max_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / max_rows)
    group_sizes = (
        rows.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("n_rows"))
    )
    return group_sizes.where(F.col("n_rows") > max_rows)


def order_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> OrderedGroups:
    """Group rows by ``keys`` and order each group by ``order_by``, ascending with nulls last.

    The order of tied rows is nondeterministic.
    """
    spark = rows.sparkSession
    max_rows = max_group_rows(spark)
    skewed_groups = find_skewed_groups(rows, keys)
    n_skewed_rows = skewed_groups.agg(F.sum("n_rows")).first()[0]
    if n_skewed_rows is None:
        return OrderedGroups(rows, keys, order_by)

    n_slices = _SLICES_PER_TASK * min(
        math.ceil(n_skewed_rows / max_rows), get_shuffle_partitions(spark)
    )
    skewed_keys = stage(skewed_groups.select(*keys))
    sort_columns = [F.asc_nulls_last(name) for name in (*keys, *order_by)]
    repartitioned = repartition_by_range_evenly(
        lookup(rows, skewed_keys, keys, "left_semi"), sort_columns, n_slices
    )
    sliced = stage(repartitioned.withColumn(_SLICE, F.spark_partition_id()))
    combined = lookup(rows, skewed_keys, keys, "left_anti").unionByName(
        sliced, allowMissingColumns=True
    )
    return OrderedGroups(combined, keys, order_by)


@dataclasses.dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows returned by ``order_groups``. Chain window operations, then read the result from ``rows``."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return self._holding(self._rows.where(condition))

    def with_row_number(self, name: str) -> OrderedGroups:
        """Add a 1-based bigint row number within each group."""
        return self._with_total(
            name, F.row_number().over(self._window).cast("bigint"), F.count("*")
        )

    def with_rows_before(self, name: str) -> OrderedGroups:
        """Add the row count of the group's preceding slices, or null if the group is not sliced."""
        if not self._is_sliced:
            return self._holding(
                self._rows.withColumn(name, F.lit(None).cast("bigint"))
            )
        return self._with_total(
            name, F.when(F.col(_SLICE).isNotNull(), 0), F.count("*")
        )

    def with_group_size(self, name: str) -> OrderedGroups:
        """Add the group's total row count to each row."""
        full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        slice_size = F.count("*").over(self._window.rowsBetween(*full_frame))
        if not self._is_sliced:
            return self._holding(self._rows.withColumn(name, slice_size))
        n_other_rows = F.nullif(
            F.sum(_CARRY).over(self._over_slices.rowsBetween(*full_frame))
            - F.col(_CARRY),
            F.lit(0),
        )
        group_size = slice_size + F.coalesce(_CARRY, F.lit(0))
        return self._holding(
            self._carrying(F.count("*"), n_other_rows)
            .withColumn(name, group_size)
            .drop(_CARRY)
        )

    def with_running_total(self, name: str, amount: Column) -> OrderedGroups:
        """Add the cumulative sum of ``amount`` through the current row. ``amount`` must be non-null."""
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_total(name, F.sum(amount).over(running_window), F.sum(amount))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous row's ``value`` (lag), null for a group's first row. ``order`` must have no ties."""
        return self._with_neighbour(name, value, F.lag, F.max_by)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the next row's ``value`` (lead), null for a group's last row. ``order`` must have no ties."""
        return self._with_neighbour(name, value, F.lead, F.min_by)

    @property
    def _is_sliced(self) -> bool:
        return _SLICE in self._rows.columns

    @property
    def _window(self) -> WindowSpec:
        partition_keys = [*self.keys, _SLICE] if self._is_sliced else self.keys
        return Window.partitionBy(*partition_keys).orderBy(
            *[F.asc_nulls_last(name) for name in self.order]
        )

    @property
    def _over_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    def _holding(self, rows: DataFrame) -> OrderedGroups:
        return OrderedGroups(rows, self.keys, self.order)

    def _with_total(
        self, name: str, local_total: Column, slice_agg: Column
    ) -> OrderedGroups:
        if not self._is_sliced:
            return self._holding(self._rows.withColumn(name, local_total))
        offset = F.sum(_CARRY).over(
            self._over_slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        total = local_total + F.coalesce(_CARRY, F.lit(0))
        return self._holding(
            self._carrying(slice_agg, offset).withColumn(name, total).drop(_CARRY)
        )

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        shift_fn: Callable[..., Column],
        boundary_fn: Callable[..., Column],
    ) -> OrderedGroups:
        if not self._is_sliced:
            return self._holding(
                self._rows.withColumn(name, shift_fn(value).over(self._window))
            )
        # Wrap in a struct to distinguish an adjacent row with a null value from a missing row.
        wrapped = F.struct(value.alias("value"))
        sort_key = F.struct(
            *[field for column in self.order for field in (F.isnull(column), column)]
        )
        with_carry = self._carrying(
            boundary_fn(wrapped, sort_key), shift_fn(_CARRY).over(self._over_slices)
        )
        adjacent_value = F.coalesce(shift_fn(wrapped).over(self._window), _CARRY)[
            "value"
        ]
        return self._holding(with_carry.withColumn(name, adjacent_value).drop(_CARRY))

    def _carrying(self, slice_agg: Column, carry_expr: Column) -> DataFrame:
        """Aggregate each slice, evaluate ``carry_expr`` across the group's slices, and join the result to the rows."""
        slice_keys = [*self.keys, _SLICE]
        slice_summaries = (
            self._rows.where(F.col(_SLICE).isNotNull())
            .groupBy(*slice_keys)
            .agg(slice_agg.alias(_CARRY))
        )
        carry_values = slice_summaries.withColumn(_CARRY, carry_expr).where(
            F.col(_CARRY).isNotNull()
        )
        # Safe to broadcast: at most one group spans each slice boundary, so there are fewer rows than slices.
        return lookup(self._rows, F.broadcast(carry_values), slice_keys, "left")


def assign_sequence(
    rows: DataFrame, name: str, order_by: Sequence[str], after: int = 0
) -> tuple[DataFrame, int]:
    """Assign consecutive ids in sort order, starting at ``after`` + 1. Return the rows and the last id assigned.

    Rows are range-partitioned and numbered within each partition, then offset by the preceding row count.
    """
    # Spark stores the row index within the partition in the lower 33 bits of this id.
    row_index = F.monotonically_increasing_id() % 2**33
    sorted_rows = repartition_by_range_evenly(rows, order_by).sortWithinPartitions(
        *order_by
    )
    indexed = stage(
        sorted_rows.withColumns({_SLICE: F.spark_partition_id(), name: row_index})
    )
    first_ids, last_id = [], after
    for slice_id, n_rows in sorted(indexed.groupBy(_SLICE).count().collect()):
        first_ids.append((slice_id, last_id + 1))
        last_id += n_rows
    # Safe to broadcast: one row per slice, bounded by the number of shuffle partitions.
    offsets = F.broadcast(
        create_literal_df(
            rows.sparkSession, first_ids, f"{_SLICE} int, {_CARRY} bigint"
        )
    )
    return (
        indexed.join(offsets, _SLICE)
        .withColumn(name, F.col(name) + F.col(_CARRY))
        .drop(_SLICE, _CARRY),
        last_id,
    )
