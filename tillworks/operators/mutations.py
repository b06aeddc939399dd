"""Inserts, updates and type changes as transformations that return a new version of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.spreading import lookup

# Metadata columns that amendments have in addition to the target table's columns.
REVISION, REMOVED = "revision", "is_removed"


def union_all(dfs: Iterable[DataFrame], *, missing_as_null: bool = False) -> DataFrame:
    """Union one or more DataFrames by name. They must have the same columns unless ``missing_as_null`` is set."""
    return reduce(
        lambda left, right: left.unionByName(
            right, allowMissingColumns=missing_as_null
        ),
        dfs,
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Select and cast columns to match ``schema``. Missing columns get their default, or null if there is none."""
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    defaults = defaults or {}
    unknown_columns = sorted({*rows.columns, *defaults} - set(schema.names))
    if unknown_columns:
        raise ValueError(f"the table has no column named {', '.join(unknown_columns)}")
    values = {
        name: F.col(name) if name in rows.columns else F.lit(defaults.get(name))
        for name in schema.names
    }
    return rows.select(
        [values[field.name].cast(field.dataType).alias(field.name) for field in schema]
    )


def update_where(
    target: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update the rows that satisfy ``condition``. All assignments are evaluated against the original values."""
    return target.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Update the rows that have a match in ``source`` and satisfy ``where``, even if the new value is null.

    ``source`` must have at most one row per key, and its non-key column names must not collide with the target's.
    """
    joined = target.join(source.withColumn("_matched", F.lit(True)), list(keys), "left")
    condition = F.col("_matched") if where is None else F.col("_matched") & where
    return update_where(joined, condition, assignments).select(target.columns)


def apply_amendments(
    target: DataFrame, amendments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert the latest revision of each amended key, or delete the key if that revision is marked as removed."""
    latest_first = Window.partitionBy(*keys).orderBy(F.desc(REVISION))
    latest = amendments.withColumn(REVISION, F.row_number().over(latest_first)).where(
        F.col(REVISION) == 1
    )
    unchanged = lookup(target, amendments.select(*keys), keys, "left_anti")
    return unchanged.unionByName(
        latest.where(~F.col(REMOVED)).drop(REVISION, REMOVED), allowMissingColumns=True
    )


def retype_column(
    rows: DataFrame, column: str, convert: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame]:
    """Convert a column. Return the new table and the original rows whose non-null value was converted to null."""
    original = F.col(column)
    converted = convert(original)
    return rows.withColumn(column, converted), rows.where(
        original.isNotNull() & converted.isNull()
    )
