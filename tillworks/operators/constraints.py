"""Queries that validate key and domain constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.mutations import union_all


class ConstraintError(ValueError):
    """Raised when tables about to be published violate a constraint."""


@dataclass(frozen=True)
class Domain:
    """Domain constraint on a column. ``allowed`` is a list or range of values; None allows any value."""

    column: str
    nullable: bool = False
    allowed: Collection[object] | None = None

    def breaches(self) -> dict[str, Column]:
        """Map each rule name to the condition under which a row violates that rule."""
        value = F.col(self.column)
        rules = {} if self.nullable else {"not_null": value.isNull()}
        if self.allowed is not None:
            rules["allowed_value"] = ~value.isin(list(self.allowed))
        return rules


def find_primary_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key columns, ``n_rows`` and ``problem`` for each key that contains a null or is duplicated."""
    has_null = F.array_contains(F.array(*[F.isnull(key) for key in keys]), True)
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    problem = F.when(has_null, "null_key").when(F.col("n_rows") > 1, "duplicate")
    return key_counts.withColumn("problem", problem).dropna(subset="problem")


def find_foreign_key_violations(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Return ``orphan_value`` and ``n_rows`` for each non-null child value with no matching parent row.

    Both sides are unioned and aggregated together, so hot keys are partially aggregated before the shuffle.
    Spark would push an anti join below the aggregation.
    """
    child_keys = child.select(
        F.col(column).alias("orphan_value"), F.lit(False).alias("in_parent")
    )
    parent_keys = parent.select(
        F.col(parent_column).alias("orphan_value"), F.lit(True).alias("in_parent")
    )
    return (
        child_keys.unionByName(parent_keys)
        .where("orphan_value IS NOT NULL")
        .groupBy("orphan_value")
        .agg(F.count("*").alias("n_rows"), F.bool_or("in_parent").alias("in_parent"))
        .where("NOT in_parent")
        .drop("in_parent")
    )


def domain_violations(rows: DataFrame, domains: Sequence[Domain]) -> DataFrame:
    """Return rows that violate a domain constraint, with a ``violations`` array of (column_name, rule, bad_value)."""
    has_violation, violations = F.lit(False), []
    for domain in domains:
        for rule, is_violated in domain.breaches().items():
            violation = F.struct(
                F.lit(domain.column).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(domain.column).cast("string").alias("bad_value"),
            )
            violations.append(F.when(is_violated, violation))
            has_violation |= is_violated
    return rows.where(has_violation).withColumn(
        "violations", F.array_compact(F.array(*violations))
    )


def require_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise ConstraintError if any violations DataFrame is non-empty, listing every violated constraint."""
    labelled = union_all(
        df.select(F.lit(name).alias("constraint")) for name, df in violations.items()
    )
    violation_counts = sorted(labelled.groupBy("constraint").count().collect())
    if violation_counts:
        raise ConstraintError(
            "; ".join(
                f"{name}: {count} violation(s)" for name, count in violation_counts
            )
        )
