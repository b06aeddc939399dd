"""Checksums and column profiles for reconciling two copies of a table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillworks.functions.arithmetic import or_zero
from tillworks.operators.mutations import union_all


class Fingerprint(NamedTuple):
    """An order-independent checksum of a DataFrame's rows. Collisions are possible but very unlikely."""

    n_rows: int
    digest: int


def fingerprint(rows: DataFrame) -> Fingerprint:
    """Compute the row count and the sum of row hashes, forcing evaluation of every value in ``rows``."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(
        *[expr for name in rows.columns for expr in (F.isnull(name), name)]
    )
    n_rows, digest = rows.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38,0)"))
    ).first()
    return Fingerprint(n_rows, int(digest or 0))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``n_rows``, ``n_nulls``, exact ``n_distinct`` and ``n_chars`` (strings only) per table and column."""
    return union_all(
        _profile_table(rows).select(F.lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )


def _profile_table(rows: DataFrame) -> DataFrame:
    """Profile all columns in a single scan, partially aggregating value counts before the shuffle."""
    value_counts = rows.groupingSets(
        [[name] for name in rows.columns], *rows.columns
    ).agg(F.count("*").alias("_copies"), F.grouping_id().alias("_set"))
    frequency = F.col("_copies")
    # Any single grouping set covers all rows. Its grouping id has a bit set for each excluded column.
    last_column_grouping_id = 2 ** len(rows.columns) - 2
    n_rows = or_zero(F.sum(F.when(F.col("_set") == last_column_grouping_id, frequency)))

    def build_column_stats(field: StructField) -> Column:
        value = F.col(field.name)
        n_chars = (
            or_zero(F.sum(frequency * F.length(value)))
            if isinstance(field.dataType, StringType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            n_rows.alias("n_rows"),
            (n_rows - or_zero(F.sum(F.when(value.isNotNull(), frequency)))).alias(
                "n_nulls"
            ),
            F.count(value).alias("n_distinct"),
            n_chars.cast("bigint").alias("n_chars"),
        )

    return value_counts.agg(
        F.array(*map(build_column_stats, rows.schema)).alias("columns")
    ).select(F.inline("columns"))
