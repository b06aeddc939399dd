"""Top-N per group, min/max filters and exact percentiles."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.ordering import order_groups
from tillworks.operators.spreading import lookup
from tillworks.plans.staging import stage


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their row number in ``place``.

    For ``n`` up to 1000 Spark also applies the limit before the shuffle, so each input partition shuffles
    at most ``n`` rows of a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).where(F.col("place") <= n)


def filter_to_extremes(
    rows: DataFrame, column: str, *agg_fns: Callable[[str], Column]
) -> DataFrame:
    """Return rows whose ``column`` equals the global result of any of ``agg_fns``, such as ``F.max``."""
    staged = stage(rows)
    extreme_values = staged.agg(*[agg_fn(column) for agg_fn in agg_fns]).first()
    return staged.where(F.col(column).isin(list(extreme_values)))


def summarize_distribution(
    rows: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``n``, ``mean`` and the named exact nearest-rank percentiles of ``column`` for each group.

    ``column`` must be a non-null integer or decimal. Spark's built-in exact percentile holds a group's distinct
    values in one task, so this builds a distributed histogram and derives ranks from its cumulative counts.
    """
    histogram = stage(rows.groupBy(*keys, column).agg(F.count("*").alias("_weight")))
    weight = F.col("_weight")
    group_sizes = histogram.groupBy(*keys).agg(F.sum(weight).alias("n"))
    ranked = (
        order_groups(histogram, keys, [column]).with_running_total("_rank", weight).rows
    )
    mean = F.sum(F.col(column) * weight.cast("decimal(17,0)")).cast("double") / F.col(
        "n"
    )
    percentile_aggs = [
        F.min(
            F.when(F.col("_rank") * 100 >= F.col("n") * percent, F.col(column))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        lookup(ranked, group_sizes, keys)
        .groupBy(*keys, "n")
        .agg(mean.alias("mean"), *percentile_aggs)
    )
