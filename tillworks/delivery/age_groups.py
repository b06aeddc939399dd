"""Daily summary of the cumulative share of spicy, fish and meat dishes ordered by each age group."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.delivery.tables import (
    TASTES,
    DeliveryTables,
    birth_date,
    taste_counts,
    with_taste_flags,
)
from tillworks.delivery.taste_totals import COUNT_COLUMNS, refresh_taste_counts
from tillworks.functions.arithmetic import percentage
from tillworks.functions.dates import anniversary, day_of, timestamp_literal
from tillworks.sources.warehouse import Transaction

SUMMARY_TABLE = "age_group_preferences"

# Maps each age group label to its maximum age (inclusive). Other and unknown ages fall into OTHER_AGES.
AGE_GROUPS = {"0-20": 20, "20-30": 30, "30-40": 40}
OTHER_AGES = "40-100"


def preferences_as_of(tables: DeliveryTables, as_of: date) -> DataFrame:
    """Compute the summary from all orders before ``as_of``. The report date is the previous day."""
    return shares_by_age(_count_lines_per_user(tables, as_of), as_of)


def shares_by_age(counts: DataFrame, as_of: date) -> DataFrame:
    """Compute the summary from total (``lines``) and per-taste order line counts by birth date (``born``)."""
    age_group = F.lit(OTHER_AGES)
    for transition_date, _, label in _age_group_transitions(F.col("born")):
        age_group = F.when(transition_date <= as_of, label).otherwise(age_group)
    totals = (
        counts.groupBy(age_group.alias("age_group")).agg(*_sums()).where("lines > 0")
    )
    return _as_percentages(totals, F.lit(as_of))


def preferences_between(
    tables: DeliveryTables, start_date: date, end_date: date
) -> DataFrame:
    """Compute the summary for each report date from ``start_date`` to ``end_date`` in one pass over the orders.

    An order line counts toward an age group from the day after the order and moves when its user changes group.
    Only these deltas are aggregated, and a running total by date gives each day's counts.
    """
    first_as_of = start_date + timedelta(1)
    last_as_of = end_date + timedelta(1)
    counted_from = F.col("counted_from")
    line_counts = _count_lines_per_user(
        tables,
        last_as_of,
        F.greatest(day_of("order_dt") + 1, F.lit(first_as_of)).alias("counted_from"),
    )

    def make_delta(day: Column, age_group: str, sign: int) -> Column:
        effective_date = F.when(day.isNotNull(), F.greatest(day, counted_from))
        return F.struct(
            effective_date.alias("day"),
            F.lit(age_group).alias("age_group"),
            F.lit(sign).alias("sign"),
        )

    deltas = [make_delta(counted_from, OTHER_AGES, 1)]
    for transition_date, old_group, new_group in _age_group_transitions(F.col("born")):
        deltas += [
            make_delta(transition_date, old_group, -1),
            make_delta(transition_date, new_group, 1),
        ]
    window = Window.partitionBy("age_group").orderBy("day")
    running_totals = (
        line_counts.groupBy("born", counted_from)
        .agg(*_sums())
        .select(*COUNT_COLUMNS, F.inline(F.array(*deltas)))
        .where(F.col("day") <= last_as_of)
        .groupBy("age_group", "day")
        .agg(
            *[F.sum(F.col(name) * F.col("sign")).alias(name) for name in COUNT_COLUMNS]
        )
        .withColumns({name: F.sum(name).over(window) for name in COUNT_COLUMNS})
        .withColumn(
            "until", F.coalesce(F.lead("day").over(window) - 1, F.lit(last_as_of))
        )
    )
    daily_totals = running_totals.where("lines > 0").withColumn(
        "as_of", F.explode(F.sequence("day", "until"))
    )
    return _as_percentages(daily_totals, F.col("as_of"))


def overwrite_date_range(
    tx: Transaction, summary: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite report dates from ``start_date`` to ``end_date`` with ``summary`` and return that range as stored.

    The table grows by only four rows a day, so it is rewritten in full.
    """
    tx.create(SUMMARY_TABLE, summary.schema)
    in_range = F.col("report_date").between(start_date, end_date)
    return tx.replace(
        SUMMARY_TABLE, tx.read(SUMMARY_TABLE).where(~in_range).unionByName(summary)
    ).where(in_range)


def refresh(tx: Transaction, tables: DeliveryTables, as_of: date) -> DataFrame:
    """Store the summary for the day before ``as_of``, reading only orders not counted by the previous refresh."""
    report_date = as_of - timedelta(1)
    return overwrite_date_range(
        tx,
        shares_by_age(refresh_taste_counts(tx, tables, as_of), as_of),
        report_date,
        report_date,
    )


def _age_group_transitions(date_of_birth: Column) -> list[tuple[Column, str, str]]:
    """Return a user's age group transitions as (date, old group, new group), in chronological order."""
    # Ages are truncated toward zero, so age 0 starts at the birth date minus one year plus one day.
    dates = [
        F.add_months(date_of_birth, -12) + 1,
        *[anniversary(date_of_birth, age + 1) for age in AGE_GROUPS.values()],
    ]
    return list(zip(dates, [OTHER_AGES, *AGE_GROUPS], [*AGE_GROUPS, OTHER_AGES]))


def _count_lines_per_user(
    tables: DeliveryTables, cutoff_date: date, *extra_keys: Column
) -> DataFrame:
    """Count lines of known dishes per known user and add ``born``. Aggregating before the user join avoids skew."""
    order_lines = tables.order_lines.where(
        F.col("order_dt") < timestamp_literal(cutoff_date)
    ).select("user_id", "order_dt", "item")
    return (
        with_taste_flags(order_lines, tables.dishes)
        .groupBy("user_id", *extra_keys)
        .agg(*taste_counts())
        .join(
            tables.users.select("user_id", birth_date(tables.users).alias("born")),
            "user_id",
        )
    )


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def _as_percentages(totals: DataFrame, as_of: Column) -> DataFrame:
    percentages = [
        percentage(F.col(taste), F.col("lines"), "decimal(5,2)").alias(
            f"{taste}_percentage"
        )
        for taste in TASTES
    ]
    return totals.select((as_of - 1).alias("report_date"), "age_group", *percentages)
