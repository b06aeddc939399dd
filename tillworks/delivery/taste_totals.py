"""Incremental order line counts per taste, so that a daily refresh reads only one day of orders.

Ages change daily but birth dates don't, so lines are aggregated by birth date. Each order file is read only by the
first refresh that sees it. Lines before the as-of date are counted immediately, including late-arriving ones, and
the rest are held in a pending table keyed by day.

Two more tables keep the counts correct when a dimension changes. Per-user counts are used to rebuild the counts by
birth date when users change, and the flags each item was counted with are used to detect changes to ordered dishes.
A full refresh runs only if such a dish changed, an order file was rewritten, or the as-of date moved backwards.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.delivery.tables import (
    TASTES,
    DeliveryTables,
    birth_date,
    taste_counts,
    with_taste_flags,
)
from tillworks.functions.dates import day_of
from tillworks.plans.concurrency import run_concurrently
from tillworks.sources.files import (
    FileState,
    compute_files_digest,
    get_files_added_since,
)
from tillworks.sources.key_layout import KeyLayout
from tillworks.sources.warehouse import Transaction

BY_BIRTH_DATE = "tastes_by_birth_date"
BY_USER = "tastes_by_user"
COUNTED_ITEMS = "tastes_counted_items"
WAITING_LINES = "tastes_waiting_lines"
COUNT_COLUMNS = ("lines", *TASTES)

_PROGRESS_KEY = "tastes_counted"


def refresh_taste_counts(
    tx: Transaction, tables: DeliveryTables, as_of: date
) -> DataFrame:
    """Update the counts to cover orders before ``as_of`` and return them by birth date (``born``).

    Only lines that match a known user and dish are counted.
    """
    state, day = tx.marks.get(_PROGRESS_KEY), F.col("day")
    (new_files, order_files), users_digest, has_changed_dish = run_concurrently(
        tx.spark,
        lambda: get_files_added_since(
            tables.order_lines, state and FileState(*state["order_files"])
        ),
        lambda: compute_files_digest(tables.users),
        lambda: state and _has_changed_dish(tx, tables),
    )
    is_incremental = (
        new_files is not None
        and state["as_of"] <= as_of.isoformat()
        and not has_changed_dish
    )
    if (
        new_lines := tables.order_lines_in(new_files) if is_incremental else None
    ) is None:
        new_lines, state = tables.order_lines, None
        for name in (BY_BIRTH_DATE, BY_USER, COUNTED_ITEMS, WAITING_LINES):
            tx.tables.pop(name, None)

    new_lines = new_lines.select(day_of("order_dt").alias("day"), "user_id", "item")
    tx.create(WAITING_LINES, new_lines.schema, layout=KeyLayout("day"))
    uncounted = (
        new_lines.unionByName(
            tx.read(WAITING_LINES, day >= date.fromisoformat(state["as_of"]))
        )
        if state
        else new_lines
    )
    due_lines = uncounted.where(day < as_of)
    users_unchanged = bool(state and users_digest and users_digest == state["users"])
    run_concurrently(
        tx.spark,
        lambda: _merge_counts(tx, tables, due_lines, users_unchanged),
        lambda: _append_counted_items(tx, tables, due_lines),
        lambda: tx.append(WAITING_LINES, new_lines.where(day >= as_of)),
    )
    tx.marks[_PROGRESS_KEY] = {
        "as_of": as_of.isoformat(),
        "order_files": list(order_files),
        "users": users_digest,
    }
    return tx.read(BY_BIRTH_DATE)


def _merge_counts(
    tx: Transaction,
    tables: DeliveryTables,
    order_lines: DataFrame,
    users_unchanged: bool,
) -> None:
    delta = (
        with_taste_flags(order_lines, tables.dishes)
        .groupBy("user_id")
        .agg(*taste_counts())
    )
    birth_dates = tables.users.select("user_id", birth_date(tables.users).alias("born"))
    if users_unchanged:
        counts = (
            tx.append(BY_USER, delta)
            .join(birth_dates, "user_id")
            .drop("user_id")
            .unionByName(tx.read(BY_BIRTH_DATE))
        )
    else:
        user_counts = (
            _sum_counts_by(delta.unionByName(tx.read(BY_USER)), "user_id")
            if tx.has(BY_USER)
            else delta
        )
        counts = tx.replace(BY_USER, user_counts).join(birth_dates, "user_id")
    tx.replace(BY_BIRTH_DATE, _sum_counts_by(counts, "born"))


def _append_counted_items(
    tx: Transaction, tables: DeliveryTables, order_lines: DataFrame
) -> None:
    items = order_lines.select("item").dropna().distinct()
    if tx.has(COUNTED_ITEMS):
        # Unlike an anti join, a left join isn't pushed below the distinct that deduplicates hot keys (best sellers).
        known_items = tx.read(COUNTED_ITEMS).select(
            "item", F.lit(True).alias("is_known")
        )
        items = (
            items.join(known_items, "item", "left")
            .where(F.isnull("is_known"))
            .drop("is_known")
        )
    tx.append(COUNTED_ITEMS, items.join(_get_dish_flags(tables), "item", "left"))


def _has_changed_dish(tx: Transaction, tables: DeliveryTables) -> bool:
    """Return whether any counted item was added to or removed from the dishes table, or had its flags changed."""
    joined_df = (
        tx.read(COUNTED_ITEMS)
        .withColumnRenamed("flags", "counted")
        .join(_get_dish_flags(tables), "item", "left")
    )
    return not joined_df.where(~F.col("flags").eqNullSafe(F.col("counted"))).isEmpty()


def _get_dish_flags(tables: DeliveryTables) -> DataFrame:
    flags = F.array(*[F.col(taste).eqNullSafe(1) for taste in TASTES])
    return tables.dishes.select(F.col("object_id").alias("item"), flags.alias("flags"))


def _sum_counts_by(counts: DataFrame, key: str) -> DataFrame:
    return counts.groupBy(key).agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
