"""Folds for order-dependent state updates, such as percentage changes that are rounded at every step."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arithmetic import truncated_quotient
from tillworks.operators.ordering import order_groups, max_group_rows
from tillworks.plans.staging import read_staged, stage

FoldFunction = Callable[[Column, Column], Column]


def fold_in_order(
    rows: DataFrame,
    initial_states: DataFrame,
    key: str,
    order_by: Sequence[str],
    step: FoldFunction,
) -> DataFrame:
    """Fold each key's rows in order, adding the ``before`` and ``after`` state to every row.

    ``initial_states`` has the key and its initial ``state``; missing keys start as null. ``step`` takes the
    state and a row struct, and returns the next state. ``order_by`` must have no ties or nulls.

    The steps are neither commutative nor associative, so one key's rows can't be processed in parallel. A key
    that exceeds the per-task row limit is split into chunks, and each pass folds the next chunk of every key.
    """
    max_rows = max_group_rows(rows.sparkSession)
    largest_group_size = rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    if largest_group_size <= max_rows:
        return _fold_chunk(rows, initial_states, key, order_by, step, max_rows)

    numbered = order_groups(rows, [key], order_by).with_row_number("chunk").rows
    chunks = stage(
        numbered.withColumn("chunk", truncated_quotient(F.col("chunk") - 1, max_rows)),
        partition_by="chunk",
    )
    folded_chunks = []
    for chunk_index in range(math.ceil(largest_group_size / max_rows)):
        chunk = chunks.where(F.col("chunk") == chunk_index).drop("chunk")
        folded_chunks.append(
            stage(_fold_chunk(chunk, initial_states, key, order_by, step, max_rows))
        )
        initial_states = (
            folded_chunks[-1]
            .groupBy(key)
            .agg(F.max_by("after", F.struct(*order_by)).alias("state"))
        )
    return read_staged(folded_chunks)


def _fold_chunk(
    rows: DataFrame,
    initial_states: DataFrame,
    key: str,
    order_by: Sequence[str],
    step: FoldFunction,
    max_rows: int,
) -> DataFrame:
    """Fold up to ``max_rows`` rows per key.

    Spark copies an array on every append, so accumulating all states in one array would take quadratic time.
    Instead, the states at the boundaries of small blocks are computed first, then the states within each block.
    """
    block_size = math.isqrt(max_rows)
    value_columns = [
        name for name in rows.columns if name != key and name not in order_by
    ]
    chunks = rows.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(*order_by, *value_columns))).alias("items")
    )
    blocks = F.transform(
        F.sequence(F.lit(1), F.size("items"), F.lit(block_size)),
        lambda start: F.slice("items", start, block_size),
    )
    by_key = chunks.join(initial_states, key, "left").select(
        key, "state", blocks.alias("items")
    )
    by_block = _explode_states(
        by_key, key, lambda state, block: F.aggregate(block, state, step)
    )
    by_row = _explode_states(by_block, key, step)
    before = F.col("state")
    return by_row.select(
        key,
        "items.*",
        before.alias("before"),
        step(before, F.col("items")).alias("after"),
    )


def _explode_states(df: DataFrame, key: str, step: FoldFunction) -> DataFrame:
    """Explode each row of initial ``state`` and ``items`` into one row per item, with the state before that item."""
    states = F.aggregate(
        F.slice("items", 1, F.size("items") - 1),
        F.array("state"),
        lambda acc, item: F.array_append(acc, step(F.element_at(acc, -1), item)),
    )
    return df.select(
        key, F.inline(F.arrays_zip(states, "items")).alias("state", "items")
    )
