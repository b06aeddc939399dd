import itertools
import random

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, sort_rows, collect_sorted, settings
from tillworks.operators.folding import fold_in_order
from tillworks.operators.ordering import MAX_GROUP_ROWS, assign_sequence, order_groups

SCHEMA = "key string, at int, amount int"


def records():
    """Return shuffled rows for two hot keys (one null) and many small keys. Each key has one row with a null `at`."""
    rng = random.Random(2)
    group_sizes = {"hot": 300, None: 120} | {
        f"key {n}": rng.randint(1, 5) for n in range(30)
    }
    rows = [
        (key, at or None, rng.choice([None, -2, 1, 5]))
        for key, size in group_sizes.items()
        for at in range(size)
    ]
    return rng.sample(rows, len(rows))


def iter_sorted_groups(rows):
    for _, group in itertools.groupby(sort_rows(rows), lambda row: row[0]):
        yield sorted(group, key=lambda row: (row[1] is None, row[1]))


@pytest.mark.parametrize("limit", [20, 10_000], ids=["sliced", "whole"])
def test_window_functions_match_sequential_reference(spark, limit):
    expected = []
    for group in iter_sorted_groups(records()):
        amounts = [row[2] for row in group]
        totals = itertools.accumulate(amount or 0 for amount in amounts)
        window_values = zip(
            itertools.count(1),
            totals,
            [None, *amounts],
            [*amounts[1:], None],
            itertools.repeat(len(group)),
        )
        expected += [(*row, *values) for row, values in zip(group, window_values)]
    amount = F.col("amount")
    with settings(spark, {MAX_GROUP_ROWS: limit}):
        ordered = order_groups(make_df(spark, SCHEMA, records()), ["key"], ["at"])
    ordered = ordered.with_row_number("n").with_running_total(
        "total", F.coalesce(amount, F.lit(0))
    )
    ordered = (
        ordered.with_previous("before", amount)
        .with_next("after", amount)
        .with_group_size("size")
    )
    assert collect_sorted(ordered.rows) == sort_rows(expected)


@pytest.mark.usefixtures("as_if_large")
def test_lag_skips_slices_emptied_by_filter(spark):
    ordered = order_groups(
        make_df(spark, SCHEMA, [("hot", at, at) for at in range(400)]), ["key"], ["at"]
    )
    filtered = (
        ordered.where(F.col("at").isin(0, 399))
        .with_previous("before", F.col("at"))
        .with_row_number("n")
    )
    assert collect_sorted(filtered.rows, "at", "before", "n") == [
        (0, None, 1),
        (399, 0, 2),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_group_of_duplicate_rows_does_not_skew_partitions(spark):
    duplicates = spark.range(6400, numPartitions=64).select(
        F.lit("hot").alias("key"), F.lit(1).alias("at")
    )
    numbered = (
        order_groups(duplicates, ["key"], ["at"])
        .with_row_number("n")
        .rows.select("n", F.spark_partition_id())
    )
    row_numbers, partition_ids = zip(*collect_sorted(numbered))
    assert row_numbers == tuple(range(1, 6401))
    assert (
        max(partition_ids.count(partition_id) for partition_id in set(partition_ids))
        < 6400 / 3
    )


@pytest.mark.usefixtures("as_if_large")
def test_sequence_continues_without_gaps(spark):
    ids_df, last_id = assign_sequence(
        spark.range(500).select((-F.col("id")).alias("at")), "id", ["at"], after=41
    )
    assert collect_sorted(ids_df) == [(at, 541 + at) for at in range(-499, 1)]
    assert last_id == 541


@pytest.mark.parametrize("limit", [90, 10_000], ids=["in chunks", "in one pass"])
def test_fold_processes_each_row_once_in_order(spark, limit):
    rows = [(key, at, amount or 0) for key, at, amount in records() if key and at]
    expected = []
    for group in iter_sorted_groups(rows):
        state = 7 if group[0][0] != "key 3" else None
        for row in group:
            previous_state, state = state, (
                None if state is None else (state * 31 + row[2]) % 1009
            )
            expected.append((*row, previous_state, state))
    initial_states = make_df(
        spark,
        "key string, state int",
        [(key, 7) for key in {row[0] for row in rows} - {"key 3"}],
    )

    def update_state(state, row):
        return F.pmod(state * 31 + row["amount"], F.lit(1009))

    with settings(spark, {MAX_GROUP_ROWS: limit}):
        folded = fold_in_order(
            make_df(spark, SCHEMA, rows), initial_states, "key", ["at"], update_state
        )
    assert collect_sorted(folded) == sort_rows(expected)
