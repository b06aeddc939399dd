from functools import partial

import pytest
from pyspark.sql.types import StringType, StructField

from tests.support import SimulatedCrash, collect_sorted
from tillworks.plans.concurrency import run_concurrently


def test_writes_are_isolated_until_commit(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace_all({"a": spark.range(1), "b": spark.range(2)})
        assert tx.read("b").count() == 2
        assert not warehouse.snapshot().tables
    assert set(warehouse.snapshot().tables) == {"a", "b"}


def test_failed_transaction_leaves_only_unused_folders(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace("a", spark.range(1))
    with pytest.raises(SimulatedCrash), warehouse.transaction() as tx:
        tx.append("a", spark.range(5))
        raise SimulatedCrash
    assert (warehouse.version, collect_sorted(warehouse.read("a"))) == (1, [(0,)])
    assert warehouse.unused_folders() == tx.locations("a")[1:]


def test_earlier_versions_stay_readable(spark, warehouse):
    for size in (1, 2):
        with warehouse.transaction() as tx:
            tx.replace("a", spark.range(size))
    assert [warehouse.snapshot(version).read("a").count() for version in (1, 2)] == [
        1,
        2,
    ]
    assert warehouse.unused_folders(versions_to_keep=2) == []
    assert warehouse.unused_folders() == warehouse.snapshot(1).locations("a")


def test_concurrent_transaction_that_commits_second_fails(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction() as outer_tx:
        outer_tx.replace("a", spark.range(1))
        with warehouse.transaction() as inner_tx:
            inner_tx.replace("a", spark.range(2))
    assert warehouse.read("a").count() == 2


def test_read_only_transaction_creates_no_version(spark, warehouse):
    with warehouse.transaction({"a": spark.range(3)}) as tx:
        assert tx.read("a").count() == 3
    assert warehouse.version == 0
    with pytest.raises(LookupError, match="no table 'a'"):
        warehouse.read("a")


def test_seed_is_copied_once_under_concurrent_appends(spark, warehouse):
    for _ in range(2):
        with warehouse.transaction({"a": spark.range(100)}) as tx:
            run_concurrently(
                spark, *[partial(tx.append, "a", spark.range(1)) for _ in range(4)]
            )
    assert warehouse.read("a").count() == 108


def test_table_created_without_seed_is_seeded_later(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append("a", spark.range(1))
    seeds = {"a": spark.range(100)}
    assert warehouse.snapshot(seeds=seeds).read("a").count() == 101
    with warehouse.transaction(seeds) as tx:
        tx.append("a", spark.range(1))
    assert (
        warehouse.read("a").count()
        == warehouse.snapshot(seeds=seeds).read("a").count()
        == 102
    )


def test_add_column_does_not_rewrite_files(spark, warehouse):
    with warehouse.transaction() as tx:
        old_files = tx.replace("a", spark.range(1)).inputFiles()
    with warehouse.transaction() as tx:
        for _ in range(2):
            tx.add_column("a", StructField("note", StringType()))
        tx.append("a", spark.range(1, 2), defaults={"note": "new"})
    assert collect_sorted(warehouse.read("a")) == [(0, None), (1, "new")]
    assert set(old_files) < set(warehouse.read("a").inputFiles())


@pytest.mark.parametrize("partition_by", [None, "parity"])
def test_tiered_compaction_merges_small_writes_except_the_first(
    spark, warehouse, partition_by
):
    write_counts = []
    for i in range(9):
        with warehouse.transaction() as tx:
            tx.append(
                "a",
                spark.range(i, i + 1, 1, 1).selectExpr("id", "id % 2 AS parity"),
                partition_by,
            )
            tx.merge_recent_writes(every=3)
        write_counts.append(len(tx.tables["a"].writes))
    assert write_counts == [1, 2, 2, 3, 4, 3, 4, 5, 2]
    assert warehouse.snapshot(1).tables["a"].writes < tx.tables["a"].writes
    assert collect_sorted(warehouse.read("a")) == [(i, i % 2) for i in range(9)]
