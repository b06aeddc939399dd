import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted, count_rows_written
from tillworks.sources.upkeep import compact_table
from tillworks.sources.upserts import replace_rows_by_key, remove, upsert

SCHEMA = "key int, value int"


def upsert_rows(tx, *rows):
    return upsert(
        tx, "a", make_df(tx.spark, SCHEMA, rows), ["key"], {"value": F.max("value")}
    )


@pytest.fixture
def four_rows(warehouse):
    with warehouse.transaction() as tx:
        upsert_rows(tx, (None, 5), (1, 5), (101, 5), (11, 5))


@pytest.mark.usefixtures("four_rows")
def test_upsert_merges_with_existing_rows_and_returns_merged_rows(warehouse):
    with warehouse.transaction() as tx:
        assert collect_sorted(
            upsert_rows(tx, (None, 6), (1, 9), (1, 8), (101, 0), (2, 7))
        ) == [(None, 6), (1, 9), (2, 7), (101, 5)]
    assert collect_sorted(warehouse.read("a")) == [
        (None, 6),
        (1, 9),
        (2, 7),
        (11, 5),
        (101, 5),
    ]


@pytest.mark.usefixtures("four_rows")
def test_deleted_key_can_be_reinserted_and_compaction_preserves_rows(
    spark, warehouse, warehouse_dir
):
    with warehouse.transaction() as tx:
        remove(tx, "a", make_df(spark, "key int", [(11,), (None,), (201,)]))
        replace_rows_by_key(tx, "a", make_df(spark, SCHEMA, [(11, 1)]), ["key"])
    assert collect_sorted(warehouse.read("a")) == [(1, 5), (11, 1), (101, 5)]
    assert collect_sorted(compact_table(spark, warehouse_dir, "a")) == [
        (1, 5),
        (11, 1),
        (101, 5),
    ]
    assert list(warehouse.snapshot().tables) == ["a"]


@pytest.mark.usefixtures("four_rows")
def test_delta_rows_are_compacted_once_they_outnumber_base_rows(warehouse):
    with warehouse.transaction() as tx:
        upsert_rows(tx, (1, 6), (2, 6), (3, 6))
        assert len(tx.tables) == 2
        upsert_rows(tx, (1, 7), (2, 0))
    assert list(warehouse.snapshot().tables) == ["a"]
    assert collect_sorted(warehouse.read("a")) == [
        (None, 5),
        (1, 7),
        (2, 6),
        (3, 6),
        (11, 5),
        (101, 5),
    ]


def test_small_upsert_into_large_table_writes_only_batch_rows(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(
            "a", spark.range(2_400_000).selectExpr("int(id) AS key", "0 AS value")
        )
    with warehouse.transaction() as tx:
        upsert_rows(tx, *[(key, 1) for key in range(0, 2_400_000, 300_000)])
    assert count_rows_written(warehouse) == 8
    assert warehouse.read("a").agg(F.count("*"), F.sum("value")).first() == (
        2_400_000,
        8,
    )
