import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted, count_rows_read, settings
from tillworks.sources.key_layout import ROWS_PER_FILE, KeyLayout, build_range_layout
from tillworks.sources.key_reads import MAX_LISTED_KEYS, read_rows_by_keys
from tillworks.sources.upserts import replace_rows_by_key, remove


def test_bloom_filters_prune_string_keys_when_min_max_stats_cannot(spark, warehouse):
    df = spark.range(160_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("key"), "id"
    )
    keys_df = make_df(
        spark, "key string", collect_sorted(df.where("id % 8000 = 0"), "key")
    )
    with settings(spark, {ROWS_PER_FILE: 5000}), warehouse.transaction() as tx:
        tx.replace("keyed", df, layout=KeyLayout("key"))
    matched_rows = []
    assert (
        count_rows_read(
            spark,
            lambda: matched_rows.extend(
                read_rows_by_keys(tx, "keyed", keys_df).collect()
            ),
        )
        <= 22 * 500
    )
    assert sorted(row["id"] for row in matched_rows) == list(range(0, 160_000, 8000))
    with settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        assert (
            count_rows_read(
                spark, lambda: read_rows_by_keys(tx, "keyed", keys_df).collect()
            )
            > 100_000
        )


@pytest.mark.parametrize(("n_keys", "is_pushed"), [(300, True), (5000, False)])
def test_string_key_pushdown_over_many_row_groups_depends_on_key_count(
    spark, warehouse, n_keys, is_pushed
):
    df = spark.range(150_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("key"), "id"
    )
    keys_df = make_df(
        spark, "key string", collect_sorted(df.where(F.col("id") < n_keys), "key")
    )
    matched_rows = []
    with settings(spark, {ROWS_PER_FILE: 1000}), warehouse.transaction() as tx:
        tx.replace("keyed", df, layout=KeyLayout("key"))
        n_read = count_rows_read(
            spark,
            lambda: matched_rows.extend(
                read_rows_by_keys(tx, "keyed", keys_df).collect()
            ),
        )
    assert sorted(row["id"] for row in matched_rows) == list(range(n_keys))
    assert (n_read <= 300 * 100) == is_pushed


@pytest.mark.parametrize("max_listed_keys", [0, 10])
def test_key_lookup_returns_current_rows_above_and_below_key_list_limit(
    spark, warehouse, max_listed_keys
):
    schema = "key string, part int, value int"
    with warehouse.transaction() as tx:
        replace_rows_by_key(
            tx,
            "a",
            make_df(
                spark, schema, [(key, n, 0) for key in (None, "a", "b") for n in (1, 2)]
            ),
            ["key", "part"],
        )
        replace_rows_by_key(
            tx, "a", make_df(spark, schema, [("a", 1, 5)]), ["key", "part"]
        )
        remove(tx, "a", make_df(spark, "key string, part int", [("b", 2)]))
    keys_df = make_df(
        spark, "key string, part int", [(None, 2), ("a", 1), ("b", 2), ("c", 1)]
    )
    with settings(spark, {MAX_LISTED_KEYS: max_listed_keys}):
        assert collect_sorted(read_rows_by_keys(tx, "a", keys_df)) == [
            (None, 2, 0),
            ("a", 1, 5),
        ]


def test_range_layout_follows_typical_key_spacing_and_outliers_share_partitions(
    spark, warehouse
):
    key = F.when(F.col("id") < 200, F.xxhash64("id")).otherwise(
        F.col("id") * 1000 + F.col("id") % 2 * 10**15
    )
    df = spark.range(32_000).select(key.alias("key"))
    with settings(spark, {ROWS_PER_FILE: 1024}):
        layout = build_range_layout(df, "key")
    range_sizes = dict(df.groupBy(layout.key_range).count().collect())
    assert len(range_sizes) <= 64 and max(range_sizes.values()) < 10_000
    assert all(
        layout.range_of(key) == range_id
        for key, range_id in df.select("key", layout.key_range).take(300)
    )
    assert build_range_layout(df.limit(0), "key").buckets == layout.buckets == 4
