import random

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, collect_sorted, count_rows_read, settings
from tillworks.sources import id_cover
from tillworks.sources.id_cover import build_id_cover
from tillworks.sources.key_layout import ROWS_PER_FILE, KeyLayout
from tillworks.sources.key_reads import MAX_LISTED_KEYS, read_rows_by_keys
from tillworks.sources.upserts import replace_rows_by_key, remove

INT64_BOUNDS = [-(2**63), 2**63 - 1]


def make_ids_df(spark, ids):
    return make_df(spark, "id bigint", [(value,) for value in ids])


def test_consecutive_ids_become_ranges_and_isolated_ids_are_listed(spark):
    ids = [*range(10**9, 10**9 + 100_000), 5, 7, *[10**6] * 3, *INT64_BOUNDS, None]
    cover = build_id_cover(make_ids_df(spark, ids), "id", max_strays=10)
    assert cover.spans == [(10**9, 10**9 + 99_999)]
    assert cover.strays == sorted([5, 7, 10**6, *INT64_BOUNDS]) and cover.has_null
    assert (
        build_id_cover(make_ids_df(spark, []), "id", max_strays=10).filters("id") == []
    )


@pytest.mark.parametrize(
    ("max_strays", "max_cells"), [(0, 1000), (1000, 1000), (1000, 3)]
)
def test_every_id_matches_exactly_one_filter(spark, monkeypatch, max_strays, max_cells):
    monkeypatch.setattr(id_cover, "_MAX_CELLS", max_cells)
    rng = random.Random(0)
    starts = [rng.randrange(-(10**9), 10**9) for _ in range(200)]
    ids_df = make_ids_df(
        spark,
        [
            *(start + n for start in starts for n in range(rng.randint(1, 4))),
            *INT64_BOUNDS,
            None,
        ],
    )
    cover = build_id_cover(ids_df, "id", max_strays)
    n_matches = sum(
        condition.eqNullSafe(True).cast("int") for condition in cover.filters("id")
    )
    assert collect_sorted(ids_df.select(n_matches).distinct()) == [(1,)]
    assert (
        len(cover.spans) <= 32
        and len(cover.strays) <= max_strays
        and len(cover.cells) <= max_cells
    )


@pytest.mark.parametrize(
    "layout", [KeyLayout("id"), KeyLayout("id", buckets=4, range_bits=16)]
)
def test_lookup_of_recent_id_range_and_scattered_old_ids_scans_few_rows(
    spark, warehouse, layout
):
    lookup_ids = [*range(7, 190_000, 19_000), *range(198_000, 200_000)]
    actual = []
    with settings(spark, {ROWS_PER_FILE: 5000}):
        with warehouse.transaction() as tx:
            tx.replace("orders", spark.range(200_000), layout=layout)
        n_read = count_rows_read(
            spark,
            lambda: actual.extend(
                collect_sorted(
                    read_rows_by_keys(tx, "orders", make_ids_df(spark, lookup_ids))
                )
            ),
        )
    assert actual == [(value,) for value in lookup_ids]
    assert n_read <= 10_000


def test_range_and_point_lookups_return_each_current_row_once(spark, warehouse):
    schema, large_id = "id bigint, value int", 10**12
    with warehouse.transaction() as tx:
        replace_rows_by_key(
            tx,
            "a",
            make_df(
                spark,
                schema,
                [(key, 0) for key in (None, 1, 2, 3, 4, 5, large_id, 2 * large_id)],
            ),
            ["id"],
        )
        replace_rows_by_key(
            tx, "a", make_df(spark, schema, [(2, 1), (large_id, 1)]), ["id"]
        )
        remove(tx, "a", make_ids_df(spark, [1, 2 * large_id]))
    with settings(spark, {MAX_LISTED_KEYS: 1}):
        result_df = read_rows_by_keys(
            tx, "a", make_ids_df(spark, [None, 1, 2, 4, large_id, 2 * large_id])
        )
        assert collect_sorted(result_df) == [(None, 0), (2, 1), (4, 0), (large_id, 1)]
