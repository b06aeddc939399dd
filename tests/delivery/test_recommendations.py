"""Tests for recommendations: correctness against a brute-force reference, and shuffle volume."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

from tests.support import (
    LARGE_SCALE_CONF,
    make_df,
    collect_sorted,
    count_rows_shuffled,
    settings,
)
from tillworks.delivery.recommendations import recommend

PAST = datetime(2021, 1, 1)
LATER = date(2022, 1, 1)


def brute_force_recommendations(lines, dishes, n):
    lists_by_item = defaultdict(list)
    buyer_counts = defaultdict(Counter)
    weights = defaultdict(Counter)
    for item, restaurant in dishes:
        lists_by_item[item] += filter(None, [restaurant, "overall"])
    purchases = Counter(lines)
    for (user, item), count in purchases.items():
        for list_id in lists_by_item[item]:
            buyer_counts[list_id][item] += 1
            weights[user][list_id] = (
                5 if list_id == "overall" else weights[user][list_id] + count
            )
    for user in sorted(weights):
        scores = Counter()
        for list_id, weight in weights[user].items():
            total = buyer_counts[list_id].total()
            scores |= {
                item: weight * (count / total)
                for item, count in buyer_counts[list_id].items()
            }
        top_items = sorted(
            (-score, item)
            for item, score in scores.items()
            if (user, item) not in purchases
        )[:n]
        yield from (
            (user, rank, item, -score)
            for rank, (score, item) in enumerate(top_items, 1)
        )


@pytest.mark.parametrize(("n", "changed"), [(5, LARGE_SCALE_CONF), (70, {})])
def test_recommendations_match_brute_force(spark, n, changed):
    # Two large menus, a small one and dishes with a null restaurant. One dish is duplicated, and one is on two menus.
    restaurant_ids = ["a" * 32] * 100 + ["b" * 32] * 70 + ["c" * 32] * 3 + [None] * 7
    dishes = [
        *enumerate(restaurant_ids),
        (1, restaurant_ids[1]),
        (0, restaurant_ids[100]),
    ]
    rng = random.Random(0)
    lines = [
        (f"regular {size}", item)
        for size in (1, 58, 59, 60, 63, 64, 65, 99, 178, 180)
        for item in range(size)
    ]
    lines += [
        (f"guest {user}", rng.randrange(100, 190))
        for user in range(30)
        for _ in range(user)
    ]
    lines += [("fan", 63)] * 9 + [
        ("stranger", 999),
        ("stranger", None),
        ("drifter", 179),
    ]
    order_lines_df = make_df(
        spark,
        "user_id string, item bigint, order_dt timestamp_ntz",
        [(*line, PAST) for line in lines],
    )
    with settings(spark, changed):
        recommendations_df = recommend(
            order_lines_df,
            make_df(spark, "object_id bigint, rest_id string", dishes),
            LATER,
            n,
        )
        assert collect_sorted(recommendations_df) == list(
            brute_force_recommendations(lines, dishes, n)
        )


@pytest.mark.usefixtures("as_if_large")
def test_candidates_are_shuffled_once_without_broadcast(spark):
    n_users, n = 2000, 10
    lines_df = spark.range(n_users).selectExpr(
        "string(id) user_id", "id % 50 item", "timestamp_ntz'2021-01-01' order_dt"
    )
    dishes_df = spark.range(50).selectExpr(
        "id AS object_id", "md5(string(id % 2)) AS rest_id"
    )
    n_candidates = 2 * n * n_users
    assert (
        count_rows_shuffled(
            spark, lambda: recommend(lines_df, dishes_df, LATER, n).collect()
        )
        < 1.5 * n_candidates
    )
