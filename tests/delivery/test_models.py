"""Tests for the delivery ML models on holdout data and edge-case input."""

import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted,
    sample_dir,
)
from tillworks.delivery import queries
from tillworks.delivery.recommendations import recommend
from tillworks.delivery.risk import score_unpaid_risk
from tillworks.delivery.tables import DeliveryTables
from tillworks.delivery.tastes import segment_users_by_taste

ORDER_LINES_SQL = """(SELECT user_id, order_dt, unnest(order_items).item AS item FROM delivery_orders WHERE user_id NOTNULL)
           JOIN dishes ON item = object_id"""


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward"])
def tables_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


@pytest.mark.parametrize(
    "entry_point",
    [
        queries.unpaid_order_risk,
        queries.user_taste_segments,
        queries.dish_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, entry_point):
    assert entry_point(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "entry_point", [queries.unpaid_order_risk, queries.user_taste_segments]
)
def test_scoring_does_not_serialize_spark_session(spark, awkward_dir, entry_point):
    # A fitted model can retain a reference to its SparkSession, which is not serializable after observing a metric.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert entry_point(spark, awkward_dir).collect()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_risk_meets_auc_and_calibration_thresholds_on_holdout(spark, scale):
    holdout = (
        queries.unpaid_order_risk(spark, sample_dir(scale))
        .where("NOT is_training")
        .toPandas()
    )
    n_unpaid = holdout["unpaid"].sum()
    n_paid = (~holdout["unpaid"]).sum()
    roc_auc = (
        holdout["risk"].rank()[holdout["unpaid"]].sum() - n_unpaid * (n_unpaid + 1) / 2
    ) / (n_unpaid * n_paid)
    assert roc_auc >= 0.62
    assert abs(holdout["risk"].mean() - holdout["unpaid"].mean()) <= 0.05


def test_risk_scores_edge_case_orders_without_holdout_label_leakage(spark, awkward_dir):
    tables = DeliveryTables.load(spark, awkward_dir)
    scored_rows = collect_sorted(
        score_unpaid_risk(tables.orders, tables.order_statuses, queries.TRAINING_CUTOFF)
    )
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT order_id, order_dt < '2021-10-01',
                  NOT EXISTS (FROM order_statuses s WHERE s.order_id = o.order_id AND status_id = 2)
           FROM delivery_orders o WHERE order_dt NOTNULL ORDER BY ALL"""
    )
    assert [row[:3] for row in scored_rows] == expected.fetchall()
    assert all(0 < row[3] < 1 for row in scored_rows)

    training_statuses = tables.order_statuses.join(
        tables.orders.where("order_dt < '2021-10-01'"), "order_id", "left_semi"
    )
    scores_without_holdout_labels = collect_sorted(
        score_unpaid_risk(tables.orders, training_statuses, queries.TRAINING_CUTOFF),
        "order_id",
        "risk",
    )
    assert_same_rows(
        scores_without_holdout_labels, [(row[0], row[3]) for row in scored_rows]
    )


def test_risk_with_no_paid_orders_in_training_data(spark):
    orders = make_df(
        spark,
        "delivery_orders",
        [(1, datetime(2021, 1, 1)), (2, datetime(2021, 11, 1))],
    )
    scored_df = score_unpaid_risk(
        orders, make_df(spark, "order_statuses", []), queries.TRAINING_CUTOFF
    )
    assert collect_sorted(scored_df, "risk") == [(2 / 3,)] * 2


@pytest.mark.parametrize(
    "devices",
    [("same", "same"), ("pays", "never pays")],
    ids=["no signal", "perfect signal"],
)
def test_risk_stays_finite_on_degenerate_training_orders(spark, devices):
    orders = make_df(
        spark,
        "delivery_orders",
        [(n, datetime(2021, 1, 1), None, devices[n % 2]) for n in range(2000)],
    )
    statuses = make_df(spark, "order_statuses", [(n, 2) for n in range(0, 2000, 2)])
    risks = (
        score_unpaid_risk(orders, statuses, queries.TRAINING_CUTOFF)
        .select("unpaid", "risk")
        .distinct()
    )
    (_, paid_risk), (_, unpaid_risk) = collect_sorted(risks)
    assert 0 < paid_risk <= unpaid_risk < 1
    assert unpaid_risk == pytest.approx(
        0.5 if devices[0] == devices[1] else 1, abs=0.02
    )


def test_segments_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, tables_dir
):
    users = queries.user_taste_segments(spark, tables_dir).collect()
    shares_sql = (
        "avg(if(spicy = 1, 1, 0)), avg(if(fish = 1, 1, 0)), avg(if(meat = 1, 1, 0))"
    )
    expected = (
        connect_duckdb(tables_dir)
        .sql(f"SELECT user_id, {shares_sql} FROM {ORDER_LINES_SQL} GROUP BY ALL")
        .fetchall()
    )
    assert_same_rows([user[:4] for user in users], expected)

    features = np.array([user[1:4] for user in users])
    segments = np.array([user["segment"] for user in users])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), segments]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.02
    assert (assigned_distances**2).sum() <= 0.6 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_fewer_distinct_feature_vectors_than_segments(spark):
    order_lines = make_df(spark, "user_id string, item bigint", [("a", 1), ("b", 1)])
    assert collect_sorted(
        segment_users_by_taste(order_lines, make_df(spark, "dishes", [(1,)])), "segment"
    ) == [(0,), (0,)]


def items_by_user(data_dir, condition):
    result = connect_duckdb(data_dir).sql(
        f"SELECT user_id, list(item) FROM {ORDER_LINES_SQL} WHERE {condition} GROUP BY ALL"
    )
    return {user: set(items) for user, items in result.fetchall()}


def get_recommendations_by_user(spark, data_dir):
    """Return each user's recommendations as (rank, item, score) rows, sorted by rank."""
    by_user = {}
    for user, *recommendation in collect_sorted(
        queries.dish_recommendations(spark, data_dir)
    ):
        by_user.setdefault(user, []).append(recommendation)
    return by_user


def test_recommends_up_to_five_unseen_dishes_per_user(spark, tables_dir):
    seen_items = items_by_user(tables_dir, "order_dt < '2021-10-01'")
    recommendations = get_recommendations_by_user(spark, tables_dir)
    catalogue = set().union(*seen_items.values())
    assert set(recommendations) == {
        user for user, items in seen_items.items() if items != catalogue
    }
    for user, rows in recommendations.items():
        ranks, items, scores = zip(*rows)
        assert ranks == tuple(
            range(1, min(5, len(catalogue) - len(seen_items[user])) + 1)
        )
        assert (
            len(set(items)) == len(items)
            and catalogue.issuperset(items)
            and seen_items[user].isdisjoint(items)
        )
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    data_dir = sample_dir("sf0.1")
    seen_items = items_by_user(data_dir, "order_dt < '2021-10-01'")
    holdout_items = items_by_user(data_dir, "order_dt >= '2021-10-01'")
    buyer_counts = Counter(item for items in seen_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    model_hits = baseline_hits = 0
    for user, rows in get_recommendations_by_user(spark, data_dir).items():
        baseline_items = [
            item
            for item in best_sellers[: len(seen_items[user]) + 5]
            if item not in seen_items[user]
        ][:5]
        model_hits += not holdout_items.get(user, set()).isdisjoint(
            row[1] for row in rows
        )
        baseline_hits += not holdout_items.get(user, set()).isdisjoint(baseline_items)
    assert model_hits >= 1.2 * baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_recommends_remaining_items_when_user_has_ordered_nearly_all(spark):
    before_cutoff = datetime(2021, 1, 1)
    cutoff = datetime(2021, 10, 1)
    records = [("glutton", before_cutoff, item) for item in range(98)] + [
        ("other", before_cutoff, 98),
        ("other", cutoff, 99),
    ]
    order_lines = make_df(
        spark, "user_id string, order_dt timestamp_ntz, item bigint", records
    )
    recommendations = recommend(
        order_lines,
        make_df(spark, "dishes", [(item,) for item in range(100)]),
        cutoff.date(),
    )
    assert collect_sorted(recommendations, "user_id", "item") == [
        ("glutton", 98),
        *[("other", item) for item in range(5)],
    ]


def test_risk_model_learns_high_cardinality_city_feature(spark):
    records = [
        {"order_id": n, "order_dt": datetime(2021, 1, 1), "city_id": n % 250}
        for n in range(25_000)
    ]
    # 90% of orders are paid in cities with an even ID, and 10% in cities with an odd ID.
    statuses = [(n, 2) for n in range(25_000) if (n % 2 == 0) != (n // 250 % 10 == 0)]
    orders = make_df(spark, "delivery_orders", records)
    scored_df = score_unpaid_risk(
        orders, make_df(spark, "order_statuses", statuses), queries.TRAINING_CUTOFF
    )
    mean_risks = scored_df.groupBy(F.col("order_id") % 2).agg(F.avg("risk"))
    assert_same_rows(mean_risks.collect(), [(0, 0.1), (1, 0.9)], tolerance=0.01)
