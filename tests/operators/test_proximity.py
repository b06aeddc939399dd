import random

import pytest

from tests import brute_force
from tests.support import assert_same_rows, make_df, collect_sorted
from tillworks.operators import chaining, nearest

POINTS_SCHEMA = "id string, kind string, longitude double, latitude double"
# Degrees of longitude per metre at the equator.
DEGREES_PER_METRE = 1 / 111_319.491


def make_places(*positions, kind="bar"):
    return [
        (f"{kind} {n:03d}", kind, float(lon), float(lat))
        for n, (lon, lat) in enumerate(positions)
    ]


def generate_skewed_places():
    """Generate clusters of very different density, plus outliers and points at the poles and across the date line."""
    rng = random.Random(6)

    def sample_cluster(lon, lat, stddev, count):
        return [
            (lon + rng.gauss(0, stddev), lat + rng.gauss(0, stddev))
            for _ in range(count)
        ]

    clustered = (
        sample_cluster(37.6, 55.7, 1e-7, 60)
        + sample_cluster(37.6, 55.7, 0.003, 120)
        + sample_cluster(30, 60, 0.5, 40)
    )
    edge_cases = [
        (179.9999, 10),
        (-179.9999, 10),
        (10, 89.9999),
        (-170, 89.9999),
        (0, -90),
        (-60, -20),
        (100, -45),
    ]
    return [
        *make_places(*clustered, *edge_cases),
        *make_places(*sample_cluster(20, 30, 0.2, 12), (-160, -30), kind="pizzeria"),
        *make_places((37.6, 55.7), kind="restaurant"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_nearest_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BROADCAST_SEEKERS", 20)
    places = generate_skewed_places()
    actual = nearest.find_nearest_neighbours(
        make_df(spark, POINTS_SCHEMA, places)
    ).collect()
    assert_same_rows(actual, brute_force.nearest_neighbours(places), tolerance=1e-5)


def test_colocated_and_equidistant_neighbours_break_ties_by_smallest_id(spark):
    places = make_places(
        (5, 5),
        (5, 5),
        (5, 5),
        (5, 6),
        (21, 0),
        (20, 0),
        (19, 0),
        (180, 3),
        (-180, 3),
        (1, 90),
        (2, 90),
    )
    actual = collect_sorted(
        nearest.find_nearest_neighbours(make_df(spark, POINTS_SCHEMA, places))
    )
    assert [int(row[2][-3:]) for row in actual] == [1, 0, 0, 0, 5, 4, 5, 8, 7, 10, 9]
    assert [i for i, row in enumerate(actual) if row[3] == 0] == [0, 1, 2, 7, 8, 9, 10]


@pytest.mark.parametrize(
    "world",
    [
        pytest.param(generate_skewed_places(), id="uneven"),
        pytest.param(make_places((0, 0), (1, 0), (0, 1)), id="a sphere would tie"),
        pytest.param(make_places((0, 0.1), (179.9, 0)), id="antipodes"),
        pytest.param(
            make_places((1, 1), (2, 2), (2, 2), (1, 1), (1, 1)), id="shared places"
        ),
        pytest.param(
            make_places((1, 1)) + make_places((1, 1), kind="pizzeria"),
            id="no two of a kind",
        ),
        pytest.param([], id="nothing"),
    ],
)
def test_closest_pair_matches_brute_force(spark, world):
    pairs = [
        row
        for row in brute_force.nearest_neighbours(world)
        if row[2] and row[0] < row[2]
    ]
    expected = sorted(pairs, key=lambda row: (row[3], row[0], row[2]))[:1]
    assert_same_rows(
        nearest.closest_pair(make_df(spark, POINTS_SCHEMA, world)).collect(),
        expected,
        tolerance=1e-5,
    )


def compute_clusters(spark, places):
    return brute_force.group_by_label(
        chaining.cluster_points(make_df(spark, POINTS_SCHEMA, places), 150).collect()
    )


@pytest.mark.parametrize(
    "comparisons", [1, chaining.MAX_COMPARISONS], ids=["by refining", "by comparing"]
)
def test_clusters_match_brute_force(spark, monkeypatch, comparisons):
    monkeypatch.setattr(chaining, "MAX_COMPARISONS", comparisons)
    assert compute_clusters(
        spark, generate_skewed_places()
    ) == brute_force.cluster_by_distance(generate_skewed_places(), 150)


def test_cluster_distance_threshold_has_millimetre_precision(spark):
    rng, positions = random.Random(7), []
    for west in (0, 20 + 149.999, 40 + 149.999 + 150.001):
        positions += [
            ((west + offset) * DEGREES_PER_METRE, 0)
            for offset in (0, 20, *[rng.uniform(0, 20) for _ in range(98)])
        ]
    assert sorted(map(len, compute_clusters(spark, make_places(*positions)))) == [
        100,
        200,
    ]


def test_rejects_threshold_too_large_for_euclidean_approximation(spark):
    with pytest.raises(ValueError, match="hop"):
        chaining.cluster_points(make_df(spark, POINTS_SCHEMA, []), 50_000)
