import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import evaluate
from tillworks.functions import geodesy

PAIR_SCHEMA = "lon_1 double, lat_1 double, lon_2 double, lat_2 double"
COORDINATE_COLUMNS = [field.split()[0] for field in PAIR_SCHEMA.split(", ")]


def compute_distances(spark, pairs):
    return evaluate(
        spark,
        PAIR_SCHEMA,
        [tuple(map(float, pair)) for pair in pairs],
        geodesy.distance(*map(F.col, COORDINATE_COLUMNS)),
    )


def random_pairs():
    """Generate point pairs from centimetres to half the globe apart, many near-equatorial, polar or near-antipodal."""
    rng, pairs = random.Random(5), []
    for _ in range(400):
        lon = rng.uniform(-180, 180)
        lat = rng.choice(
            [
                rng.uniform(-90, 90),
                rng.uniform(-90, 90),
                0,
                rng.uniform(-1e-6, 1e-6),
                90,
                -89.9999,
            ]
        )
        max_offset = 10 ** rng.uniform(-7, 2.2)
        is_antipodal = rng.random() < 0.3
        other_lon = (
            lon + 180 * is_antipodal + rng.uniform(-max_offset, max_offset) + 180
        ) % 360 - 180
        other_lat = (-lat if is_antipodal else lat) + rng.choice(
            [0, 1, 1]
        ) * rng.uniform(-max_offset, max_offset)
        pairs.append((lon, float(lat), other_lon, float(max(-90, min(90, other_lat)))))
    return pairs


def test_known_distances(spark):
    expected = {
        (0, 0, 0, 1): 110_574.389,
        (0, 0, 1, 0): 111_319.491,
        (179.5, 0, -179.5, 0): 111_319.491,
        (12, 0, 77, 90): 10_001_965.729,
        (0, 0, 180, 0): 20_003_931.459,
        (30, 45, -150, -45): 20_003_931.459,
        # The nearly antipodal example in Karney (2013).
        (0, -30, 179.8, 29.9): 19_989_832.828,
        (37.6, 55.7, 37.6, 55.7): 0,
    }
    assert compute_distances(spark, expected) == pytest.approx(
        list(expected.values()), abs=1e-3, rel=0
    )


def test_distances_match_reference_implementation(spark):
    pairs = random_pairs()
    expected = [brute_force.geodesic_distance(*pair) for pair in pairs]
    assert compute_distances(spark, pairs) == pytest.approx(
        expected, abs=1e-8, rel=1e-10
    )


def test_distance_is_exactly_symmetric(spark):
    pairs = random_pairs()
    assert compute_distances(spark, pairs) == compute_distances(
        spark, [(*pair[2:], *pair[:2]) for pair in pairs]
    )


def test_chord_and_distance_upper_bounds_hold(spark):
    coords = [F.col(name) for name in COORDINATE_COLUMNS]
    start_ecef = geodesy.to_ecef(*coords[:2])
    end_ecef = geodesy.to_ecef(*coords[2:])
    chord = F.sqrt(sum((start_ecef[axis] - end_ecef[axis]) ** 2 for axis in "xyz"))
    distance = geodesy.distance(*coords)
    margins = F.least(
        geodesy.chord_upper_bound(distance) - chord,
        geodesy.distance_upper_bound(chord) - distance,
    )
    assert min(evaluate(spark, PAIR_SCHEMA, random_pairs(), margins)) >= -1e-8
