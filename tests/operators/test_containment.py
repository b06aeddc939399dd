import math

from tests.awkward_data import make_ring, make_square
from tests.support import make_df, collect_sorted
from tillworks.operators.containment import join_points_to_areas

AREAS_SCHEMA = (
    "area string, geometry array<array<array<struct<lon: double, lat: double>>>>"
)


def match_points_to_areas(spark, points, areas):
    records = [(name, float(lon), float(lat)) for name, (lon, lat) in points.items()]
    points_df = make_df(spark, "id string, longitude double, latitude double", records)
    return collect_sorted(
        join_points_to_areas(points_df, make_df(spark, AREAS_SCHEMA, areas))
    )


def test_excludes_points_on_boundaries_and_in_holes(spark):
    points = {
        "inside": (3, 3),
        "level with the hole's edge": (0.5, 1),
        "in the hole": (1.5, 1.5),
        "on the hole's edge": (2, 1.5),
        "on a side": (0, 2),
        "on the top": (2, 4),
        "on a corner": (0, 0),
    }
    areas = [
        ("ring", [[make_square(0, 0, 4), make_square(1, 1, 1)]]),
        ("distant", [[make_square(50, 50, 1)]]),
    ]
    assert match_points_to_areas(spark, points, areas) == [
        ("inside", "ring"),
        ("level with the hole's edge", "ring"),
    ]


def test_matches_once_per_area_row_including_duplicates(spark):
    nested = ("twice", [[make_square(-4, -4, 3)], [make_square(-3, -3, 1.5)]])
    areas = [
        nested,
        nested,
        ("no shape", None),
        ("no rings", [[]]),
        ("no vertices", [[[]]]),
    ]
    assert match_points_to_areas(spark, {"p": (-2, -2)}, areas) == [("p", "twice")] * 2


def test_handles_polygon_with_thousands_of_vertices(spark):
    circle = make_ring(
        *[
            (math.cos(n * math.tau / 5000), math.sin(n * math.tau / 5000))
            for n in range(5000)
        ]
    )
    points = {
        f"{x} {y}": (x / 11.5, y / 11.5) for x in range(-13, 14) for y in range(-13, 14)
    }
    inside = sorted(
        name for name, position in points.items() if math.hypot(*position) < 1
    )
    assert match_points_to_areas(spark, points, [("disc", [[circle]])]) == [
        (name, "disc") for name in inside
    ]
