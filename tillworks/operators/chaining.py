"""Single-linkage clustering of points, without enumerating every pair in dense areas.

Space is partitioned into cubes whose diagonal equals the distance threshold (the hop), so all points in a cube
share a cluster and only cubes need linking. Most neighbouring cube pairs are resolved by their bounding boxes
or by one sample point from each. Of the rest, sparse pairs are compared point by point, and dense pairs are
subdivided and tested again. Coordinates are quantized to integers, so the cubes nest exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import geodesy
from tillworks.operators.components import connected_components
from tillworks.operators.mutations import union_all
from tillworks.operators.spreading import lookup
from tillworks.plans.staging import stage

# Two cubes are compared point by point only if that takes at most this many comparisons.
MAX_COMPARISONS = 1024
# Up to this threshold, in metres, the quantized chord length is within a millimetre of the geodesic distance.
MAX_HOP_METRES = 5_000

_AXES = ("x", "y", "z")
# A top-level cube is 2 ** _CUBE_BITS quantized units wide, and each refinement divides the width by four.
_CUBE_BITS = 24
_REFINEMENT_BITS = 2
_HOP_SQUARED = 3 * 4**_CUBE_BITS


def cluster_points(points: DataFrame, hop_metres: float) -> DataFrame:
    """Return ``id`` and an arbitrary ``cluster`` label, shared by points connected by hops of up to ``hop_metres``.

    ``points`` must have ``id`` and a valid ``longitude`` and ``latitude``.
    """
    if not 0 < hop_metres <= MAX_HOP_METRES:
        raise ValueError(f"hop must be above 0 and at most {MAX_HOP_METRES} metres")
    resolution = hop_metres / math.sqrt(_HOP_SQUARED)
    position = geodesy.to_ecef(F.col("longitude"), F.col("latitude"))
    quantized = F.struct(
        *[F.floor(position[axis] / resolution).alias(axis) for axis in _AXES]
    )
    points = stage(points.select("id", quantized.alias("point")))
    labels = connected_components(_find_cube_edges(points.select("point")))
    point_cubes = points.select("id", _cube_name(F.col("point")).alias("node"))
    return lookup(point_cubes, labels, ["node"], "left").select(
        "id", F.coalesce("component", "node").alias("cluster")
    )


def _find_cube_edges(points: DataFrame) -> DataFrame:
    """Return edges between top-level cubes that have a pair of points within the distance threshold."""
    a = F.col("a")
    b = F.col("b")
    verdict = F.col("verdict")
    edge_columns = {
        "src": _cube_name(a["sample"]),
        "dst": _cube_name(b["sample"]),
        "verdict": F.when(_within_hop(a["sample"], b["sample"]), "linked")
        .when(a["n"] <= MAX_COMPARISONS / b["n"], "sparse")
        .otherwise("crowded"),
    }
    in_range = _boxes_within_hop(a, b)
    edge_dfs = []
    bits = _CUBE_BITS
    pairs = _find_neighbouring_cubes(_compute_bounding_boxes(points, _CUBE_BITS))
    while True:
        pairs = stage(pairs.where(in_range).select("a", "b").withColumns(edge_columns))
        linked = pairs.where(verdict == "linked").select("src", "dst")
        unresolved = (
            pairs
            if bits == _CUBE_BITS
            else pairs.join(linked, ["src", "dst"], "left_anti")
        )
        edge_dfs += [
            linked,
            _compare_points(unresolved.where(verdict == "sparse"), points, bits),
        ]
        dense_pairs = unresolved.where(verdict == "crowded")
        # The loop terminates because a cube one unit wide is a single location and is always resolved.
        if dense_pairs.isEmpty():
            return union_all(edge_dfs).distinct()
        pairs = _refine_pairs(dense_pairs, points, bits)
        bits -= _REFINEMENT_BITS


def _cube(point: Column, bits: int) -> Column:
    return F.struct(*[F.shiftright(point[axis], bits).alias(axis) for axis in _AXES])


def _cube_name(point: Column) -> Column:
    return F.concat_ws(" ", *[F.shiftright(point[axis], _CUBE_BITS) for axis in _AXES])


def _compute_bounding_boxes(points: DataFrame, bits: int) -> DataFrame:
    """Return one ``box`` per non-empty cube, with its point count, a sample point and the bounds on each axis."""
    bounds = [
        agg_func(f"point.{axis}").alias(f"{bound}_{axis}")
        for axis in _AXES
        for bound, agg_func in (("low", F.min), ("high", F.max))
    ]
    box = F.struct(F.count("*").alias("n"), F.min("point").alias("sample"), *bounds)
    return (
        points.groupBy(_cube(F.col("point"), bits)).agg(box.alias("box")).select("box")
    )


def _is_hop(x: Column, y: Column, z: Column) -> Column:
    return x**2 + y**2 + z**2 <= _HOP_SQUARED


def _within_hop(first: Column, second: Column) -> Column:
    return _is_hop(*[first[axis] - second[axis] for axis in _AXES])


def _boxes_within_hop(a: Column, b: Column) -> Column:
    gaps = [
        (a[f"low_{axis}"] - b[f"high_{axis}"], b[f"low_{axis}"] - a[f"high_{axis}"])
        for axis in _AXES
    ]
    return _is_hop(*[F.greatest(*gap, F.lit(0)) for gap in gaps])


def _find_neighbouring_cubes(boxes: DataFrame) -> DataFrame:
    """Return candidate box pairs (``a``, ``b``) by joining on the blocks of 4 x 4 x 4 cubes within a hop of ``a``."""
    block_bits = _CUBE_BITS + 2
    hop_units = math.isqrt(_HOP_SQUARED)
    probes = boxes.toDF("a")
    for axis in _AXES:
        bounds = (
            F.col(f"a.low_{axis}") - hop_units,
            F.col(f"a.high_{axis}") + hop_units,
        )
        probes = probes.withColumn(
            axis,
            F.explode(
                F.sequence(*[F.shiftright(bound, block_bits) for bound in bounds])
            ),
        )
    pairs = probes.join(
        boxes.toDF("b"), F.struct(*_AXES) == _cube(F.col("b.sample"), block_bits)
    )
    return pairs.where(F.col("a.sample") < F.col("b.sample"))


def _join_cube_contents(
    pairs: DataFrame, cube_items: DataFrame, bits: int
) -> DataFrame:
    """Replace boxes ``a`` and ``b`` with every pair of their cubes' items from ``cube_items`` (cube, item)."""
    cube_keys = [
        _cube(F.col(f"{side}.sample"), bits).alias(f"cube_{side}") for side in "ab"
    ]
    pairs = pairs.select("src", "dst", *cube_keys)
    return pairs.join(cube_items.toDF("cube_a", "a"), "cube_a").join(
        cube_items.toDF("cube_b", "b"), "cube_b"
    )


def _compare_points(pairs: DataFrame, points: DataFrame, bits: int) -> DataFrame:
    point_pairs = _join_cube_contents(
        pairs, points.select(_cube(F.col("point"), bits), "point"), bits
    )
    return point_pairs.where(_within_hop(F.col("a"), F.col("b"))).select("src", "dst")


def _refine_pairs(pairs: DataFrame, points: DataFrame, bits: int) -> DataFrame:
    child_boxes = _compute_bounding_boxes(points, bits - _REFINEMENT_BITS)
    return _join_cube_contents(
        pairs, child_boxes.select(_cube(F.col("box.sample"), bits), "box"), bits
    )
