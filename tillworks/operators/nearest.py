"""Exact nearest-neighbour search on the ellipsoid, robust to spatial skew.

The input must have a unique ``id``, a non-null ``kind``, and a valid ``longitude`` and ``latitude``. Only points
of the same kind are compared.

1. Colocated points are deduplicated into one site, so each location is searched once.
2. Sites are sorted along a Z-order curve. The nearer of a site's two neighbours on the curve sets its search
   radius (``reach``), within which the true nearest site must lie.
3. Each query site probes the (at most eight) cells that its radius overlaps, on a grid sized to that radius.

A site with a large radius is alone in a cell of comparable size, or it would have a nearer neighbour on the
curve. So the number of sites that probe any cell is bounded, and the work is linear at each grid level.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions import geodesy
from tillworks.operators.mutations import union_all
from tillworks.operators.ordering import order_groups
from tillworks.operators.spreading import lookup
from tillworks.plans.staging import stage

# Broadcast a grid level's query sites if it has at most this many. There are at most 25 grid levels.
BROADCAST_SEEKERS = 5_000

_AXES = ("x", "y", "z")
_LOCATION_KEY = ("kind", "longitude", "latitude")
_SITE_COLUMNS = ("id", "longitude", "latitude", "point")
# Added to every search radius, in metres, so that coordinate rounding errors can't exclude a tie.
_DISTANCE_TOLERANCE = 3e-8
# Cells at grid level n are _GRID_RATIO ** n metres wide.
_GRID_RATIO = 4.0
_BITS_PER_WORD = 17


def find_nearest_neighbours(points: DataFrame) -> DataFrame:
    """Return ``id``, ``kind``, ``neighbour`` and ``distance`` for every point, breaking ties by lowest neighbour id.

    ``neighbour`` and ``distance`` are null if a point is the only one of its kind.
    """
    points, sites = _prepare_points_and_sites(points)
    query_sites = sites.where(
        (F.col("n_points") == 1) & F.col("reach").isNotNull()
    ).withColumn("grid", _grid_level())
    queries_per_grid = dict(query_sites.groupBy("grid").count().collect())
    colocated = _find_colocated_pairs(points, sites)
    candidates = [
        colocated,
        colocated.withColumns({"id": F.col("neighbour"), "neighbour": F.col("id")}),
    ]
    if queries_per_grid:
        query_sites = _tighten_search_radii(query_sites, sites, queries_per_grid)
        candidates.append(
            _compute_distances(
                _find_candidate_pairs(query_sites, sites, queries_per_grid)
            )
        )
    nearest = (
        union_all(candidates)
        .groupBy("id")
        .agg(F.min(F.struct("distance", "neighbour")).alias("best"))
    )
    return points.join(nearest, "id", "left").select(
        "id", "kind", "best.neighbour", "best.distance"
    )


def closest_pair(points: DataFrame) -> DataFrame:
    """Return the closest pair of points of the same kind, with ``id`` < ``neighbour``, or no rows if none exists."""
    points, sites = _prepare_points_and_sites(points)
    n_sites, max_points_per_site, min_radius = sites.agg(
        F.count("*"), F.max("n_points"), F.min("reach")
    ).first()
    if min_radius is None or max_points_per_site > 1:
        pairs = _find_colocated_pairs(points, sites)
    else:
        query_sites = sites.withColumn("reach", F.lit(min_radius)).withColumn(
            "grid", _grid_level()
        )
        candidates = _find_candidate_pairs(
            query_sites, sites, {query_sites.first()["grid"]: n_sites}
        )
        pairs = _compute_distances(candidates.where(F.col("id") < F.col("other.id")))
    return pairs.orderBy("distance", "id", "neighbour").limit(1)


def _prepare_points_and_sites(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return normalized points, and one site per kind and location with its min ``id``, ``n_points`` and ``reach``."""
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    point = F.col("point")
    canonical = geodesy.canonical_longitude(longitude, latitude)
    points = stage(
        points.select("id", "kind", canonical.alias("longitude"), "latitude")
    )
    position = F.struct(
        *[
            value.alias(axis)
            for axis, value in geodesy.to_ecef(longitude, latitude).items()
        ]
    )
    sites = (
        points.groupBy(*_LOCATION_KEY)
        .agg(F.min("id").alias("id"), F.count("*").alias("n_points"))
        .withColumn("point", position)
        .withColumn("curve", _z_order(point))
    )
    z_ordered = (
        order_groups(sites, ["kind"], ["curve", "id"])
        .with_previous("behind", point)
        .with_next("ahead", point)
    )
    gaps = z_ordered.rows.withColumn(
        "gap",
        F.least(
            _chord_length(point, F.col("behind")), _chord_length(point, F.col("ahead"))
        ),
    )
    return points, stage(
        gaps.select(
            "kind",
            *_SITE_COLUMNS,
            "n_points",
            _search_radius(F.col("gap")).alias("reach"),
        )
    )


def _z_order(point: Column) -> Column:
    """Return the Z-order (Morton) code of an ECEF point as three integer words, at eight-nanometre resolution."""
    quantized = [F.floor((point[axis] + 2.0**23) * 2.0**27) for axis in _AXES]

    def interleave_bits(shift: int) -> Column:
        bits = [
            F.bin(F.shiftright(coordinate, shift) % 2**_BITS_PER_WORD)
            for coordinate in quantized
        ]
        # Parsing binary digits as octal leaves two zero bits between them, for the other two axes.
        x, y, z = (F.conv(digits, 8, 10).cast("bigint") for digits in bits)
        return 4 * x + 2 * y + z

    return F.struct(
        interleave_bits(2 * _BITS_PER_WORD),
        interleave_bits(_BITS_PER_WORD),
        interleave_bits(0),
    )


def _chord_length(first: Column, second: Column) -> Column:
    x, y, z = ((first[axis] - second[axis]) ** 2 for axis in _AXES)
    return F.sqrt(x + y + z)


def _search_radius(chord: Column) -> Column:
    """Return a Euclidean radius covering all points within the geodesic distance of a site at this chord length."""
    return F.when(
        chord.isNotNull(),
        geodesy.chord_upper_bound(geodesy.distance_upper_bound(chord))
        + _DISTANCE_TOLERANCE,
    )


def _grid_level() -> Column:
    """Return the finest grid level whose cell width is at least twice the search radius."""
    return F.ceil(F.log(_GRID_RATIO, 2 * F.col("reach"))).cast("int")


def _find_colocated_pairs(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Pair the lowest id at each shared location with every other point there, at distance 0."""
    shared_sites = sites.where(F.col("n_points") > 1).select(*_LOCATION_KEY, "id")
    pairs = lookup(
        points.withColumnRenamed("id", "neighbour"), shared_sites, _LOCATION_KEY
    )
    return pairs.where(F.col("id") != F.col("neighbour")).select(
        "id", "kind", "neighbour", F.lit(0.0).alias("distance")
    )


def _find_candidate_pairs(
    query_sites: DataFrame, sites: DataFrame, queries_per_grid: Mapping[int, int]
) -> DataFrame:
    """Pair the query sites at the given grid levels with each ``other`` site within their search radius.

    Coarse grids have few query sites, but one cell can contain a whole town. Broadcasting their query sites
    avoids shuffling ``sites``; only grid levels with many query sites use a shuffle join.
    """
    width = F.pow(_GRID_RATIO, "grid")
    radius = F.col("reach")
    point = F.col("point")
    cell_columns = {
        f"cell_{axis}": F.floor(F.col("other.point")[axis] / width) for axis in _AXES
    }
    for axis in _AXES:
        cell_range = F.sequence(
            F.floor((point[axis] - radius) / width),
            F.floor((point[axis] + radius) / width),
        )
        query_sites = query_sites.withColumn(f"cell_{axis}", F.explode(cell_range))

    def join_on_cells(grids: list[int], broadcast: bool) -> DataFrame:
        probes = query_sites.where(F.col("grid").isin(grids))
        targets = sites.select(
            "kind",
            F.struct(*_SITE_COLUMNS).alias("other"),
            F.explode(F.lit(grids)).alias("grid"),
        )
        join_keys = ["kind", "grid", *cell_columns]
        return targets.withColumns(cell_columns).join(
            F.broadcast(probes) if broadcast else probes, join_keys
        )

    grids_by_strategy: dict[bool, list[int]] = {}
    for grid, count in sorted(queries_per_grid.items()):
        grids_by_strategy.setdefault(count <= BROADCAST_SEEKERS, []).append(grid)
    pairs = union_all(
        join_on_cells(grids, broadcast)
        for broadcast, grids in grids_by_strategy.items()
    )
    pairs = pairs.withColumn("chord", _chord_length(point, F.col("other.point")))
    return pairs.where((F.col("chord") <= radius) & (F.col("id") != F.col("other.id")))


def _tighten_search_radii(
    query_sites: DataFrame, sites: DataFrame, queries_per_grid: Mapping[int, int]
) -> DataFrame:
    """Shrink the search radius of isolated sites using their shortest chord to another site.

    Their initial radius can cover a whole town, and exact distances are expensive to compute at long range.
    """
    coarse_grids = {
        grid: n
        for grid, n in queries_per_grid.items()
        if _GRID_RATIO**grid > 2 * geodesy.SHORT_RANGE
    }
    if not coarse_grids:
        return query_sites
    group_keys = ["kind", "grid", *_SITE_COLUMNS]
    tightened = (
        _find_candidate_pairs(query_sites, sites, coarse_grids)
        .groupBy(*group_keys)
        .agg(_search_radius(F.min("chord")).alias("reach"))
    )
    return (
        query_sites.where(~F.col("grid").isin(list(coarse_grids)))
        .select(*group_keys, "reach")
        .unionByName(stage(tightened))
    )


def _compute_distances(pairs: DataFrame) -> DataFrame:
    coords = [
        F.col(name)
        for name in ("longitude", "latitude", "other.longitude", "other.latitude")
    ]
    return pairs.select(
        "id",
        "kind",
        F.col("other.id").alias("neighbour"),
        geodesy.distance(*coords).alias("distance"),
    )
