"""A point-in-polygon join implemented as two equi-joins.

Each polygon is indexed in at most four cells of a grid matched to its size, and a join on those cells finds the
points in its bounding box. Its edges are bucketed into latitude bands, so ray casting tests each point against
one band's edges instead of joining it to the whole geometry. Longitude and latitude are treated as planar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.plans.staging import stage

# Cells at grid level n are _GRID_RATIO ** n degrees wide. The finest are about 100 metres.
_GRID_RATIO = 4.0
_FINEST_GRID = -5


def join_points_to_areas(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Return ``id`` and ``area`` for each point and each row of ``areas`` that strictly contains it.

    ``points`` must have a unique ``id`` and a finite ``longitude`` and ``latitude``. ``areas`` has an arbitrary
    ``area`` label and a ``geometry`` nested as polygons, closed rings and (lon, lat) vertices. Points on a boundary
    or in a hole don't match. Duplicate rows of ``areas`` each produce a match.
    """
    polygons = _prepare_polygons(areas)
    candidates = _join_on_bounding_box(points, polygons).join(
        _explode_edges_by_band(polygons), ["area_row", "polygon", "band"]
    )

    x = F.col("longitude")
    y = F.col("latitude")
    low = F.col("low")
    high = F.col("high")
    orientation = (high["lon"] - low["lon"]) * (y - low["lat"]) - (
        high["lat"] - low["lat"]
    ) * (x - low["lon"])
    on_edge = (orientation == 0) & x.between(
        F.least(low["lon"], high["lon"]), F.greatest(low["lon"], high["lon"])
    )
    # Cast the ray east. An edge includes only its lower endpoint, so passing through a vertex counts once.
    crosses = (orientation > 0) & (y < high["lat"])
    matches = (
        candidates.where(y.between(low["lat"], high["lat"]))
        .groupBy("id", "area", "area_row", "polygon")
        .agg(((F.count_if(crosses) % 2 == 1) & ~F.bool_or(on_edge)).alias("inside"))
        .where("inside")
    )
    return matches.select("id", "area", "area_row").distinct().drop("area_row")


def _prepare_polygons(areas: DataFrame) -> DataFrame:
    """Return one row per polygon of non-zero width and height, with its bounding box, grid level and band height."""
    vertices = F.flatten("rings")
    width = F.col("east") - F.col("west")
    height = F.col("north") - F.col("south")
    bounds = {
        "west": F.array_min(vertices["lon"]),
        "east": F.array_max(vertices["lon"]),
        "south": F.array_min(vertices["lat"]),
        "north": F.array_max(vertices["lat"]),
    }
    index_columns = {
        "grid": F.greatest(
            F.ceil(F.log(_GRID_RATIO, F.greatest(width, height))), F.lit(_FINEST_GRID)
        ).cast("int"),
        "band_height": height / F.sqrt(F.size(vertices)),
    }
    return stage(
        areas.withColumn("area_row", F.monotonically_increasing_id())
        .select("area", "area_row", F.posexplode("geometry").alias("polygon", "rings"))
        .withColumns(bounds)
        .where((width > 0) & (height > 0))
        .withColumns(index_columns)
    )


def _cell(coordinate_column: str) -> Column:
    return F.floor(F.col(coordinate_column) / F.pow(_GRID_RATIO, "grid"))


def _band(latitude_column: str) -> Column:
    return F.floor((F.col(latitude_column) - F.col("south")) / F.col("band_height"))


def _join_on_bounding_box(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Join each point to the polygons whose bounding box contains it, and add its ``band`` in each."""
    # The collect is small: ten grid levels cover every size from about 100 metres to the whole globe.
    grids = sorted(row["grid"] for row in polygons.select("grid").distinct().collect())
    point_cells = points.withColumn(
        "grid", F.explode(F.lit(grids).cast("array<int>"))
    ).withColumns({"cell_x": _cell("longitude"), "cell_y": _cell("latitude")})
    polygon_cells = (
        polygons.drop("rings")
        .withColumn("cell_x", F.explode(F.sequence(_cell("west"), _cell("east"))))
        .withColumn("cell_y", F.explode(F.sequence(_cell("south"), _cell("north"))))
    )
    return (
        point_cells.join(polygon_cells, ["grid", "cell_x", "cell_y"])
        .where("longitude BETWEEN west AND east AND latitude BETWEEN south AND north")
        .select(
            "id",
            "longitude",
            "latitude",
            "area",
            "area_row",
            "polygon",
            _band("latitude").alias("band"),
        )
    )


def _explode_edges_by_band(polygons: DataFrame) -> DataFrame:
    """Return one row per edge and band it intersects, with the endpoints ordered as ``low`` and ``high``.

    This ordering makes adjacent polygons test a shared edge with identical arithmetic, so no point matches both.
    """
    ring = F.col("ring")
    n_edges = F.size(ring) - 1
    endpoints = F.arrays_zip(F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges))
    start, end = (F.struct(f"{name}.lat", f"{name}.lon") for name in ("start", "end"))
    polygon_columns = ["area_row", "polygon", "south", "band_height"]
    return (
        polygons.select(*polygon_columns, F.explode("rings").alias("ring"))
        .where(n_edges > 0)
        .select(*polygon_columns, F.inline(endpoints).alias("start", "end"))
        .select(
            *polygon_columns,
            F.least(start, end).alias("low"),
            F.greatest(start, end).alias("high"),
        )
        .withColumn("band", F.explode(F.sequence(_band("low.lat"), _band("high.lat"))))
        .drop("south", "band_height")
    )
