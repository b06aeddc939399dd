"""Distances on the WGS84 ellipsoid. Angles are in degrees and lengths in metres."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two defining constants of WGS84.
EQUATORIAL_RADIUS = 6378137.0
FLATTENING = 1 / 298.257223563

# Below this chord length, a circular arc approximates the geodesic to within 0.01 mm.
SHORT_RANGE = 100_000.0

_POLAR_RADIUS = EQUATORIAL_RADIUS * (1 - FLATTENING)
_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = _ECCENTRICITY_SQUARED / (1 - _ECCENTRICITY_SQUARED)
_MIN_CURVATURE_RADIUS = _POLAR_RADIUS**2 / EQUATORIAL_RADIUS
_MAX_CURVATURE_RADIUS = EQUATORIAL_RADIUS**2 / _POLAR_RADIUS

# A start point on the equator is shifted this far south (a few nanometres) to avoid a special case.
_EQUATOR_EPSILON = 1e-13
# Enough iterations to resolve the nearly due-east headings that such a start point requires.
_BISECTION_ITERATIONS = 100


def is_valid_position(longitude: Column, latitude: Column) -> Column:
    """Return whether both coordinates are in range, or null if one is null and the other is in range."""
    return longitude.between(-180, 180) & latitude.between(-90, 90)


def canonical_longitude(longitude: Column, latitude: Column) -> Column:
    """Normalize longitude to a unique value per point: 0 at the poles and 180 on the antimeridian."""
    return (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )


class _LatitudeCircle(NamedTuple):
    """A circle of latitude: its radius, height above the equatorial plane and prime vertical radius of curvature."""

    radius: Column
    height: Column
    normal: Column


def _latitude_circle(latitude: Column) -> _LatitudeCircle:
    lat_rad = F.radians(latitude)
    sin_lat = F.sin(lat_rad)
    normal = EQUATORIAL_RADIUS / F.sqrt(1 - _ECCENTRICITY_SQUARED * sin_lat**2)
    return _LatitudeCircle(
        normal * F.cos(lat_rad), normal * (1 - _ECCENTRICITY_SQUARED) * sin_lat, normal
    )


def to_ecef(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to ECEF x, y and z. A grid over these has no discontinuity at the antimeridian or the poles."""
    circle = _latitude_circle(latitude)
    lon_rad = F.radians(longitude)
    return {
        "x": circle.radius * F.cos(lon_rad),
        "y": circle.radius * F.sin(lon_rad),
        "z": circle.height,
    }


def _arc_length(chord: Column, radius: Column | float) -> Column:
    diameter = 2 * radius
    return diameter * F.asin(chord / diameter)


def chord_upper_bound(distance_m: Column) -> Column:
    """Return an upper bound on the chord length between two points, given their geodesic distance."""
    diameter = 2 * _MAX_CURVATURE_RADIUS
    return diameter * F.sin(distance_m / diameter)


def distance_upper_bound(chord: Column) -> Column:
    """Return an upper bound on the geodesic distance between two points, given their chord length."""
    return F.when(
        chord < 1.9 * _MIN_CURVATURE_RADIUS, _arc_length(chord, _MIN_CURVATURE_RADIUS)
    ).otherwise(math.pi * _MAX_CURVATURE_RADIUS)


def distance(lon_1: Column, lat_1: Column, lon_2: Column, lat_2: Column) -> Column:
    """Return the geodesic distance between any two points, including antipodes, with sub-millimetre accuracy.

    Swapping the points or mirroring them east to west gives an identical result, so exact ties are preserved.
    """
    lon_diff = F.abs(lon_1 - lon_2)
    lon_span = F.radians(F.least(lon_diff, 360 - lon_diff))
    circle_1 = _latitude_circle(lat_1)
    circle_2 = _latitude_circle(lat_2)
    delta_z = circle_1.height - circle_2.height
    lon_term = 4 * (circle_1.radius * circle_2.radius) * F.sin(lon_span / 2) ** 2
    chord = F.sqrt((circle_1.radius - circle_2.radius) ** 2 + delta_z**2 + lon_term)
    # Euler's radius of curvature in the direction of the chord.
    radius = (
        (circle_1.normal + circle_2.normal)
        / 2
        / (1 + _SECOND_ECCENTRICITY_SQUARED * (delta_z / chord) ** 2)
    )
    return (
        F.when(chord == 0, 0.0)
        .when(chord < SHORT_RANGE, _arc_length(chord, radius))
        .when(chord.isNotNull(), _long_range_distance(lat_1, lat_2, lon_span))
    )


def _long_range_distance(lat_1: Column, lat_2: Column, lon_span: Column) -> Column:
    """Bisect for the heading whose geodesic covers ``lon_span`` radians of longitude, and return its length.

    The path starts at the point nearer a pole, mirrored into the southern hemisphere. The longitude covered is then
    monotonic in the heading (Karney 2013, "Algorithms for geodesics"), so the search converges even near antipodes.
    """

    def to_reduced_latitude(latitude: Column) -> Column:
        return F.atan((1 - FLATTENING) * F.tan(F.radians(latitude)))

    start_lat = -to_reduced_latitude(
        F.greatest(F.abs(lat_1), F.abs(lat_2), F.lit(_EQUATOR_EPSILON))
    )
    end_lat = to_reduced_latitude(F.least(F.abs(lat_1), F.abs(lat_2))) * F.when(
        lat_1 * lat_2 > 0, -1
    ).otherwise(1)
    initial_path = F.struct(
        F.lit(0.0).alias("south_of_east"),
        F.sin(start_lat).alias("sin_start"),
        F.cos(start_lat).alias("cos_start"),
        F.sin(end_lat).alias("sin_end"),
        # The difference of the squared sines, in a form that is numerically stable near the poles.
        F.abs(F.sin(start_lat + end_lat) * F.sin(start_lat - end_lat)).alias(
            "widening"
        ),
    )

    def refine_heading(path: Column, step: Column) -> Column:
        direction = F.signum(lon_span - _Geodesic(path).longitude_covered())
        return path.withField(
            "south_of_east",
            path["south_of_east"] + direction * math.pi / F.pow(2.0, step + 1),
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)),
        initial_path,
        refine_heading,
        lambda path: _Geodesic(path).length(),
    )


class _Geodesic:
    """A geodesic traced on the auxiliary sphere to its end latitude, evaluated with Vincenty's (1975) series."""

    def __init__(self, path: Column) -> None:
        heading = path["south_of_east"]
        sin_start = path["sin_start"]
        sin_end = path["sin_end"]
        self.east = F.cos(heading) * path["cos_start"]
        north_at_start = -F.sin(heading) * path["cos_start"]
        north_at_end = F.sqrt(north_at_start**2 + path["widening"])
        arc_to_start = F.atan2(sin_start, north_at_start)
        arc_to_end = F.atan2(sin_end, north_at_end)
        self.arc = arc_to_end - arc_to_start
        self.middle = F.cos(arc_to_start + arc_to_end)
        self.second_order = F.cos(self.arc) * (2 * self.middle**2 - 1)
        self.tilt = 1 - self.east**2
        self.on_sphere = F.atan2(self.east * sin_end, north_at_end) - F.atan2(
            self.east * sin_start, north_at_start
        )

    def longitude_covered(self) -> Column:
        c = FLATTENING / 16 * self.tilt * (4 + FLATTENING * (4 - 3 * self.tilt))
        series = self.arc + c * F.sin(self.arc) * (self.middle + c * self.second_order)
        return self.on_sphere - (1 - c) * FLATTENING * self.east * series

    def length(self) -> Column:
        k = 1 - 2 / (F.sqrt(1 + _SECOND_ECCENTRICITY_SQUARED * self.tilt) + 1)
        a = (1 + k**2 / 4) / (1 - k)
        b = k * (1 - 3 / 8 * k**2)
        sin_arc = F.sin(self.arc)
        third_order = self.middle * (4 * sin_arc**2 - 3) * (4 * self.middle**2 - 3)
        arc_correction = (
            b
            * sin_arc
            * (self.middle + b / 4 * (self.second_order - b / 6 * third_order))
        )
        return _POLAR_RADIUS * a * (self.arc - arc_correction)
