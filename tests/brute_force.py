"""Brute-force reference implementations of calculations that can't be expressed in SQL."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence

import numpy as np

from tillworks.functions.geodesy import EQUATORIAL_RADIUS, FLATTENING

# (name, category, longitude, latitude)
Place = tuple[str, str, float, float]


def _vincenty(lon_1, lat_1, lon_2, lat_2) -> np.ndarray:
    """Compute distances with Vincenty's inverse formula, which converges unless the points are nearly antipodal."""
    f = FLATTENING
    polar_radius = EQUATORIAL_RADIUS * (1 - FLATTENING)
    u_1, u_2 = (np.arctan((1 - f) * np.tan(np.radians(lat))) for lat in (lat_1, lat_2))
    delta_lon = omega = np.radians(np.abs(np.subtract(lon_2, lon_1)))
    for _ in range(12):
        north = np.cos(u_1) * np.sin(u_2) - np.sin(u_1) * np.cos(u_2) * np.cos(omega)
        sin_sigma = np.hypot(np.cos(u_2) * np.sin(omega), north)
        cos_sigma = np.sin(u_1) * np.sin(u_2) + np.cos(u_1) * np.cos(u_2) * np.cos(
            omega
        )
        sigma = np.arctan2(sin_sigma, cos_sigma)
        sin_alpha = (
            np.cos(u_1) * np.cos(u_2) * np.sin(omega) / np.maximum(sin_sigma, 1e-300)
        )
        cos_sq_alpha = np.maximum(1 - sin_alpha**2, 1e-300)
        cos_2sigma_m = np.clip(
            cos_sigma - 2 * np.sin(u_1) * np.sin(u_2) / cos_sq_alpha, -1, 1
        )
        c = f / 16 * cos_sq_alpha * (4 + f * (4 - 3 * cos_sq_alpha))
        omega = delta_lon + (1 - c) * f * sin_alpha * (
            sigma
            + c * sin_sigma * (cos_2sigma_m + c * cos_sigma * (2 * cos_2sigma_m**2 - 1))
        )
    u_sq = cos_sq_alpha * (EQUATORIAL_RADIUS**2 / polar_radius**2 - 1)
    a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    inner_term = cos_sigma * (2 * cos_2sigma_m**2 - 1) - b / 6 * cos_2sigma_m * (
        4 * sin_sigma**2 - 3
    ) * (4 * cos_2sigma_m**2 - 3)
    return (
        polar_radius * a * (sigma - b * sin_sigma * (cos_2sigma_m + b / 4 * inner_term))
    )


def geodesic_distance(lon_1: float, lat_1: float, lon_2: float, lat_2: float) -> float:
    """Return the distance in metres between any two points. Very long paths are minimized over candidate midpoints."""
    direct_distance = float(_vincenty(lon_1, lat_1, lon_2, lat_2))
    if direct_distance < 15_000_000:
        return direct_distance
    lat_rad = np.radians(lat_1)
    best_bearing = 0.0
    half_width = np.pi
    for _ in range(4):
        bearings = np.linspace(
            best_bearing - half_width, best_bearing + half_width, 1441
        )
        mid_lat = np.degrees(np.arcsin(np.cos(lat_rad) * np.cos(bearings)))
        mid_lon = lon_1 + np.degrees(
            np.arctan2(np.sin(bearings), -np.sin(lat_rad) * np.cos(bearings))
        )
        distances = _vincenty(lon_1, lat_1, mid_lon, mid_lat) + _vincenty(
            mid_lon, mid_lat, lon_2, lat_2
        )
        best_bearing = bearings[distances.argmin()]
        half_width = half_width / 300
    return float(distances.min())


def _distance_matrix(places: Sequence[Place]) -> np.ndarray:
    lon, lat = (np.array([place[column] for place in places]) for column in (2, 3))
    matrix = _vincenty(lon[:, None], lat[:, None], lon, lat)
    for i, j in np.argwhere(matrix > 19_000_000):
        matrix[i, j] = geodesic_distance(lon[i], lat[i], lon[j], lat[j])
    return matrix


def nearest_neighbours(places: Sequence[Place]) -> list[tuple]:
    """Return (name, category, nearest name, distance) for each place. Distances within 10 nanometres are ties."""
    result = []
    for (name, category, *_), distances in zip(places, _distance_matrix(places)):
        candidates = [
            (other[0], float(d))
            for other, d in zip(places, distances)
            if other[1] == category and other[0] != name
        ]
        min_distance = min((distance for _, distance in candidates), default=0)
        result.append(
            (
                name,
                category,
                *min(
                    (c for c in candidates if c[1] <= min_distance + 1e-8),
                    default=(None, None),
                ),
            )
        )
    return result


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            smaller, larger = sorted(
                (component_by_node[src], component_by_node[dst]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {
            id(component): component for component in component_by_node.values()
        }.values()
    }


def cluster_by_distance(places: Sequence[Place], max_distance: float) -> set[frozenset]:
    """Return single-linkage clusters of names, linking places at most ``max_distance`` metres apart."""
    names = [place[0] for place in places]
    return connected_components(
        names,
        [
            (names[i], names[j])
            for i, j in np.argwhere(_distance_matrix(places) <= max_distance)
        ],
    )


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group (member, label) pairs by label and return the members of each group."""
    groups: dict[Hashable, set] = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return {frozenset(group) for group in groups.values()}
