"""Geospatial reports on restaurants. Restaurants without a location are excluded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.cafe.reports import EXCLUDED_YEAR, yearly_totals
from tillworks.functions.arithmetic import ratio
from tillworks.operators import nearest
from tillworks.operators.chaining import cluster_points
from tillworks.operators.containment import join_points_to_areas
from tillworks.operators.ranking import filter_to_extremes
from tillworks.operators.spreading import lookup


def closest_restaurants(restaurants: DataFrame) -> DataFrame:
    """Return the closest pair of restaurants of the same type, and their distance in metres."""
    return nearest.closest_pair(_to_points(restaurants)).selectExpr(
        "id AS restaurant_1",
        "neighbour AS restaurant_2",
        "kind AS restaurant_type",
        "distance",
    )


def nearest_competitors(restaurants: DataFrame) -> DataFrame:
    """Return each restaurant's nearest neighbour of the same type, with no distance limit."""
    return nearest.find_nearest_neighbours(_to_points(restaurants)).selectExpr(
        "id AS restaurant_name",
        "kind AS restaurant_type",
        "neighbour AS competitor_name",
        "distance",
    )


def cluster_restaurants(
    restaurants: DataFrame, max_distance_metres: float
) -> DataFrame:
    """Cluster restaurants by single linkage within ``max_distance_metres``, labelling each cluster by its minimum name."""
    members = cluster_points(_to_points(restaurants), max_distance_metres)
    labels = members.groupBy("cluster").agg(
        F.min("id").alias("cluster_name"), F.count("*").alias("cluster_size")
    )
    return lookup(members, labels, ["cluster"]).selectExpr(
        "id AS restaurant_name", "cluster_name", "cluster_size"
    )


def restaurants_per_district(districts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Count the restaurants strictly inside each district, summed by district name. Empty districts get 0."""
    # Deduplicate districts before the spatial join, then weight each match by the number of copies.
    distinct_districts = districts.groupBy("district_name", "district_geom").agg(
        F.count("*").alias("copies")
    )
    matches = join_points_to_areas(
        _to_points(restaurants),
        _to_areas(distinct_districts, F.struct("district_name", "copies")),
    )
    zero_filled = matches.select("area.*").unionByName(
        districts.select("district_name", F.lit(0).alias("copies"))
    )
    return zero_filled.groupBy("district_name").agg(
        F.sum("copies").alias("restaurant_count")
    )


def extreme_districts(districts: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return the districts with the most or fewest restaurants, including ties, by descending count."""
    counts = restaurants_per_district(districts, restaurants)
    return filter_to_extremes(counts, "restaurant_count", F.max, F.min).orderBy(
        F.desc("restaurant_count")
    )


def yearly_checks_per_district(
    districts: DataFrame,
    restaurants: DataFrame,
    sales: DataFrame,
    excluded_year: int | None = EXCLUDED_YEAR,
) -> DataFrame:
    """Return the average check per named district and year. A restaurant counts once per district name."""
    areas = (
        _to_areas(districts, F.col("district_name"))
        .where("area IS NOT NULL")
        .distinct()
    )
    matches = join_points_to_areas(
        _to_points(restaurants, "restaurant_uuid"), areas
    ).distinct()
    return (
        matches.toDF("restaurant_uuid", "district_name")
        .join(yearly_totals(sales, excluded_year), "restaurant_uuid")
        .groupBy("district_name", "year")
        .agg(
            F.count("*").alias("n_restaurants"),
            F.sum("n_sales").alias("n_sales"),
            ratio(F.sum("check_total"), F.sum("n_checks")).alias("avg_check"),
        )
    )


def _to_points(restaurants: DataFrame, id_column: str = "name") -> DataFrame:
    with_location = restaurants.where("longitude IS NOT NULL")
    return with_location.selectExpr(
        f"{id_column} AS id", "restaurant_type AS kind", "longitude", "latitude"
    )


def _to_areas(districts: DataFrame, label: Column) -> DataFrame:
    return districts.select(
        label.alias("area"), F.col("district_geom").alias("geometry")
    )
