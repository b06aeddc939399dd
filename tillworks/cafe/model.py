"""Normalise raw daily reports into tables with surrogate keys.

Keys are derived from names, so the tables can be built independently. Every table is aggregated to its
own grain before any join, leaving at most one row per cafe and day regardless of the number of reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.geodesy import is_valid_position
from tillworks.functions.keys import surrogate_key
from tillworks.operators.ordering import order_groups
from tillworks.operators.spreading import balanced_lookup

# Valid restaurant types, in report display order.
RESTAURANT_TYPES = ("coffee_shop", "restaurant", "bar", "pizzeria")

# Rejection reason for a report or menu whose cafe has no report with a valid type.
UNKNOWN_RESTAURANT = "unknown_restaurant"
# Rejection reason for duplicate reports of a restaurant and day. The one with the highest check is kept.
SURPLUS_REPORT = "surplus_report"

_AFTER_ALL_DAYS, _TYPE_BITS = 2**31, 8


def restaurant_key() -> Column:
    """Return the restaurant surrogate key, derived from ``cafe_name``."""
    return surrogate_key("restaurant", "cafe_name").alias("restaurant_uuid")


def manager_key() -> Column:
    """Return the manager surrogate key, derived from ``manager`` and ``manager_phone``."""
    return surrogate_key("manager", "manager", "manager_phone").alias("manager_uuid")


def opening_reports(reports: DataFrame) -> DataFrame:
    """Return each cafe's first report with a valid type, ordered by date, type, longitude and latitude, nulls last.

    This report determines the restaurant's type and location. The result can be unioned with new reports and
    passed in again for incremental processing.
    """
    # Pack date and type into one integer so that queries that don't need the location can use a hash aggregate.
    # Taking the minimum of a struct would sort all rows.
    types = F.lit(sorted(RESTAURANT_TYPES))
    epoch_day = F.coalesce(F.unix_date("report_date"), F.lit(_AFTER_ALL_DAYS))
    sort_key = F.shiftleft(epoch_day, _TYPE_BITS) + F.array_position(
        types, F.col("type")
    )
    location_keys = [
        key for name in ("longitude", "latitude") for key in (F.isnull(name), name)
    ]
    first_day = F.nullif(F.shiftright("rank", _TYPE_BITS), F.lit(_AFTER_ALL_DAYS))
    return (
        reports.where(F.col("cafe_name").isNotNull() & _has_valid_type())
        .groupBy("cafe_name")
        .agg(
            F.min(sort_key).alias("rank"),
            F.min(F.struct(sort_key, *location_keys)).alias("first"),
        )
        .select(
            "cafe_name",
            F.date_from_unix_date(first_day.cast("int")).alias("report_date"),
            F.element_at(
                types, F.pmod("rank", F.lit(2**_TYPE_BITS)).cast("int")
            ).alias("type"),
            "first.longitude",
            "first.latitude",
        )
    )


def restaurants_opened_by(first_reports: DataFrame) -> DataFrame:
    """Build the restaurants table from each cafe's first report. Incomplete or out-of-range locations become null."""
    longitude = F.col("longitude")
    latitude = F.col("latitude")
    has_valid_location = is_valid_position(longitude, latitude)
    return first_reports.select(
        restaurant_key(),
        F.col("cafe_name").alias("name"),
        F.col("type").alias("restaurant_type"),
        F.when(has_valid_location, longitude).alias("longitude"),
        F.when(has_valid_location, latitude).alias("latitude"),
    )


def restaurants_in(reports: DataFrame) -> DataFrame:
    """Return one restaurant per cafe name that has a report with a valid type."""
    return restaurants_opened_by(opening_reports(reports))


def extract_managers(reports: DataFrame) -> DataFrame:
    """Return the managers, deduplicated by exact name and phone."""
    managers = (
        reports.select("manager", "manager_phone").where(_has_manager()).distinct()
    )
    return managers.select(
        manager_key(),
        F.col("manager").alias("name"),
        F.col("manager_phone").alias("phone"),
    )


def tenures_in(reports: DataFrame) -> DataFrame:
    """Return the first and last report date per cafe and manager. Separate stints are merged into one tenure."""
    return (
        reports.where(F.col("cafe_name").isNotNull() & _has_manager())
        .groupBy("cafe_name", "manager", "manager_phone")
        .agg(
            F.min("report_date").alias("start_date"),
            F.max("report_date").alias("end_date"),
        )
        .select(restaurant_key(), manager_key(), "start_date", "end_date")
    )


def sales_in(reports: DataFrame) -> DataFrame:
    """Aggregate reports to one sales row per cafe and day, with the highest check and the report count."""
    return (
        reports.where("cafe_name IS NOT NULL AND report_date IS NOT NULL")
        .groupBy("cafe_name", F.col("report_date").alias("date"))
        .agg(F.max("avg_check").alias("avg_check"), F.count("*").alias("n_reports"))
        .select("date", restaurant_key(), "avg_check", "n_reports")
    )


def of_restaurants(rows: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Filter sales or tenures to rows whose key exists in ``restaurants``."""
    return rows.join(restaurants.select("restaurant_uuid"), "restaurant_uuid").select(
        rows.columns
    )


def with_restaurant_details(rows: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Add ``restaurant_name`` and ``restaurant_type`` by joining on the restaurant key. Unmatched rows are dropped."""
    details = restaurants.select(
        "restaurant_uuid", F.col("name").alias("restaurant_name"), "restaurant_type"
    )
    return rows.join(details, "restaurant_uuid")


def invalid_type_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a missing or invalid type, with a ``reason``. They can still count as sales."""
    reason = F.when(F.isnull("type"), "missing_type").otherwise("invalid_type")
    return reports.where(~_has_valid_type()).withColumn("reason", reason)


def unusable_reports(reports: DataFrame) -> DataFrame:
    """Return reports with a missing name or date, with a ``reason``. They can never count as sales."""
    reason = F.when(F.isnull("cafe_name"), "missing_name").otherwise("missing_date")
    return reports.where("cafe_name IS NULL OR report_date IS NULL").withColumn(
        "reason", reason
    )


def incomplete_reports(reports: DataFrame) -> DataFrame:
    """Return reports missing a name, date or valid type, including all that are unusable or need a lookup."""
    return reports.where(~_is_complete())


def classify_incomplete_reports(
    reports: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Return reports missing a name, date or valid type, with a ``reason`` that is null if they still count as sales.

    ``restaurants`` must include every restaurant derived from these reports. Complete reports are then
    guaranteed to match, so only the few incomplete ones need a lookup.
    """
    known_cafes = restaurants.select(
        F.col("name").alias("cafe_name"), F.lit(True).alias("_known")
    )
    reason = (
        F.when(F.isnull("cafe_name"), "missing_name")
        .when(F.isnull("_known"), UNKNOWN_RESTAURANT)
        .when(F.isnull("report_date"), "missing_date")
    )
    incomplete = balanced_lookup(
        incomplete_reports(reports), known_cafes, ["cafe_name"], "left"
    )
    return incomplete.withColumn("reason", reason).drop("_known")


def ranked_sales(reports: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Return every usable report with the columns of ``sales_in``, using a single shuffle by cafe and day.

    The row with the day's highest check is the sale. Duplicates carry their full report in the ``surplus`` struct.
    """
    duplicate = F.when(F.col("is_surplus"), F.struct(*reports.columns)).alias("surplus")
    return ranked_reports(reports, incomplete).select(
        "date", "restaurant_uuid", "avg_check", "n_reports", duplicate
    )


def ranked_reports(reports: DataFrame, incomplete: DataFrame) -> DataFrame:
    """Return every usable report with its sales key, ``n_reports`` and an ``is_surplus`` flag for duplicates."""
    usable = reports.where(_is_complete()).unionByName(
        incomplete.where("reason IS NULL").drop("reason")
    )
    # Many names share a prefix, which makes them slow to sort. Sorting by hash first avoids most string comparisons.
    with_sort_keys = usable.withColumns(
        {"_cafe": F.hash("cafe_name"), "_lower": -F.col("avg_check")}
    )
    daily_groups = order_groups(
        with_sort_keys, ["_cafe", "cafe_name", "report_date"], ["_lower"]
    )
    ranked = daily_groups.with_row_number("_place").with_group_size("n_reports").rows
    key_columns = [F.col("report_date").alias("date"), restaurant_key()]
    return ranked.select(
        *reports.columns,
        *key_columns,
        "n_reports",
        (F.col("_place") > 1).alias("is_surplus"),
    )


def _is_complete() -> Column:
    return F.isnotnull("cafe_name") & F.isnotnull("report_date") & _has_valid_type()


def _has_valid_type() -> Column:
    return F.isnotnull("type") & F.col("type").isin(*RESTAURANT_TYPES)


def _has_manager() -> Column:
    return F.col("manager").isNotNull() & F.col("manager_phone").isNotNull()
