"""The standard delivery reports, as functions of the views in ``tillworks.delivery.tables``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.delivery.tables import PAID, STATUS_NAMES, birth_date
from tillworks.functions.arithmetic import or_zero, truncated_quotient
from tillworks.functions.dates import day_of, timestamp_literal
from tillworks.operators.ordering import order_groups
from tillworks.operators.ranking import top_per_group
from tillworks.operators.spreading import explode_sequence, lookup

# The label of each dish category in the price comparison.
PRICE_CATEGORY_LABELS = {
    "fish": "average price with fish",
    "meat": "average price with meat",
    "spicy": "average price of spicy food",
}

_ORDER_INFO_COLUMNS = ["user_id", "order_id", "order_dt", "final_cost"]


def mean_price_on(dish_prices: DataFrame, restaurant_code: str, day: date) -> DataFrame:
    """Return one row with the mean and count of a restaurant's prices that are valid on ``day``."""
    is_valid = (day_of("date_begin") <= day) & (
        F.isnull("date_end") | (day_of("date_end") >= day)
    )
    prices = dish_prices.where(F.col("rest_id").contains(restaurant_code) & is_valid)
    return prices.agg(
        _mean(F.col("price")).alias("avg_price"), F.count("price").alias("n_prices")
    )


def expensive_share(dish_prices: DataFrame, threshold: Decimal) -> DataFrame:
    """Return one row with the fraction of open-ended prices above ``threshold``, or null if no price is open-ended."""
    share = F.try_divide(F.count_if(F.col("price") > threshold), F.count("*"))
    return dish_prices.where("date_end IS NULL").agg(share.alias("share"))


def category_prices_wide(dish_prices: DataFrame) -> DataFrame:
    """Return one row with the mean open-ended price of each category, computed in a single scan."""
    means = [
        _mean(F.when(F.col(category) == 1, F.col("price"))).alias(
            f"avg_{category}_price"
        )
        for category in PRICE_CATEGORY_LABELS
    ]
    return dish_prices.where("date_end IS NULL").agg(*means)


def category_prices(dish_prices: DataFrame) -> DataFrame:
    """Unpivot ``category_prices_wide`` into three labelled rows, sorted by ascending mean price."""
    labelled = category_prices_wide(dish_prices).toDF(*PRICE_CATEGORY_LABELS.values())
    return labelled.unpivot([], None, "label", "avg_price").orderBy(
        F.asc_nulls_last("avg_price")
    )


def filter_dishes_by_prefix(dishes: DataFrame, prefix: str) -> DataFrame:
    """Return the dishes whose name starts with ``prefix`` (case-sensitive)."""
    return dishes.where(F.col("name").startswith(prefix)).select("object_id", "name")


def above_average_dishes(order_lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Sum quantities by dish name for items whose total quantity exceeds the mean across ordered items."""
    totals = order_lines.groupBy("item").agg(F.sum("count").alias("total"))
    # An integer total exceeds the exact mean if and only if it exceeds the floor of the mean.
    grand_total = F.sum("total")
    n_items = F.nullif(F.count("*"), F.lit(0))
    mean = totals.agg(
        truncated_quotient(grand_total - F.pmod(grand_total, n_items), n_items)
    ).scalar()
    return (
        lookup(
            totals.where(F.col("total") > mean),
            dishes.selectExpr("object_id AS item", "name"),
            ["item"],
        )
        .groupBy("name")
        .agg(F.sum("total").alias("orders_quantity"))
        .orderBy(F.desc("orders_quantity"))
    )


def status_summaries(order_statuses: DataFrame) -> DataFrame:
    """Aggregate statuses per order into ``n_statuses``, ``last_status_dt`` and ``is_paid`` (any paid status)."""
    return order_statuses.groupBy("order_id").agg(
        F.count("*").alias("n_statuses"),
        F.max("status_dt").alias("last_status_dt"),
        F.bool_or(F.col("status_id").eqNullSafe(PAID)).alias("is_paid"),
    )


def with_status_summary(orders: DataFrame, order_statuses: DataFrame) -> DataFrame:
    """Left join orders to their status summary, which is null for an order without statuses."""
    return orders.join(status_summaries(order_statuses), "order_id", "left")


def current_statuses(orders: DataFrame, order_statuses: DataFrame) -> DataFrame:
    """Return each order with every known status at its latest status timestamp, including duplicates."""
    return explode_status_counts(with_latest_statuses(orders, order_statuses))


def current_statuses_by_rank(orders: DataFrame, order_statuses: DataFrame) -> DataFrame:
    """Compute ``current_statuses`` with a single window. Suitable when each order's statuses fit in one task."""
    window = Window.partitionBy("order_id").orderBy(F.desc("status_dt"))
    ranked = order_statuses.where("status_dt IS NOT NULL").withColumn(
        "place", F.rank().over(window)
    )
    name_map = F.map_from_arrays(
        F.lit(list(STATUS_NAMES)), F.lit(list(STATUS_NAMES.values()))
    )
    latest = ranked.where("place = 1").select(
        "order_id", F.try_element_at(name_map, "status_id").alias("status_name")
    )
    return orders.join(latest.dropna(), "order_id").select(
        *_ORDER_INFO_COLUMNS, "status_name"
    )


def with_latest_statuses(orders: DataFrame, order_statuses: DataFrame) -> DataFrame:
    """Return orders that have a timestamped status, with the count of each known status at the latest timestamp."""
    latest = top_per_group(
        _count_statuses_by_timestamp(order_statuses),
        ["order_id"],
        [F.desc("status_dt")],
        1,
    )
    return orders.join(latest, "order_id")


def _count_statuses_by_timestamp(order_statuses: DataFrame) -> DataFrame:
    """Count each known status per order and timestamp, collapsing any number of duplicates into one row."""
    counts = [
        F.count_if(F.col("status_id") == code).alias(name)
        for code, name in STATUS_NAMES.items()
    ]
    return (
        order_statuses.where("status_dt IS NOT NULL")
        .groupBy("order_id", "status_dt")
        .agg(*counts)
    )


def explode_status_counts(status_counts: DataFrame) -> DataFrame:
    """Explode the counts from ``with_latest_statuses`` into one row per status occurrence."""
    unpivoted = status_counts.unpivot(
        _ORDER_INFO_COLUMNS, list(STATUS_NAMES.values()), "status_name", "copies"
    )
    return explode_sequence(unpivoted, F.col("copies"), "copy").select(
        *_ORDER_INFO_COLUMNS, "status_name"
    )


def unpaid_statuses_per_city(summarised_orders: DataFrame) -> DataFrame:
    """Count the status rows of orders never marked paid, per city."""
    n_unpaid_rows = F.sum(F.when(~F.col("is_paid"), F.col("n_statuses")))
    return summarised_orders.groupBy("city_id").agg(
        or_zero(n_unpaid_rows).alias("n_rows")
    )


def unpaid_per_city(flagged_orders: DataFrame) -> DataFrame:
    """Count the orders that aren't ``marked_paid``, per city."""
    return flagged_orders.groupBy("city_id").agg(
        F.count_if(~F.col("marked_paid")).alias("n_orders")
    )


def debts_per_city(summarised_orders: DataFrame) -> DataFrame:
    """Aggregate orders never marked paid per city: order count, status row count, total cost and earliest timestamp."""
    is_unpaid = ~F.col("is_paid").eqNullSafe(True)
    return summarised_orders.groupBy("city_id").agg(
        F.count_if(is_unpaid).alias("n_orders"),
        or_zero(F.sum(F.when(is_unpaid, F.col("n_statuses")))).alias("n_status_rows"),
        or_zero(F.sum(F.when(is_unpaid, F.col("final_cost"))))
        .cast("decimal(22,2)")
        .alias("amount_owed"),
        F.min(F.when(is_unpaid, F.col("order_dt"))).alias("oldest_order_dt"),
    )


def payment_extremes(order_payments: DataFrame) -> DataFrame:
    """Return the maximum and minimum single payment in each city."""
    return order_payments.groupBy("city_id").agg(
        F.max("payment_sum").alias("max_payment"),
        F.min("payment_sum").alias("min_payment"),
    )


def city_ranking(
    orders: DataFrame, cities: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Rank cities by their sales from ``start`` (inclusive) to ``end`` (exclusive)."""
    per_city = (
        filter_orders_between(orders, start, end)
        .groupBy("city_id")
        .agg(F.sum("final_cost").alias("total_sales"))
    )
    return rank_cities_by_sales(per_city.join(cities, "city_id"))


def filter_orders_between(
    orders: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    return orders.where(
        (F.col("order_dt") >= timestamp_literal(start))
        & (F.col("order_dt") < timestamp_literal(end))
    )


def rank_cities_by_sales(sales: DataFrame) -> DataFrame:
    """Sum ``total_sales`` by ``city_name`` and rank the totals in descending order."""
    totals = sales.groupBy("city_name").agg(
        F.sum("total_sales").cast("decimal(22,2)").alias("total_sales")
    )
    # The unpartitioned window is safe: it holds one row per city name, regardless of order volume.
    rank = F.row_number().over(
        Window.orderBy(F.desc_nulls_first("total_sales"), F.asc_nulls_last("city_name"))
    )
    return totals.select(rank.alias("rank"), "city_name", "total_sales")


def orders_per_user(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Count the orders of every user that appears in either table."""
    combined = orders.selectExpr("user_id", "1 AS n").unionByName(
        users.selectExpr("user_id", "0 AS n")
    )
    return (
        combined.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.sum("n").alias("n_orders"))
    )


def order_date(orders: DataFrame, order_id: int) -> DataFrame:
    """Look up when the given order was placed."""
    return orders.where(F.col("order_id") == order_id).select("order_id", "order_dt")


def orders_since(orders: DataFrame, day: date) -> DataFrame:
    """Return the ids of the orders placed strictly after the start of ``day``."""
    return orders.where(F.col("order_dt") > timestamp_literal(day)).select("order_id")


def filter_users_by_last_name(users: DataFrame, last_names: Sequence[str]) -> DataFrame:
    """Return the users whose last name exactly matches one of ``last_names``, sorted by id descending."""
    matches = users.where(F.col("last_name").isin(list(last_names)))
    return matches.select("user_id", "first_name").orderBy(F.desc("user_id"))


def filter_users_born_near(
    users: DataFrame, city_id: int, day: date, days: int
) -> DataFrame:
    """Return a city's users whose full birth date, including the year, is within ``days`` of ``day``."""
    dob, margin = birth_date(users), timedelta(days)
    matches = users.where(
        (F.col("city_id") == city_id) & dob.between(day - margin, day + margin)
    )
    return matches.select(
        "user_id", F.datediff(F.lit(day), dob).alias("days_since_birth")
    )


def filter_users_by_birthday(
    users: DataFrame, city_id: int, month: int, day: int
) -> DataFrame:
    """Return a city's users born on the given month and day of any year."""
    dob = birth_date(users)
    matches = users.where(
        (F.col("city_id") == city_id)
        & (F.month(dob) == month)
        & (F.dayofmonth(dob) == day)
    )
    return matches.select("user_id", "first_name", "last_name", "city_id", "gender")


def filter_partners(
    partners: DataFrame, cities: DataFrame, partner_type: str, city_name: str
) -> DataFrame:
    """Return the partners of the given type in the named city."""
    city = cities.where(F.col("city_name") == city_name)
    matches = partners.where(F.col("type") == partner_type).join(
        city, "city_id", "left_semi"
    )
    return matches.selectExpr("id AS partner_id", "chain AS partner_name")


def number_visitor_events(user_logs: DataFrame) -> DataFrame:
    """Assign each visitor's events a ``step`` row number, ordered by timestamp and then event."""
    events = user_logs.where("visitor_uuid IS NOT NULL").select(
        "visitor_uuid", "event", "datetime"
    )
    numbered = order_groups(
        events, ["visitor_uuid"], ["datetime", "event"]
    ).with_row_number("step")
    return numbered.rows.select("visitor_uuid", "step", "event", "datetime")


def logs_after(user_logs: DataFrame, day: date) -> DataFrame:
    """Return the log rows dated after ``day``."""
    return user_logs.where(F.col("datetime") >= timestamp_literal(day + timedelta(1)))


def _mean(amount: Column) -> Column:
    """Compute an unrounded mean from an exact sum, so the result doesn't depend on row order."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))
