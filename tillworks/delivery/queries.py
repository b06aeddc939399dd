"""Entry points for read-only reports on the delivery tables.

Reports over all users, visitors or cities accept an optional id filter that is pushed down to the scan.
If ``warehouse_dir`` is set, a report reads the tables stored there, so it includes data written by jobs.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillworks.delivery import (
    baskets,
    fulfilment,
    log_store,
    pricing,
    reports,
    statements,
    visitors,
)
from tillworks.delivery.cohorts import monthly_retention
from tillworks.delivery.parameters import DEFAULT_PARAMETERS
from tillworks.delivery.recommendations import recommend
from tillworks.delivery.risk import score_unpaid_risk
from tillworks.delivery.tables import DeliveryTables, ordered_items, with_paid_flag
from tillworks.delivery.tastes import segment_users_by_taste
from tillworks.sources.tables import load_table, filter_by_values
from tillworks.sources.warehouse import Warehouse

# Models are trained on orders before this date; later orders are held out for testing.
TRAINING_CUTOFF = date(2021, 10, 1)


def average_dish_price(
    spark: SparkSession,
    data_dir: str,
    restaurant_code: str = DEFAULT_PARAMETERS.restaurant_code,
    as_of: date = DEFAULT_PARAMETERS.as_of,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the average price of a restaurant's dishes on a given date."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.mean_price_on(tables.dish_prices, restaurant_code, as_of)


def order_info(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return users' orders with their cost and current status."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    if user_id is None:
        return tables.per_order(
            reports.current_statuses, reports.current_statuses_by_rank
        )
    orders = filter_by_values(tables.orders, user_id=user_id)
    return reports.current_statuses(
        orders, tables.order_statuses.join(orders, "order_id", "left_semi")
    )


def users_by_last_name(
    spark: SparkSession,
    data_dir: str,
    last_names: tuple[str, ...] = DEFAULT_PARAMETERS.last_names,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return users whose last name is in ``last_names``."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.filter_users_by_last_name(tables.users, last_names)


def dishes_by_prefix(
    spark: SparkSession,
    data_dir: str,
    prefix: str = DEFAULT_PARAMETERS.dish_prefix,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return dishes whose name starts with ``prefix`` (salads by default)."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.filter_dishes_by_prefix(tables.dishes, prefix)


def max_min_payment(
    spark: SparkSession,
    data_dir: str,
    city_id: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the maximum and minimum payment amount per city."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.payment_extremes(
        filter_by_values(tables.order_payments, city_id=city_id)
    )


def partners_by_type(
    spark: SparkSession,
    data_dir: str,
    partner_type: str = DEFAULT_PARAMETERS.partner_type,
    city_name: str = DEFAULT_PARAMETERS.partner_city,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return partners filtered by type and city name."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.filter_partners(
        tables.partners, tables.cities, partner_type, city_name
    )


def user_actions(
    spark: SparkSession,
    data_dir: str,
    visitor_uuid: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each visitor's events, numbered chronologically."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    snapshot = Warehouse(spark, warehouse_dir).snapshot() if warehouse_dir else None
    if snapshot and log_store.is_sorted_copy(snapshot, tables.user_logs):
        return filter_by_values(
            log_store.presorted_actions(snapshot), visitor_uuid=visitor_uuid
        )
    if (
        snapshot
        and visitor_uuid is None
        and log_store.is_visitor_store_in_sync(snapshot)
    ):
        return log_store.stored_actions(snapshot)
    return reports.number_visitor_events(
        filter_by_values(tables.user_logs, visitor_uuid=visitor_uuid)
    )


def logs_after_day(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_PARAMETERS.as_of,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return log rows dated after ``as_of``."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.logs_after(tables.user_logs, as_of)


def unpaid_status_rows(
    spark: SparkSession,
    data_dir: str,
    city_id: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count status rows per city for orders that were never marked paid."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.unpaid_statuses_per_city(
        filter_by_values(tables.per_order(reports.with_status_summary), city_id=city_id)
    )


def unpaid_orders(
    spark: SparkSession,
    data_dir: str,
    city_id: int | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count the orders in each city that were never marked paid."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.unpaid_per_city(
        filter_by_values(tables.per_order(with_paid_flag), city_id=city_id)
    )


def expensive_dish_share(
    spark: SparkSession,
    data_dir: str,
    threshold: Decimal = DEFAULT_PARAMETERS.price_threshold,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the share of current dish prices above ``threshold``."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.expensive_share(tables.dish_prices, threshold)


def users_born_near(
    spark: SparkSession,
    data_dir: str,
    city_id: int = DEFAULT_PARAMETERS.birth_city_id,
    as_of: date = DEFAULT_PARAMETERS.as_of,
    days: int = DEFAULT_PARAMETERS.birth_days,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return a city's users whose birth date, including the year, is within ``days`` days of ``as_of``."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.filter_users_born_near(tables.users, city_id, as_of, days)


def birthdays_on(
    spark: SparkSession,
    data_dir: str,
    city_id: int = 4,
    month: int = 12,
    day: int = 31,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return a city's users whose birthday falls on the given month and day."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.filter_users_by_birthday(tables.users, city_id, month, day)


def avg_price_by_category(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the average current price of fish, meat and spicy dishes, with one row per category."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.category_prices(tables.dish_prices)


def avg_price_by_category_wide(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the average current price of fish, meat and spicy dishes as a single row, one column per category."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.category_prices_wide(tables.dish_prices)


def cities_by_sales(
    spark: SparkSession,
    data_dir: str,
    start: date = DEFAULT_PARAMETERS.sales_start,
    end: date = DEFAULT_PARAMETERS.sales_end,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank cities by sales from ``start`` (inclusive) to ``end`` (exclusive)."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.city_ranking(tables.orders, tables.cities, start, end)


def user_order_count(
    spark: SparkSession,
    data_dir: str,
    user_id: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count orders per user."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.orders_per_user(
        filter_by_values(tables.orders, user_id=user_id),
        filter_by_values(tables.users, user_id=user_id),
    )


def dishes_above_avg_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return dishes, by name, whose sales exceed the per-item average."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.above_average_dishes(tables.order_lines, tables.dishes)


def order_date_lookup(
    spark: SparkSession,
    data_dir: str,
    order_id: int = 153,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Look up when an order was placed."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.order_date(tables.orders, order_id)


def orders_since_midnight(
    spark: SparkSession,
    data_dir: str,
    as_of: date = DEFAULT_PARAMETERS.as_of,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return orders placed on or after ``as_of``."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return reports.orders_since(tables.orders, as_of)


def dish_revenue_at_valid_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute revenue per restaurant and month, using the price valid on each order date."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return pricing.compute_monthly_revenue(tables.order_lines, tables.nested_dishes)


def dish_price_history_audit(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_PARAMETERS.as_of.year,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Find dishes with price gaps or overlaps in ``year``, or with multiple open-ended periods."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return pricing.find_price_history_issues(
        tables.nested_dishes, date(year, 1, 1), date(year, 12, 31)
    )


def user_cohort_retention(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first order."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return monthly_retention(tables.orders)


def payment_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find orders whose cost, payments and paid status are inconsistent."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return fulfilment.find_payment_discrepancies(
        tables.order_balances, tables.order_statuses
    )


def order_stage_durations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute how long orders take to be paid, dispatched and delivered in each city."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return fulfilment.stage_durations(tables.orders, tables.order_statuses)


def dishes_ordered_together(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return pairs of dishes that are ordered together, with their lift."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return baskets.find_co_occurring_pairs(tables.nested_orders)


def approx_best_selling_dishes(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.001,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return frequent items with approximate counts. ``share`` is the threshold as a fraction of all order lines."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return baskets.frequent_items(ordered_items(tables.nested_orders), share)


def visitor_sessions(
    spark: SparkSession,
    data_dir: str,
    idle_minutes: int = 30,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Sessionize visitor events, returning each session's length and whether it contains an order."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return visitors.sessionize(tables.user_logs, idle_minutes)


def visitor_order_funnel(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count visitors per day at each funnel step: dish view, cart, checkout and order."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return visitors.compute_daily_funnel(tables.user_logs)


def visitor_identity_groups(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group visitor ids linked by shared sign-ins to identify households across devices."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return visitors.resolve_identity_groups(tables.user_logs)


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct visitor counts per day, per quarter and overall."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return visitors.estimate_distinct_visitors(tables.user_logs)


def approx_statement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail latency of each logged statement."""
    return statements.latency_quantiles(
        statements.extract_executions(load_table(spark, data_dir, "call_log"))
    )


def unpaid_order_risk(
    spark: SparkSession,
    data_dir: str,
    trained_before: date = TRAINING_CUTOFF,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict each order's probability of remaining unpaid, using a model trained on historical orders."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return score_unpaid_risk(tables.orders, tables.order_statuses, trained_before)


def user_taste_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 4,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Segment users by the share of spicy, fish and meat dishes in their orders."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return segment_users_by_taste(tables.order_lines, tables.dishes, segments)


def dish_recommendations(
    spark: SparkSession,
    data_dir: str,
    trained_before: date = TRAINING_CUTOFF,
    n: int = 5,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Recommend the top ``n`` dishes each user has not yet ordered, based on historical orders."""
    tables = DeliveryTables.load(spark, data_dir, warehouse_dir)
    return recommend(tables.order_lines, tables.dishes, trained_before, n)
