"""A denormalized order mart with city, user, dish, payment and status data, and the reports it can serve.

The joins run once, when the mart is built. Each report then needs only one scan and a small aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.delivery import age_groups, reports
from tillworks.delivery.parameters import ReportParameters
from tillworks.delivery.tables import TASTES, DeliveryTables, birth_date
from tillworks.functions.dates import timestamp_literal
from tillworks.operators.spreading import balanced_lookup

MART_TABLE = "order_mart"

_LINE_COUNT_COLUMNS = ["n_lines", "n_dish_lines", *[f"n_{taste}" for taste in TASTES]]


def build_order_mart(tables: DeliveryTables) -> DataFrame:
    """Build one denormalized row per order, sorted by time within partitions to speed up date-range reports.

    Busy cities, corporate users and best-selling dishes are hot keys, so those three joins are skew-aware.
    """
    order_columns = ["order_id", "order_dt", "user_id", "city_id", "final_cost"]
    user_birth_date = birth_date(tables.users).alias("birth_date")
    users = tables.users.select(
        "user_id", F.lit(True).alias("known_user"), user_birth_date
    )
    orders_with_city = balanced_lookup(
        tables.orders.select(order_columns),
        tables.cities.dropna(subset="city_id"),
        ["city_id"],
        "left",
    )
    statuses = reports.status_summaries(tables.order_statuses).withColumnRenamed(
        "is_paid", "marked_paid"
    )
    return (
        balanced_lookup(orders_with_city, users, ["user_id"], "left")
        .join(_count_lines_per_order(tables), "order_id", "left")
        .join(
            tables.order_balances.select("order_id", "paid_total"), "order_id", "left"
        )
        .join(statuses, "order_id", "left")
        .fillna(
            {
                "known_user": False,
                "marked_paid": False,
                **dict.fromkeys([*_LINE_COUNT_COLUMNS, "n_statuses"], 0),
            }
        )
        .select(
            *order_columns,
            "city_name",
            "known_user",
            "birth_date",
            *_LINE_COUNT_COLUMNS,
            "paid_total",
            "n_statuses",
            "marked_paid",
        )
        .sortWithinPartitions("order_dt")
    )


def _count_lines_per_order(tables: DeliveryTables) -> DataFrame:
    dishes = tables.dishes.selectExpr("object_id AS item", "true AS is_dish", *TASTES)
    lines = balanced_lookup(
        tables.order_lines.select("order_id", "item"), dishes, ["item"], "left"
    )
    counts = [
        F.count("*"),
        F.count("is_dish"),
        *[F.count_if(F.col(taste) == 1) for taste in TASTES],
    ]
    return lines.groupBy("order_id").agg(
        *[count.alias(name) for count, name in zip(counts, _LINE_COUNT_COLUMNS)]
    )


def _unpaid_orders(mart: DataFrame, parameters: ReportParameters) -> DataFrame:
    return reports.unpaid_per_city(mart)


def _unpaid_status_rows(mart: DataFrame, parameters: ReportParameters) -> DataFrame:
    return reports.unpaid_statuses_per_city(
        mart.withColumnRenamed("marked_paid", "is_paid")
    )


def _cities_by_sales(mart: DataFrame, parameters: ReportParameters) -> DataFrame:
    sales = reports.filter_orders_between(
        mart, parameters.sales_start, parameters.sales_end
    ).dropna(subset="city_name")
    return reports.rank_cities_by_sales(
        sales.withColumnRenamed("final_cost", "total_sales")
    )


def _age_group_preferences(mart: DataFrame, parameters: ReportParameters) -> DataFrame:
    eligible_orders = mart.where(
        F.col("known_user") & (F.col("order_dt") < timestamp_literal(parameters.as_of))
    )
    column_mapping = {
        "birth_date": "born",
        "n_dish_lines": "lines",
        **{f"n_{taste}": taste for taste in TASTES},
    }
    return age_groups.shares_by_age(
        eligible_orders.withColumnsRenamed(column_mapping), parameters.as_of
    )


REPORTS: dict[str, Callable[[DataFrame, ReportParameters], DataFrame]] = {
    "unpaid_orders": _unpaid_orders,
    "unpaid_status_rows": _unpaid_status_rows,
    "cities_by_sales": _cities_by_sales,
    "age_group_preferences": _age_group_preferences,
}
