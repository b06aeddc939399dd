"""Test that physical plans include the optimizations needed for large tables."""

import re

import pytest

from tests.support import final_plan, sample_dir
from tillworks.cafe import queries as cafe
from tillworks.delivery import queries as delivery
from tillworks.payroll import queries as payroll


def get_entry_point_plan(spark, entry_point, **kwargs):
    return final_plan(entry_point(spark, sample_dir("sf0.001"), **kwargs))


def name_of(value):
    return getattr(value, "__name__", "")


@pytest.mark.parametrize(
    ("entry_point", "arguments", "pushed"),
    [
        (delivery.order_date_lookup, {}, "EqualTo(order_id,153)"),
        (delivery.orders_since_midnight, {}, "GreaterThan(order_dt,2021-12-28T00:00)"),
        (delivery.logs_after_day, {}, "GreaterThanOrEqual(datetime,2021-12-29T00:00)"),
        (delivery.cities_by_sales, {}, "LessThan(order_dt,2021-01-02T00:00)"),
        (delivery.dishes_by_prefix, {}, "StringStartsWith(name,salat)"),
        (delivery.average_dish_price, {}, "StringContains(rest_id,"),
        (delivery.users_by_last_name, {}, "In(last_name,"),
        (delivery.birthdays_on, {}, "EqualTo(city_id,4)"),
        (delivery.unpaid_orders, {}, "EqualTo(status_id,2)"),
        (delivery.unpaid_status_rows, {"city_id": 1}, "EqualTo(city_id,1)"),
        (delivery.max_min_payment, {"city_id": 2}, "EqualTo(city_id,2)"),
        (delivery.user_actions, {"visitor_uuid": "v"}, "EqualTo(visitor_uuid,v)"),
        (delivery.order_info, {"user_id": "u"}, "EqualTo(user_id,u)"),
        (
            payroll.calculate_month_salary,
            {},
            "GreaterThanOrEqual(work_date,2023-10-01)",
        ),
        (payroll.salary_at_historical_rates, {}, "EqualTo(proc_name,set_rate)"),
    ],
    ids=name_of,
)
def test_filter_is_pushed_down_to_scan(spark, entry_point, arguments, pushed):
    assert pushed in get_entry_point_plan(spark, entry_point, **arguments)


@pytest.mark.parametrize(
    ("entry_point", "unread"),
    [
        (delivery.user_order_count, "order_items"),
        (delivery.max_min_payment, "payment_id"),
        (delivery.approx_best_selling_dishes, "count"),
        (delivery.dishes_above_avg_sales, "prices"),
        (delivery.approx_statement_latency, "input_json"),
        (cafe.top_restaurants_by_avg_check, "manager"),
    ],
    ids=name_of,
)
def test_unused_columns_are_pruned(spark, entry_point, unread):
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_entry_point_plan(spark, entry_point)
    )
    assert read_schemas and not any(unread in schema for schema in read_schemas)


@pytest.mark.parametrize(
    "entry_point",
    [
        cafe.top_restaurants_by_avg_check,
        cafe.priciest_dish,
        payroll.best_project_workers,
    ],
    ids=name_of,
)
def test_top_n_limit_is_applied_before_shuffle(spark, entry_point):
    assert re.search(
        "WindowGroupLimit .*Partial", get_entry_point_plan(spark, entry_point)
    )


@pytest.mark.usefixtures("as_if_large")
def test_non_skewed_orders_are_not_reshuffled_after_status_join(spark):
    plan = get_entry_point_plan(spark, delivery.order_info).split("== Initial Plan ==")[
        0
    ]
    assert (
        "REPARTITION" not in plan
        and len(re.findall(r"\bExchange|ReusedExchange", plan)) <= 3
    )


@pytest.mark.parametrize(
    "entry_point",
    [
        cafe.top_restaurants_by_avg_check,
        cafe.manager_turnover,
        cafe.avg_check_trend_forecast,
    ],
    ids=name_of,
)
def test_restaurant_queries_avoid_sort_aggregate_when_location_is_unused(
    spark, entry_point
):
    assert "SortAggregate" not in get_entry_point_plan(spark, entry_point)
