"""Test that a hot key holding a third of the rows is split across tasks, with broadcast joins and AQE disabled."""

from datetime import date

import pytest

from tests.support import LARGE_SCALE_CONF, max_task_shuffle_rows, settings
from tillworks.cafe import menus, model
from tillworks.delivery import age_groups
from tillworks.delivery.recommendations import recommend
from tillworks.delivery.tables import DeliveryTables
from tillworks.delivery.tastes import segment_users_by_taste
from tillworks.operators.ordering import MAX_GROUP_ROWS
from tillworks.payroll import steps

N_ROWS = 24_000
HOT_ROWS = N_ROWS // 3
ORDER_DT = "timestamp_ntz'2021-01-01' AS order_dt"
LATER = date(2022, 1, 1)


@pytest.fixture(autouse=True)
def without_adaptive_execution(spark):
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": 12,
        MAX_GROUP_ROWS: 100_000,
    }
    with settings(spark, LARGE_SCALE_CONF | conf_overrides):
        yield


@pytest.fixture
def skewed(spark):
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 999) AS key"
    )


@pytest.fixture
def keys(spark):
    return spark.range(999, numPartitions=1)


@pytest.fixture
def tables(skewed, keys):
    return DeliveryTables(None).replacing(
        order_lines=skewed.selectExpr(
            "string(id % 500) AS user_id", ORDER_DT, "key AS item"
        ),
        dishes=keys.selectExpr(
            "id AS object_id",
            "'' AS rest_id",
            "id % 2 AS spicy",
            "0 AS fish",
            "1 AS meat",
        ),
        users=keys.selectExpr("string(id) AS user_id", "'2000-01-01' AS birth_date"),
    )


def test_plain_join_shuffles_hot_key_to_one_task(spark, skewed, keys):
    assert (
        max_task_shuffle_rows(
            spark, lambda: skewed.join(keys.toDF("key"), "key").count()
        )
        > HOT_ROWS
    )


def test_age_groups_and_taste_segments_handle_dish_skew(spark, tables):
    assert (
        max_task_shuffle_rows(
            spark, lambda: age_groups.preferences_as_of(tables, LATER).collect()
        )
        < HOT_ROWS * 0.7
    )
    assert (
        max_task_shuffle_rows(
            spark, lambda: segment_users_by_taste(tables.order_lines, tables.dishes)
        )
        < HOT_ROWS * 0.7
    )


def test_recommendations_avoid_skew_on_most_popular_dish(spark, tables):
    order_lines_df = spark.range(HOT_ROWS).selectExpr(
        "string(id) AS user_id", ORDER_DT, "id % 999 AS item"
    )
    assert (
        max_task_shuffle_rows(
            spark, lambda: recommend(order_lines_df, tables.dishes, LATER, n=1).count()
        )
        < HOT_ROWS * 0.7
    )


def test_duplicate_menus_and_null_cafe_names_do_not_skew_joins(spark, skewed, keys):
    restaurants_df = keys.selectExpr("string(id) AS name", "'bar' AS restaurant_type")
    menus_df = skewed.selectExpr("string(key) AS cafe_name", "'{}' AS menu")
    assert (
        max_task_shuffle_rows(
            spark, lambda: menus.of_restaurants(menus_df, restaurants_df).count()
        )
        < HOT_ROWS * 0.7
    )
    reports_df = skewed.selectExpr(
        "string(nullif(key, 0)) AS cafe_name",
        "date(NULL) AS report_date",
        "'pub' AS type",
    )
    assert (
        max_task_shuffle_rows(
            spark,
            lambda: model.classify_incomplete_reports(
                reports_df, restaurants_df
            ).count(),
        )
        < HOT_ROWS * 0.7
    )


def test_duplicate_work_logs_do_not_skew_salary_payout(spark, skewed, keys, warehouse):
    work_logs_df = skewed.selectExpr(
        "string(key) AS employee_id",
        "'p' AS project_id",
        "date'2023-10-02' AS work_date",
        "1 AS work_hours",
        "false AS required_review",
        "false AS is_paid",
    )
    employees_df = keys.selectExpr("string(id) AS id", "'' AS name", "1 AS rate")
    with warehouse.transaction(
        {"work_logs": steps.with_work_month(work_logs_df), "employees": employees_df}
    ) as tx:
        max_task_rows = max_task_shuffle_rows(
            spark, lambda: steps.pay_salaries(tx, date(2023, 10, 1), date(2023, 10, 31))
        )
    assert (
        max_task_rows < HOT_ROWS * 0.7
        and tx.read("work_logs").where("is_paid").count() == N_ROWS
    )
