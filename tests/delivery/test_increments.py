"""Tests that a daily incremental refresh reads roughly one day of rows and matches a full recompute."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.statements import REFERENCE_SQL
from tests.support import (
    add_input_file,
    make_arrow_table,
    assert_matches_sql,
    collect_sorted,
    count_rows_read,
    settings,
)
from tillworks.delivery import (
    age_groups,
    daily_cycle,
    jobs,
    order_mart,
    queries,
    recording,
    sql,
)
from tillworks.delivery.tables import DeliveryTables
from tillworks.sources.key_layout import ROWS_PER_FILE
from tillworks.sources.key_reads import MAX_LISTED_KEYS
from tillworks.sources.schemas import INPUT_SCHEMAS

N_ORDERS, ORDERS_PER_DAY = 30_000, 100
NEW_YEAR = datetime(2021, 1, 1)


def order(number, day=None, item=None):
    order_dt = NEW_YEAR + timedelta(number // ORDERS_PER_DAY if day is None else day)
    order_header = {
        "order_id": number,
        "order_dt": order_dt,
        "user_id": str(number % 7),
        "city_id": number % 3,
    }
    return order_header | {
        "order_items": [{"item": number % 5 if item is None else item}],
        "payments": [{"payment_id": number}],
    }


def overwrite_parquet_file(path, table, records):
    pq.write_table(make_arrow_table(INPUT_SCHEMAS[table], records), path)


def test_preference_refresh_handles_new_days_late_orders_and_dimension_changes(
    spark, data_dir, warehouse_dir
):
    order_file = add_input_file(
        data_dir, "delivery_orders", map(order, range(N_ORDERS))
    )
    users = [
        {"user_id": str(n), "birth_date": f"{2000 - 10 * n}-07-0{n + 2}"}
        for n in range(7)
    ]
    dishes = [(n, None, None, n % 2, n // 3, 1 - n) for n in range(6)]
    user_file = add_input_file(data_dir, "delivery_users", users[:6])
    dish_file = add_input_file(data_dir, "dishes", dishes[:4])

    def refresh_and_count_rows_read(day):
        as_of, results = date(2021, 7, day), []
        rows_read = count_rows_read(
            spark,
            lambda: results.append(
                jobs.age_group_preferences(spark, data_dir, warehouse_dir, as_of)
            ),
        )
        assert collect_sorted(*results) == collect_sorted(
            age_groups.preferences_as_of(DeliveryTables.load(spark, data_dir), as_of)
        )
        return rows_read

    with settings(spark, {ROWS_PER_FILE: 2000}):
        assert refresh_and_count_rows_read(1) > N_ORDERS
    add_input_file(
        data_dir,
        "delivery_orders",
        [order(N_ORDERS + n, day=[3, 182][n % 2], item=1) for n in range(200)],
    )
    add_input_file(data_dir, "dishes", dishes[5:])
    assert refresh_and_count_rows_read(2) < 2000
    overwrite_parquet_file(
        user_file,
        "delivery_users",
        [users[1] | {"birth_date": "2010-01-01"}, *users[2:]],
    )
    assert refresh_and_count_rows_read(3) < 2000
    overwrite_parquet_file(dish_file, "dishes", dishes[1:5])
    assert (
        refresh_and_count_rows_read(4) > N_ORDERS
        and refresh_and_count_rows_read(1) > N_ORDERS
    )
    overwrite_parquet_file(order_file, "delivery_orders", map(order, range(10)))
    refresh_and_count_rows_read(2)


@pytest.mark.parametrize(("max_listed_keys", "most_rows"), [(256, 3000), (0, N_ORDERS)])
def test_incremental_daily_cycle_avoids_full_scan(
    spark, data_dir, warehouse, warehouse_dir, max_listed_keys, most_rows
):
    def make_call(day, number, order_id=None):
        common_fields = {
            "call_id": 10 * day + number,
            "called_at": datetime(2022, 1, day, number),
        }
        if order_id is None:
            return common_fields | {
                "proc_name": "insert_order",
                "new_order": {"city_id": 2 * day},
            }
        return common_fields | {
            "proc_name": "add_payment",
            "order_id": order_id,
            "payment_sum": Decimal(day + number),
        }

    add_input_file(
        data_dir,
        "delivery_orders",
        [*map(order, range(N_ORDERS - 1)), order(N_ORDERS - 1, day=900)],
    )
    add_input_file(
        data_dir, "order_statuses", [(n, 1 + n % 2) for n in range(N_ORDERS)]
    )
    add_input_file(
        data_dir,
        "call_log",
        [make_call(1, 0), make_call(1, 1, 4), make_call(1, 2, N_ORDERS + 1)],
    )
    with settings(spark, {ROWS_PER_FILE: 1000, MAX_LISTED_KEYS: max_listed_keys}):
        jobs.delivery_daily_cycle(spark, data_dir, warehouse_dir)
        # This late-arriving payment is recorded by another job, so no report includes it yet.
        add_input_file(data_dir, "call_log", [make_call(1, 3, 8)])
        jobs.add_payment(spark, data_dir, warehouse_dir)
        add_input_file(
            data_dir,
            "call_log",
            [
                make_call(2, 1),
                *[make_call(2, n, n) for n in (4, 5, 6)],
                make_call(2, 7, N_ORDERS),
            ],
        )
        assert (
            0
            < count_rows_read(
                spark, lambda: jobs.delivery_daily_cycle(spark, data_dir, warehouse_dir)
            )
            < most_rows
        )
    second_day_report = warehouse.read(daily_cycle.REPORT_TABLE).where(
        "business_date = '2022-01-02'"
    )
    assert_matches_sql(
        second_day_report,
        data_dir,
        f"FROM ({sql.DAILY_CITY_STANDINGS}) WHERE business_date = '2022-01-02'",
    )
    assert (
        sum(warehouse.read(table).count() for table in recording.ORDER_TABLES)
        > 3 * N_ORDERS
    )


def test_order_mart_reports_require_only_mart_table(
    spark, awkward_dir, warehouse, warehouse_dir
):
    jobs.delivery_order_mart(spark, awkward_dir, warehouse_dir)
    assert list(warehouse.snapshot().tables) == [order_mart.MART_TABLE]
    for name in order_mart.REPORTS:
        reference_sql = REFERENCE_SQL[
            getattr(queries, name, None) or getattr(jobs, name)
        ]
        assert_matches_sql(
            jobs.order_mart_report(spark, warehouse_dir, name),
            awkward_dir,
            reference_sql,
        )
    with pytest.raises(ValueError, match="must be one of"):
        jobs.order_mart_report(spark, warehouse_dir, "order_info")
