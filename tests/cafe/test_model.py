from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.support import final_plan, make_df, collect_sorted
from tillworks.cafe import loading, model
from tillworks.plans.staging import stage
from tillworks.sources.tables import load_table

DAY_1, DAY_2, DAY_3 = (date(2020, 1, day) for day in (1, 2, 3))


def load_test_reports(warehouse, reports):
    with warehouse.transaction() as tx:
        loading.load_restaurants(tx, reports)
        loading.load_sales(tx, reports)
    return tx


def test_first_valid_report_determines_type_and_location(spark):
    reports = [
        (None, "moved", "bar", None, None, None, 1.0, 1.0),
        (DAY_1, "moved", "Bar", None, None, None, 2.0, 2.0),
        (DAY_2, "moved", "pizzeria", None, None, None, 3.0, 4.0),
        (DAY_3, "moved", "bar", None, None, None, 5.0, 5.0),
        (DAY_1, "lost", "bar", None, None, None, 999.0, 1.0),
        (DAY_2, "lost", "bar", None, None, None, 1.0, 1.0),
        (DAY_1, "no restaurant", "canteen"),
    ]
    restaurants = model.restaurants_in(make_df(spark, "raw_sales", reports)).drop(
        "restaurant_uuid"
    )
    assert collect_sorted(restaurants) == [
        ("lost", "bar", None, None),
        ("moved", "pizzeria", 4.0, 3.0),
    ]


def test_tenures_are_grouped_by_manager_name_and_phone(spark):
    # Names and phone numbers are synthetic.
    daily_managers = [(DAY_1, "Ann", "1"), (DAY_2, "Ann", "2"), (DAY_3, "Ann", "1")]
    reports = make_df(
        spark,
        "raw_sales",
        [
            (day, "cafe", "bar", None, name, phone)
            for day, name, phone in daily_managers
        ],
    )
    tenures = model.tenures_in(reports).join(
        model.extract_managers(reports), "manager_uuid"
    )
    assert collect_sorted(tenures, "phone", "start_date", "end_date") == [
        ("1", DAY_1, DAY_3),
        ("2", DAY_2, DAY_2),
    ]


def test_all_reports_except_daily_max_are_quarantined_with_reason(spark, warehouse):
    high, low = Decimal("9.00"), Decimal("1.00")
    records = [
        (DAY_1, "cafe", "bar", avg_check) for avg_check in (high, high, low, None)
    ]
    records += [
        (None, "cafe", "bar", low),
        (DAY_1, None, "bar", low),
        (DAY_1, "other", "canteen", low),
    ]
    reports = make_df(spark, "raw_sales", records)
    assert collect_sorted(
        load_test_reports(warehouse, reports).read("rejected_reports"),
        "reason",
        "avg_check",
    ) == [
        ("missing_date", low),
        ("missing_name", low),
        ("surplus_report", None),
        ("surplus_report", low),
        ("surplus_report", high),
        ("unknown_restaurant", low),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_sales_and_quarantine_reconcile_with_skewed_input(
    spark, awkward_dir, warehouse
):
    duplicates = make_df(
        spark,
        "raw_sales",
        [(DAY_1, "hot", "bar", Decimal("5.00"))] * 200 + [(None,)] * 100,
    )
    reports = load_table(spark, awkward_dir, "raw_sales").unionByName(duplicates)
    tx = load_test_reports(warehouse, reports)
    restaurants = model.restaurants_in(reports)
    assert collect_sorted(tx.read("sales")) == collect_sorted(
        model.of_restaurants(model.sales_in(reports), restaurants)
    )
    sales = collect_sorted(
        model.with_restaurant_details(tx.read("sales"), restaurants),
        "restaurant_name",
        "date",
        "avg_check",
    )
    report_columns = ("cafe_name", "report_date", "avg_check")
    rejected = collect_sorted(tx.read("rejected_reports"), *report_columns)
    assert Counter(sales + rejected) == Counter(
        collect_sorted(reports, *report_columns)
    )


def test_ranked_sales_uses_one_scan_and_one_shuffle(spark, awkward_dir):
    reports = load_table(spark, awkward_dir, "raw_sales")
    incomplete_reports = stage(
        model.classify_incomplete_reports(reports, model.restaurants_in(reports))
    )
    plan = final_plan(model.ranked_sales(reports, incomplete_reports)).split(
        "== Initial Plan =="
    )[0]
    assert plan.count("raw_sales.parquet") == 1 and plan.count("Exchange") == 1
