from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    add_input_file,
    assert_matches_sql,
    get_table_fingerprints,
    make_df,
    collect_sorted,
    count_rows_written,
    stopping_at_version,
)
from tillworks.cafe import accounts, jobs, loading, merging, model, queries, sql
from tillworks.operators.constraints import ConstraintError
from tillworks.sources.warehouse import Warehouse

KEYED_TABLES = [
    *loading.PRIMARY_KEYS,
    "opening_reports",
    "held_reports",
    "invalid_type_reports",
]


@pytest.fixture(scope="module")
def built(spark, awkward_dir, tmp_path_factory):
    warehouse_path = str(tmp_path_factory.mktemp("cafe"))
    jobs.cafe_warehouse_build(spark, awkward_dir, warehouse_path)
    return Warehouse(spark, warehouse_path)


@pytest.mark.parametrize(
    ("table", "statement"),
    [
        ("yearly_avg_check_changes", sql.YEARLY_AVG_CHECK_CHANGES),
        ("manager_turnover", sql.MANAGER_TURNOVER),
        ("largest_menu_category", sql.LARGEST_PIZZA_MENUS),
        ("priciest_dish", sql.PRICIEST_PIZZAS),
        ("district_extremes", sql.DISTRICT_EXTREMES),
    ],
    ids=lambda value: value if value.isidentifier() else "",
)
def test_build_writes_report_tables(built, awkward_dir, table, statement):
    assert_matches_sql(built.read(table), awkward_dir, statement)


def test_build_quarantines_rows_with_reasons_queryable_in_sql(spark, built):
    built.snapshot().create_views()

    def get_reasons(table):
        return {
            row["reason"]
            for row in spark.sql(f"SELECT DISTINCT reason FROM {table}").collect()
        }

    assert get_reasons("invalid_type_reports") == {"invalid_type", "missing_type"}
    assert get_reasons("rejected_reports") == {
        "missing_name",
        "missing_date",
        "unknown_restaurant",
        "surplus_report",
    }
    assert get_reasons("rejected_menus") == {
        "missing_document",
        "unknown_restaurant",
        "not_a_json_object",
    }


def test_build_handles_restaurant_with_many_large_menus(
    spark, data_dir, warehouse, warehouse_dir
):
    small_menu = '{"Пицца": {"a": 5}}'
    large_menus = [
        f'{{"Пицца": {{"a": 5}}, "note": "{str(i):x<100000}"}}' for i in range(170)
    ]
    add_input_file(
        data_dir,
        "raw_sales",
        [(None, name, "pizzeria") for name in ("chain", "single")],
    )
    add_input_file(
        data_dir,
        "raw_menu",
        [("chain", menu) for menu in large_menus] + [("single", small_menu)],
    )
    add_input_file(data_dir, "districts", [])
    summary = jobs.cafe_warehouse_build(spark, data_dir, warehouse_dir)
    chain_row, single_row = collect_sorted(
        summary, "name", "restaurant_uuid", "n_menus"
    )
    assert (chain_row[2], single_row[2]) == (170, 1)
    stored_menus = collect_sorted(
        warehouse.read(loading.MENUS), "restaurant_uuid", "menu"
    )
    assert stored_menus == sorted(
        [(chain_row[1], menu) for menu in large_menus] + [(single_row[1], small_menu)]
    )
    assert collect_sorted(warehouse.read("largest_menu_category")) == [("chain", 170)]


def test_key_violations_abort_transaction(spark, warehouse):
    reports = make_df(spark, "raw_sales", [(date(2020, 1, 1), "cafe", "bar")])
    with pytest.raises(
        ConstraintError, match="sales key.*sales.restaurant_uuid"
    ), warehouse.transaction() as tx:
        restaurants = loading.load_restaurants(tx, reports)
        tx.append("sales", loading.load_sales(tx, reports))
        tx.replace("restaurants", restaurants.limit(0))
        loading.check_constraints(tx)
    assert warehouse.version == 0


def test_incremental_merge_matches_full_load_after_failures_and_replays(
    spark, built, warehouse
):
    reports = generate_edge_case_tables()["raw_sales"]
    valid_type_reports = [
        report
        for report in reports
        if report[2] in ("bar", "pizzeria", "restaurant", "coffee_shop")
    ]
    # Reports without a valid type arrive first and must be held; the oldest reports arrive last.
    batches = {
        "untyped": [report for report in reports if report not in valid_type_reports],
        "recent": [
            report
            for report in valid_type_reports
            if not report[0] or report[0].year > 2020
        ],
        "late": [
            report
            for report in valid_type_reports
            if report[0] and report[0].year <= 2020
        ],
    }

    def merge(batch_id):
        merging.merge_batch(
            warehouse,
            batch_id,
            make_df(spark, "raw_sales", batches[batch_id]),
            with_account=True,
        )

    merge("untyped")
    assert warehouse.read("sales").isEmpty()
    with stopping_at_version(2):
        merge("recent")
    for batch_id in [*batches, "recent"]:
        merge(batch_id)

    merged_fingerprints = get_table_fingerprints(warehouse)
    full_load_fingerprints = get_table_fingerprints(built)
    assert all(
        merged_fingerprints[table] == full_load_fingerprints[table]
        for table in KEYED_TABLES
    )

    def collect_surplus_reports(source_warehouse):
        surplus_reports = source_warehouse.read("rejected_reports").where(
            F.col("reason") == model.SURPLUS_REPORT
        )
        return collect_sorted(surplus_reports, "cafe_name", "report_date", "avg_check")

    assert collect_surplus_reports(warehouse) == collect_surplus_reports(built)
    cumulative_reports = [
        [report for batch in list(batches.values())[:batch_no] for report in batch]
        for batch_no in (1, 2, 3)
    ]
    totals = accounts.read_reconciliations(warehouse.snapshot()).selectExpr(
        "*", "n_sales + n_unusable + n_held + n_surplus"
    )
    assert {row[:2]: row[-1] for row in totals.collect()} == Counter(
        (batch_no, report[1])
        for batch_no, ingested in enumerate(cumulative_reports, 1)
        for report in ingested
    )


def test_held_reports_load_once_and_reconciliation_history_is_retained(
    spark, warehouse, warehouse_dir
):
    day = date(2021, 1, 1)
    low = Decimal(1)
    high = Decimal(2)
    first_batch = [
        (day, "a", "pub", low, "Made Up", "1"),
        (day, "a", None, low),
        (None, "a"),
        (day, "b", "bar", low),
        (day,),
    ]
    for batch_no, batch in enumerate(
        [first_batch, [(day, "a", "bar", None), (day, "b", "bar", high)], []]
    ):
        merging.merge_batch(
            warehouse,
            str(batch_no),
            make_df(spark, "raw_sales", batch),
            with_account=True,
        )
    null_name_row = (None, None, 0, 0, 1, 0, 0, 0)
    final_rows = [("a", "bar", 1, 1, 1, 0, 2, 1), ("b", "bar", 1, 0, 0, 0, 1, 0)]
    assert collect_sorted(jobs.read_merge_accounts(spark, warehouse_dir)) == [
        *[
            (1, *row)
            for row in (
                null_name_row,
                ("a", None, 0, 0, 1, 2, 0, 1),
                ("b", "bar", 1, 0, 0, 0, 0, 0),
            )
        ],
        *[
            (batch_no, *row)
            for batch_no in (2, 3)
            for row in (null_name_row, *final_rows)
        ],
    ]
    assert collect_sorted(
        warehouse.read("rejected_reports").where("cafe_name = 'b'"), "avg_check"
    ) == [(low,)]


@pytest.mark.usefixtures("merged_once")
def test_constraint_violations_roll_back_entire_batch(spark, warehouse, monkeypatch):
    # Inject faults: a duplicate manager, an orphaned tenure and an invalid restaurant type.
    def inject_fault(func_name, transform):
        original_fn = getattr(model, func_name)
        monkeypatch.setattr(
            model, func_name, lambda *args: transform(original_fn(*args))
        )

    batch = make_df(
        spark, "raw_sales", [(date(2022, 1, 1), "third", "bar", None, "Made Up", "1")]
    )
    with warehouse.transaction() as tx:
        tx.append("managers", model.extract_managers(batch))
    version_before = warehouse.version
    monkeypatch.setattr(
        merging,
        "_merge_managers",
        lambda tx, df: tx.append("managers", model.extract_managers(df)),
    )
    inject_fault(
        "of_restaurants", lambda df: df.withColumn("restaurant_uuid", F.lit("lost"))
    )
    inject_fault(
        "restaurants_opened_by",
        lambda df: df.withColumn("restaurant_type", F.lit("pub")),
    )
    with pytest.raises(
        ConstraintError,
        match="managers key.*restaurant type.*work_dates.restaurant_uuid",
    ):
        merging.merge_batch(warehouse, "faulty", batch)
    assert warehouse.version == version_before


def test_merge_after_full_load_preserves_keys_and_menus(
    spark, data_dir, tmp_path, warehouse, warehouse_dir
):
    menu = '{"Пицца": {"a": 5}}'
    add_input_file(
        data_dir, "raw_sales", [(date(2021, 1, 1), "cafe", "bar", Decimal(10))]
    )
    add_input_file(data_dir, "raw_menu", [("cafe", menu)])
    add_input_file(data_dir, "districts", [])
    restaurant_uuid = jobs.cafe_warehouse_build(spark, data_dir, warehouse_dir).first()[
        "restaurant_uuid"
    ]
    jobs.attach_menus(spark, data_dir, warehouse_dir)

    add_input_file(
        tmp_path / "batch",
        "raw_sales",
        [(date(2020, 1, 1), "cafe", "pizzeria", Decimal(20))],
    )
    summary = jobs.merge_report_batch(
        spark, str(tmp_path / "batch"), warehouse_dir, "late"
    )
    assert collect_sorted(summary, "year", "check_total") == [(2020, 20), (2021, 10)]
    assert collect_sorted(warehouse.read("restaurants")) == [
        (restaurant_uuid, "cafe", "pizzeria", None, None, [menu])
    ]

    assert collect_sorted(
        jobs.refresh_cafe_reports(spark, data_dir, warehouse_dir)
    ) == [("cafe", "pizzeria", 1, 15)]
    assert collect_sorted(warehouse.read("priciest_dish")) == [
        ("cafe", "Пицца", "a", 5)
    ]


@pytest.fixture
def merged_once(spark, data_dir, warehouse):
    """Load a bar, then merge and return a late-arriving batch that reclassifies it as a pizzeria and adds another."""
    initial_reports = [(date(2021, 1, 1), "cafe", "bar", Decimal(10))]
    add_input_file(data_dir, "raw_sales", initial_reports)
    loading.load_reports(warehouse, make_df(spark, "raw_sales", initial_reports))
    late_reports = [
        (date(2020, 1, 1), "cafe", "pizzeria", Decimal(20)),
        (date(2021, 1, 1), "cafe", None, Decimal(30)),
    ]
    batch = make_df(
        spark,
        "raw_sales",
        [*late_reports, (date(2020, 1, 1), "new", "pizzeria", Decimal(90))],
    )
    merging.merge_batch(warehouse, "late", batch)
    return batch


@pytest.mark.usefixtures("merged_once")
def test_attach_menus_preserves_merged_data(spark, data_dir, warehouse_dir):
    add_input_file(data_dir, "raw_menu", [("new", "{}")])
    result = jobs.attach_menus(spark, data_dir, warehouse_dir)
    assert collect_sorted(result) == [
        ("cafe", "pizzeria", [], 0),
        ("new", "pizzeria", ["{}"], 1),
    ]


@pytest.mark.usefixtures("merged_once")
def test_view_and_query_reflect_merge_while_materialized_report_needs_refresh(
    spark, data_dir, warehouse_dir
):
    new_session = spark.newSession()
    Warehouse(new_session, warehouse_dir).snapshot().create_views()
    expected_ranking = [("cafe", "pizzeria", 2, 25), ("new", "pizzeria", 1, 90)]
    assert (
        collect_sorted(new_session.table(loading.TOP_RESTAURANTS_VIEW))
        == expected_ranking
    )
    assert (
        collect_sorted(
            queries.top_restaurants_by_avg_check(
                spark, data_dir, warehouse_dir=warehouse_dir
            )
        )
        == expected_ranking
    )
    assert collect_sorted(
        new_session.table(loading.YEARLY_CHANGES), "year", "avg_check"
    ) == [(2021, 10)]
    assert collect_sorted(jobs.refresh_yearly_changes(spark, warehouse_dir)) == [
        ("cafe", 2020, True, None, 20, None, 1, 2),
        ("cafe", 2021, False, 10, 30, 50, 1, 2),
        ("new", 2020, True, None, 90, None, None, 1),
    ]


def test_batch_can_be_replayed_after_rebuild(spark, merged_once, warehouse):
    loading.load_reports(
        warehouse, make_df(spark, "raw_sales", [(date(2022, 1, 1), "other", "bar")])
    )
    merging.merge_batch(warehouse, "late", merged_once)
    assert collect_sorted(warehouse.read("restaurants"), "name") == [
        ("cafe",),
        ("new",),
        ("other",),
    ]
    assert collect_sorted(warehouse.read("sales"), "avg_check") == [
        (None,),
        (20,),
        (30,),
        (90,),
    ]


def test_small_batch_writes_few_rows_to_large_warehouse(spark, warehouse):
    def make_report(cafe_id, day, restaurant_type="bar"):
        return (
            date(2021, 1, day),
            f"cafe {cafe_id}",
            restaurant_type,
            Decimal(day),
            f"manager {cafe_id}",
            "1",
        )

    held_reports = [make_report(-cafe_id, 2, None) for cafe_id in range(1, 500)]
    reports = [
        make_report(cafe_id, day) for cafe_id in range(2000) for day in range(2, 7)
    ]
    loading.load_reports(warehouse, make_df(spark, "raw_sales", reports + held_reports))
    merging.merge_batch(
        warehouse,
        "small",
        make_df(
            spark,
            "raw_sales",
            [make_report(7, 1), make_report(8, 3), make_report(-9, 3)],
        ),
    )
    assert count_rows_written(warehouse) < 20
    assert (
        warehouse.read("sales").count(),
        warehouse.read("held_reports").count(),
    ) == (10_003, 498)
