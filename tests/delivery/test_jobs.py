"""Tests for the warehouse tables written by the delivery jobs."""

import csv
import dataclasses
import re
import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import (
    add_input_file,
    get_table_fingerprints,
    final_plan,
    make_df,
    collect_sorted,
    stopping_at_version,
)
from tillworks.delivery import (
    age_groups,
    dump,
    jobs,
    log_store,
    migration,
    queries,
    suite,
    tuning,
)
from tillworks.delivery.parameters import DEFAULT_PARAMETERS
from tillworks.delivery.tables import DeliveryTables
from tillworks.operators.constraints import ConstraintError
from tillworks.operators.profiling import fingerprint
from tillworks.sources.tables import load_table
from tillworks.sources.warehouse import Warehouse


def read_csv_text(warehouse, table):
    (location,) = warehouse.snapshot().locations(table)
    (csv_path,) = Path(urlparse(location).path).glob("*.csv")
    return csv_path.read_bytes().decode()


def make_call(call_id, procedure, **arguments):
    return {
        "call_id": call_id,
        "called_at": datetime(2022, 1, call_id),
        "proc_name": procedure,
        **arguments,
    }


def test_order_ids_start_at_one_and_continue_across_runs(
    spark, data_dir, warehouse_dir
):
    add_input_file(data_dir, "delivery_orders", [])
    for call_ids in ((3, 2, 2), (3, 1)):
        add_input_file(
            data_dir,
            "call_log",
            [make_call(n, "insert_order", new_order={"city_id": n}) for n in call_ids],
        )
        orders = jobs.append_orders(spark, data_dir, warehouse_dir)
    assert collect_sorted(orders, "order_id", "city_id") == [(1, 2), (2, 3), (3, 1)]


def test_duplicate_order_id_prevents_commit(spark, data_dir, warehouse, warehouse_dir):
    add_input_file(data_dir, "delivery_orders", [(1,), (1,)])
    add_input_file(data_dir, "call_log", [])
    with pytest.raises(ConstraintError):
        jobs.append_orders(spark, data_dir, warehouse_dir)
    assert warehouse.version == 0


def test_identical_payments_with_distinct_call_ids_are_not_deduplicated(
    spark, data_dir, warehouse, warehouse_dir
):
    add_input_file(
        data_dir, "delivery_orders", [{"order_id": 9, "payments": [{"payment_id": 41}]}]
    )
    add_input_file(data_dir, "order_statuses", [])
    add_input_file(
        data_dir,
        "call_log",
        [
            make_call(n, "add_payment", order_id=9, payment_sum=Decimal(5))
            for n in (1, 2, 2)
        ],
    )
    first_call_ts = datetime(2022, 1, 1)
    second_call_ts = datetime(2022, 1, 2)
    payments = jobs.add_payment(spark, data_dir, warehouse_dir)
    assert collect_sorted(payments) == [
        (41, 9, None, None, 2),
        (42, 9, 5, first_call_ts, 2),
        (43, 9, 5, second_call_ts, 2),
    ]
    assert collect_sorted(warehouse.read("order_statuses")) == [
        (9, 2, first_call_ts, 1),
        (9, 2, second_call_ts, 2),
    ]


def test_birth_date_cast_preserves_other_columns_and_records_unparseable_values(
    spark, data_dir, warehouse, warehouse_dir
):
    add_input_file(
        data_dir,
        "delivery_users",
        [("a", "A", "B", 1, "f", "1990-12-31"), ("b", "C", "D", 2, "m", "31.12.1990")],
    )
    jobs.retype_birth_date(spark, data_dir, warehouse_dir)
    expected_users = [
        ("a", "A", "B", 1, "f", date(1990, 12, 31)),
        ("b", "C", "D", 2, "m", None),
    ]
    assert collect_sorted(warehouse.read("users")) == expected_users
    assert collect_sorted(warehouse.read(migration.UNREADABLE_BIRTH_DATES)) == [
        ("b", "31.12.1990")
    ]


def test_refresh_overwrites_only_target_date(
    spark, awkward_dir, warehouse, warehouse_dir
):
    next_year_rows = collect_sorted(
        jobs.age_group_preferences(spark, awkward_dir, warehouse_dir, date(2022, 3, 1))
    )
    backfill_rows = collect_sorted(
        jobs.age_group_preferences_backfill(spark, awkward_dir, warehouse_dir)
    )
    jobs.age_group_preferences(spark, awkward_dir, warehouse_dir)
    assert (
        collect_sorted(warehouse.read(age_groups.SUMMARY_TABLE))
        == backfill_rows + next_year_rows
    )


def test_partitioned_and_clustered_logs_match_source(
    spark, awkward_dir, warehouse, warehouse_dir
):
    jobs.partition_user_logs(spark, awkward_dir, warehouse_dir)
    history = jobs.cluster_user_logs(spark, awkward_dir, warehouse_dir).collect()
    logs = load_table(spark, awkward_dir, "user_logs")
    snapshot = warehouse.snapshot()
    for table in (log_store.BY_QUARTER_TABLE, log_store.BY_VISITOR_TABLE):
        assert collect_sorted(snapshot.read(table), *logs.columns) == collect_sorted(
            logs
        )
    expected_df = logs.where("datetime >= '2021-03-14' AND datetime < '2021-04-02'")
    actual_df = jobs.read_logs_between(
        spark, awkward_dir, warehouse_dir, datetime(2021, 3, 14), datetime(2021, 4, 2)
    )
    assert (
        collect_sorted(actual_df) == collect_sorted(expected_df)
        and warehouse.version == snapshot.version
    )
    timestamps = [row["datetime"] or datetime.max for row in history]
    assert timestamps == sorted(timestamps)
    visitor_logs = logs.where("visitor_uuid = 'visitor-1'")
    assert collect_sorted(
        jobs.read_visitor_history(spark, warehouse_dir, "visitor-1")
    ) == collect_sorted(visitor_logs, "event", "datetime")


def test_slow_statements_are_stored_as_quoted_csv(
    spark, awkward_dir, warehouse, warehouse_dir
):
    slowest_df = jobs.slowest_statements(spark, awkward_dir, warehouse_dir, n=20)
    csv_text = read_csv_text(warehouse, "slowest_statements")
    header, *records = csv.reader(csv_text.splitlines(keepends=True))
    assert csv_text.startswith('"query_text","calls"') and header == slowest_df.columns
    assert [record[0] for record in records] == [
        row["query_text"] for row in slowest_df.collect()
    ]


def test_suite_resumes_and_matches_standalone_reports(
    spark, awkward_dir, warehouse, warehouse_dir
):
    with stopping_at_version(4):
        jobs.delivery_report_suite(spark, awkward_dir, warehouse_dir)
    committed_tables = warehouse.snapshot().tables
    summary = collect_sorted(
        jobs.delivery_report_suite(spark, awkward_dir, warehouse_dir)
    )

    snapshot = warehouse.snapshot()
    assert len(committed_tables) == 3 and all(
        snapshot.tables[name] == table for name, table in committed_tables.items()
    )
    for report, summary_row in zip(suite.REPORTS, summary, strict=True):
        standalone_rows = collect_sorted(
            getattr(queries, report.name)(spark, awkward_dir)
        )
        assert collect_sorted(snapshot.read(report.name)) == standalone_rows != []
        assert summary_row == (report.number, report.name, len(standalone_rows))
    durations = sorted(
        (row["seconds"] for row in snapshot.read("report_runs").collect()), reverse=True
    )
    slowest_reports = csv.DictReader(
        read_csv_text(warehouse, "slowest_reports").splitlines()
    )
    assert [float(record["seconds"]) for record in slowest_reports] == durations[:5]


def test_suite_recomputes_reports_when_parameters_change(
    spark, awkward_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(
        suite,
        "REPORTS",
        [report for report in suite.REPORTS if report.name == "dishes_by_prefix"],
    )
    assert (
        jobs.delivery_report_suite(spark, awkward_dir, warehouse_dir).first()["n_rows"]
        > 0
    )
    soup_params = dataclasses.replace(DEFAULT_PARAMETERS, dish_prefix="soup")
    assert (
        jobs.delivery_report_suite(
            spark, awkward_dir, warehouse_dir, soup_params
        ).first()["n_rows"]
        == 0
    )


def test_tuned_reports_return_same_results_with_cheaper_plans(
    spark, awkward_dir, warehouse, warehouse_dir
):
    comparison = jobs.delivery_workload_tuning(
        spark, awkward_dir, warehouse_dir, n=len(suite.REPORTS), readings=1
    )
    assert collect_sorted(comparison, "report_no", "same_result") == [
        (report.number, True) for report in suite.REPORTS
    ]

    def get_executed_plan(df):
        return final_plan(df).split("== Initial Plan ==")[0]

    tables = DeliveryTables.load(spark, awkward_dir)
    snapshot = warehouse.snapshot()
    for report in suite.REPORTS:
        layout = tuning.LAYOUTS[report.name]
        baseline_plan = get_executed_plan(report.build(tables, DEFAULT_PARAMETERS))
        tuned_plan = get_executed_plan(
            tuning.build_tuned_report(report, tables, snapshot, DEFAULT_PARAMETERS)
        )
        if layout.view is None:
            assert tuned_plan.count("Exchange") < baseline_plan.count(
                "Exchange"
            ), report.name
            continue
        reads_fewer_rows = (
            snapshot.read(layout.name).count() < getattr(tables, layout.view).count()
        )
        layout_key = (
            snapshot.tables[layout.name].partition_by
            or layout.name.rpartition("_by_")[2]
        )
        assert reads_fewer_rows or re.search(
            rf"(Pushed|Partition)Filters: \[[^]]*\b{layout_key}\b", tuned_plan
        ), report.name


@pytest.fixture(scope="module")
def restored(spark, awkward_dir, tmp_path_factory):
    """Dump the edge-case tables in two passes, restore the dump twice and return the warehouse snapshot."""
    base_dir = tmp_path_factory.mktemp("restore")
    dump_dir = str(base_dir / "dump")
    dump.write_dump(
        spark, {"orders": DeliveryTables.load(spark, awkward_dir).orders}, dump_dir
    )
    profile = collect_sorted(jobs.write_delivery_dump(spark, awkward_dir, dump_dir))
    for _ in range(2):
        assert (
            collect_sorted(
                jobs.restore_delivery_dump(spark, dump_dir, str(base_dir / "warehouse"))
            )
            == profile
        )
    return Warehouse(spark, str(base_dir / "warehouse")).snapshot()


def test_dump_round_trip_preserves_schema_and_rows(spark, awkward_dir, restored):
    for name, expected_df in dump.flatten(
        DeliveryTables.load(spark, awkward_dir)
    ).items():
        assert restored.read(name).dtypes == expected_df.dtypes
        assert collect_sorted(restored.read(name)) == collect_sorted(expected_df)
    assert restored.read("malformed_records").isEmpty()


def test_reports_match_on_nested_and_restored_flat_tables(spark, awkward_dir, restored):
    nested_tables = DeliveryTables.load(spark, awkward_dir)
    flat_tables = (
        DeliveryTables(None)
        .as_stored_in(restored)
        .replacing(cities=nested_tables.cities, partners=nested_tables.partners)
    )
    for report in suite.REPORTS:
        assert fingerprint(
            report.build(flat_tables, DEFAULT_PARAMETERS)
        ) == fingerprint(report.build(nested_tables, DEFAULT_PARAMETERS)), report.name


def test_malformed_records_are_quarantined(spark, tmp_path, warehouse, warehouse_dir):
    for name in dump.DUMP_SCHEMAS:
        (tmp_path / "dump" / name).mkdir(parents=True)
    # Synthetic records: the first two are valid and the rest are deliberately malformed.
    valid_records = ["1,2,2021-01-01 10:00:00", "2,,"]
    malformed_records = ["x,2,", "3,2,yesterday", "4,2", "5,2,,extra"]
    csv_text = "\r\n".join(
        ["order_id,status_id,status_dt", *valid_records, *malformed_records, ""]
    )
    (tmp_path / "dump/order_statuses/part.csv").write_bytes(csv_text.encode())
    jobs.restore_delivery_dump(
        spark, str(tmp_path / "dump"), warehouse_dir, windows_line_ends=True
    )
    assert collect_sorted(warehouse.read("order_statuses")) == [
        (1, 2, datetime(2021, 1, 1, 10)),
        (2, None, None),
    ]
    quarantined = collect_sorted(
        warehouse.read("malformed_records"), "table_name", "malformed_record"
    )
    assert quarantined == [
        ("order_statuses", record) for record in sorted(malformed_records)
    ]


@pytest.mark.parametrize(
    "entry_point",
    [
        queries.dishes_ordered_together,
        queries.dish_price_history_audit,
        queries.payment_reconciliation,
    ],
)
def test_array_column_reports_match_on_restored_dump(
    spark, awkward_dir, empty_dir, restored, entry_point
):
    warehouse_dir = restored.locations("orders")[0].rpartition("/orders/")[0]
    actual_df = entry_point(spark, empty_dir, warehouse_dir=warehouse_dir)
    assert collect_sorted(actual_df) == collect_sorted(entry_point(spark, awkward_dir))


def test_suite_recomputes_reports_when_input_changes(
    spark, awkward_dir, data_dir, warehouse_dir, monkeypatch
):
    monkeypatch.setattr(suite, "REPORTS", suite.REPORTS[3:5])
    shutil.copytree(awkward_dir, data_dir)

    def run_suite_and_count_salads():
        return collect_sorted(
            jobs.delivery_report_suite(spark, data_dir, warehouse_dir)
        )[0][2]

    initial_count = run_suite_and_count_salads()
    add_input_file(data_dir, "dishes", [(9001, "salat after a finished run")])
    assert run_suite_and_count_salads() == initial_count + 1
    with stopping_at_version(8):
        run_suite_and_count_salads()
    add_input_file(data_dir, "dishes", [(9002, "salat after a stopped run")])
    assert run_suite_and_count_salads() == initial_count + 2


def test_migration_merges_historical_and_streamed_logs(
    spark, awkward_dir, warehouse, warehouse_dir
):
    historical_logs = load_table(spark, awkward_dir, "user_logs")
    streamed_logs = make_df(
        spark,
        "user_logs",
        [tuple(historical_logs.first()), ("streamed", "home", datetime(2022, 1, 1))],
    )
    with warehouse.transaction() as tx:
        log_store.append_by_quarter(tx, streamed_logs)
    expected = collect_sorted(
        historical_logs.unionByName(streamed_logs.where("visitor_uuid = 'streamed'"))
    )
    assert (
        collect_sorted(DeliveryTables.load(spark, awkward_dir, warehouse_dir).user_logs)
        == expected
    )
    jobs.delivery_schema_migration(spark, awkward_dir, warehouse_dir)
    assert (
        collect_sorted(
            warehouse.read(log_store.BY_QUARTER_TABLE), *historical_logs.columns
        )
        == expected
    )


def test_daily_cycle_resumes_and_writes_are_visible_to_reports(
    spark, data_dir, warehouse, warehouse_dir, tmp_path
):
    add_input_file(data_dir, "delivery_orders", [{"order_id": 5, "city_id": 1}])
    add_input_file(data_dir, "order_statuses", [])
    order_call = make_call(2, "insert_order", new_order={"city_id": 1}) | {
        "called_at": datetime(2022, 1, 2, 9)
    }
    payment_calls = [
        make_call(day, "add_payment", order_id=order_id, payment_sum=Decimal(day))
        for day, order_id in ((1, 6), (3, 5))
    ]
    add_input_file(data_dir, "call_log", [order_call, *payment_calls])
    with stopping_at_version(3):
        jobs.delivery_daily_cycle(spark, data_dir, warehouse_dir)
    assert collect_sorted(
        queries.unpaid_orders(spark, data_dir, warehouse_dir=warehouse_dir)
    ) == [(1, 1)]
    for _ in range(2):
        assert collect_sorted(
            jobs.delivery_daily_cycle(spark, data_dir, warehouse_dir)
        ) == [
            (date(2022, 1, 1), 1, 1, 0, 1, 0, None, None),
            (date(2022, 1, 2), 1, 2, 1, 1, 1, 1, 1),
            (date(2022, 1, 3), 1, 2, 0, 0, 2, 3, 1),
        ]
    assert warehouse.version == 4
    assert collect_sorted(
        queries.unpaid_orders(spark, data_dir, warehouse_dir=warehouse_dir)
    ) == [(1, 0)]
    assert collect_sorted(
        queries.orders_since_midnight(spark, data_dir, warehouse_dir=warehouse_dir)
    ) == [(6,)]
    assert collect_sorted(
        queries.max_min_payment(spark, data_dir, warehouse_dir=warehouse_dir)
    ) == [(1, 3, 1)]

    for job in (jobs.append_orders, jobs.add_payment):
        job(spark, data_dir, str(tmp_path / "at once"))
    assert (
        get_table_fingerprints(Warehouse(spark, str(tmp_path / "at once"))).items()
        <= get_table_fingerprints(warehouse).items()
    )


def test_late_arriving_call_restates_its_business_date_and_later_dates(
    spark, data_dir, warehouse, warehouse_dir
):
    add_input_file(data_dir, "delivery_orders", [{"order_id": 5, "city_id": 1}])
    add_input_file(data_dir, "order_statuses", [])
    order_calls = [
        make_call(day, "insert_order", new_order={"city_id": 1}) for day in (1, 3)
    ]
    add_input_file(
        data_dir,
        "call_log",
        [*order_calls, make_call(2, "add_payment", order_id=5, payment_sum=Decimal(2))],
    )
    report = collect_sorted(jobs.delivery_daily_cycle(spark, data_dir, warehouse_dir))
    assert (
        collect_sorted(
            jobs.close_delivery_day(spark, data_dir, warehouse_dir, date(2022, 1, 1))
        )
        == report[:1]
    )

    late_call = make_call(9, "add_payment", order_id=6, payment_sum=Decimal(9)) | {
        "called_at": datetime(2022, 1, 1, 23)
    }
    add_input_file(data_dir, "call_log", [late_call])
    with stopping_at_version(warehouse.version + 2):
        jobs.delivery_daily_cycle(spark, data_dir, warehouse_dir)
    assert collect_sorted(
        jobs.delivery_daily_cycle(spark, data_dir, warehouse_dir)
    ) == [
        (date(2022, 1, 1), 1, 2, 0, 1, 1, 9, 9),
        (date(2022, 1, 2), 1, 2, 0, 0, 2, 9, 2),
        (date(2022, 1, 3), 1, 3, 0, 1, 2, 9, 2),
    ]


def test_lookups_push_down_filters_on_sort_keys(spark, awkward_dir, warehouse_dir):
    jobs.delivery_lookup_layouts(spark, awkward_dir, warehouse_dir)
    assert "EqualTo(order_id,7)" in final_plan(jobs.read_order(spark, warehouse_dir, 7))
    assert "EqualTo(order_id,7)" in final_plan(
        jobs.read_order_payments(spark, warehouse_dir, 7)
    )
    birthdays = jobs.read_birthdays(spark, warehouse_dir, 4, 12, 31)
    assert "EqualTo(birthday,1231)" in final_plan(birthdays)
    assert collect_sorted(birthdays.drop("birth_date")) == collect_sorted(
        queries.birthdays_on(spark, awkward_dir)
    )
