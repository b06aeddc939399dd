"""What the payroll jobs leave in the warehouse."""

import uuid
from datetime import date, datetime

import pytest

from tests.support import (
    add_input_file,
    collect_sorted,
    count_rows_read,
    count_rows_written,
    settings,
)
from tillworks.payroll import jobs, queries, steps
from tillworks.sources.key_layout import ROWS_PER_FILE
from tillworks.streaming.payroll import stream_log_work


def make_call(day, procedure, **arguments):
    return {
        "call_id": 100 - day,
        "called_at": datetime(2023, 10, day),
        "proc_name": procedure,
        **arguments,
    }


def make_log_work_call(day, hours):
    return make_call(
        day,
        "log_work",
        employee_id="e",
        project_id="p",
        work_date=date(2023, 10, day),
        work_hours=hours,
    )


def make_rate_change_call(day, percent):
    return make_call(
        day,
        "update_employees_rate",
        input_json=f'[{{"employee_id": "e", "rate_change": {percent}}}]',
    )


@pytest.fixture(autouse=True)
def opening_tables(data_dir):
    add_input_file(
        data_dir, "employees", [("e", "Made Up", 1000), ("unrated", None, None)]
    )
    add_input_file(data_dir, "projects", [("p", 20, True), ("other", 5, None)])
    add_input_file(
        data_dir, "work_logs", [("e", "p", date(2023, 10, 1), 4, False, False)]
    )


def test_a_replay_counts_entries_before_the_closure_and_refuses_the_rest(
    spark, data_dir, warehouse, warehouse_dir
):
    add_input_file(
        data_dir,
        "call_log",
        [
            make_log_work_call(4, 1),
            make_call(3, "close_project", project_id="p"),
            make_log_work_call(2, 8),
            make_log_work_call(2, 8),
        ],
    )
    jobs.payroll_call_replay(spark, data_dir, warehouse_dir)
    assert collect_sorted(
        warehouse.read("work_logs"),
        "work_date",
        "work_hours",
        "required_review",
        "is_paid",
    ) == [
        (date(2023, 10, day), hours, False, False)
        for day, hours in ((1, 4), (2, 8), (3, 6))
    ]
    assert collect_sorted(warehouse.read("projects"), "id", "is_active") == [
        ("other", None),
        ("p", False),
    ]
    assert collect_sorted(warehouse.read("rejected_calls"), "call_id", "reason") == [
        (96, "project_closed")
    ]


def test_a_grown_log_applies_only_its_new_calls(spark, data_dir, warehouse_dir):
    for day in (1, 2):
        add_input_file(
            data_dir,
            "call_log",
            [make_rate_change_call(1, 10), make_rate_change_call(day, 10)],
        )
        result = jobs.update_employees_rate(spark, data_dir, warehouse_dir)
    assert collect_sorted(result) == [("e", 1000, 1210, 2), ("unrated", None, None, 0)]


def test_an_open_history_records_every_kind_of_change(
    spark, data_dir, warehouse, warehouse_dir
):
    add_input_file(
        data_dir,
        "call_log",
        [
            make_rate_change_call(1, 10),
            make_rate_change_call(2, 0),
            make_call(9, "set_rate", employee_id="e", rate=900),
        ],
    )
    jobs.seed_rate_history(spark, data_dir, warehouse_dir)
    jobs.update_employees_rate(spark, data_dir, warehouse_dir)
    jobs.indexing_salary(
        spark, data_dir, warehouse_dir, effective_date=date(2023, 10, 5)
    )
    jobs.upsert_employees(spark, data_dir, warehouse_dir)
    assert collect_sorted(
        warehouse.read(steps.HISTORY_TABLE), "version", "rate", "from_date"
    ) == [
        (1, 1000, date(2020, 12, 26)),
        (2, 1100, date(2023, 10, 1)),
        (3, 1155, date(2023, 10, 5)),
        (4, 900, date(2023, 10, 9)),
    ]
    assert collect_sorted(warehouse.read("employees_without_history"), "id") == [
        ("unrated",)
    ]


def test_paid_hours_leave_the_salary_sheet(spark, data_dir, warehouse_dir):
    add_input_file(
        data_dir, "work_logs", [("unrated", "p", date(2023, 10, 1), 3, False, False)]
    )
    assert collect_sorted(
        jobs.pay_month_salary(spark, data_dir, warehouse_dir), "employee_id", "salary"
    ) == [("e", 4000)]
    assert collect_sorted(
        queries.calculate_month_salary(spark, data_dir, warehouse_dir)
    ) == [("unrated", None, 3, None)]


def test_the_next_month_builds_on_the_last_and_on_streamed_entries(
    spark, data_dir, warehouse_dir
):
    add_input_file(data_dir, "call_log", [make_log_work_call(2, 8)])
    stream_log_work(spark, data_dir, warehouse_dir)
    october = jobs.payroll_month_end_run(spark, data_dir, warehouse_dir)
    assert collect_sorted(october)[0] == ("e", "Made Up", 1050, 1, 12, 12 * 1050)

    first = date(2023, 11, 1)
    last = date(2023, 11, 30)
    in_november = {"called_at": datetime(2023, 11, 1), "work_date": first}
    add_input_file(
        data_dir,
        "call_log",
        [
            make_rate_change_call(3, 100) | in_november,
            make_log_work_call(4, 5) | in_november,
        ],
    )
    november = jobs.payroll_month_end_run(spark, data_dir, warehouse_dir, first, last)
    assert collect_sorted(november)[0] == ("e", "Made Up", 2205, 3, 5, 5 * 2205)


def test_the_month_end_quarantines_calls_of_every_procedure(
    spark, data_dir, warehouse, warehouse_dir
):
    bad = [
        make_rate_change_call(1, '"ten"'),
        make_call(2, "set_rate", rate=1),
        make_call(3, "close_project", project_id="x"),
        make_log_work_call(4, 8),
    ]
    add_input_file(
        data_dir, "call_log", [*bad, make_call(5, "close_project", project_id="p")]
    )
    jobs.payroll_month_end_run(spark, data_dir, warehouse_dir)
    assert collect_sorted(warehouse.read("rejected_calls"), "proc_name", "reason") == [
        ("close_project", "unknown_project"),
        ("log_work", "project_closed"),
        ("set_rate", "missing_employee_id"),
        ("update_employees_rate", "invalid_rate_change"),
    ]
    assert collect_sorted(warehouse.read("salary_sheet")) == [
        ("e", "Made Up", 16, 16 * 1050)
    ]
    assert collect_sorted(warehouse.read("best_project_workers")) == [
        ("p", 1, "Made Up", 16)
    ]
    assert warehouse.version == 1


def test_overtime_counts_across_payouts_and_other_months_are_not_rewritten(
    spark, data_dir, warehouse, warehouse_dir
):
    days = {date(2023, 9, 30): 8, date(2023, 10, 31): 156, None: 8}
    add_input_file(
        data_dir,
        "work_logs",
        [("e", "p", day, hours, False, False) for day, hours in days.items()],
    )
    assert collect_sorted(
        jobs.pay_month_salary(spark, data_dir, warehouse_dir), "salary"
    ) == [(160_000,)]
    add_input_file(data_dir, "call_log", [make_log_work_call(30, 10)])
    jobs.log_work(spark, data_dir, warehouse_dir)
    before = set(warehouse.snapshot().locations("work_logs"))
    assert collect_sorted(
        jobs.pay_month_salary(spark, data_dir, warehouse_dir), "salary"
    ) == [(12_500,), (160_000,)]
    untouched = before & set(warehouse.snapshot().locations("work_logs"))
    assert {folder.rpartition("=")[2] for folder in untouched} == {"2023-09", "undated"}
    assert collect_sorted(
        warehouse.read("work_logs").where("NOT is_paid"), "work_hours"
    ) == [(8,), (8,)]


def test_the_history_is_right_whichever_job_applies_the_settings(
    spark, data_dir, warehouse_dir
):
    settings = [
        make_call(2, "set_rate", employee_id="e", rate=1200),
        make_call(3, "set_rate", employee_id="hire", rate=700),
    ]
    add_input_file(data_dir, "call_log", settings)
    jobs.upsert_employees(spark, data_dir, warehouse_dir)
    assert collect_sorted(
        jobs.employee_rate_history(spark, data_dir, warehouse_dir).drop("id")
    ) == [
        ("e", 1, 1000, date(2020, 12, 26)),
        ("e", 2, 1200, date(2023, 10, 2)),
        ("hire", 1, 700, date(2023, 10, 3)),
    ]


@pytest.mark.parametrize(
    ("first_job", "rates"),
    [
        (jobs.update_employees_rate, [1000, 1100]),
        (jobs.indexing_salary, [1000, 1050, 1155]),
    ],
)
def test_whichever_change_comes_first_opens_the_history(
    spark, data_dir, warehouse_dir, first_job, rates
):
    add_input_file(data_dir, "call_log", [make_rate_change_call(1, 10)])
    first_job(spark, data_dir, warehouse_dir)
    captured = jobs.capture_rate_changes(spark, data_dir, warehouse_dir)
    assert collect_sorted(captured, "version", "rate") == list(enumerate(rates, 1))


def test_a_rate_replay_interleaves_hires_settings_and_percentages(
    spark, data_dir, warehouse, warehouse_dir
):
    for_hire = {"input_json": '[{"employee_id": "hire", "rate_change": 10}]'}
    hire = make_call(
        2, "set_rate", employee_id="hire", employee_name="Also Made Up", rate=900
    )
    calls = [
        make_rate_change_call(1, 0) | for_hire,
        hire,
        make_rate_change_call(3, 0) | for_hire,
        make_rate_change_call(4, 50),
        make_rate_change_call(6, 0),
    ]
    add_input_file(
        data_dir,
        "call_log",
        [*calls, make_call(5, "set_rate", employee_id="e", rate=1010)],
    )
    assert collect_sorted(jobs.payroll_rate_replay(spark, data_dir, warehouse_dir)) == [
        ("e", 1, "opening", None, 1000, date(2020, 12, 26)),
        ("e", 2, "update_employees_rate", 1000, 1500, date(2023, 10, 4)),
        ("e", 3, "set_rate", 1500, 1010, date(2023, 10, 5)),
        ("e", 4, "indexing_salary", 1010, 1061, date(2023, 11, 1)),
        ("hire", 1, "set_rate", None, 900, date(2023, 10, 2)),
        ("hire", 2, "update_employees_rate", 900, 990, date(2023, 10, 3)),
        ("hire", 3, "indexing_salary", 990, 1059, date(2023, 11, 1)),
        ("hire", 4, "indexing_salary", 1059, 1112, date(2023, 11, 1)),
    ]
    for job in (jobs.update_employees_rate, jobs.upsert_employees):
        job(spark, data_dir, warehouse_dir)
    staff = [
        ("e", "Made Up", 1061),
        ("hire", "Also Made Up", 1112),
        ("unrated", None, None),
    ]
    assert collect_sorted(warehouse.read("employees")) == staff


@pytest.mark.parametrize(
    "job", [jobs.update_employees_rate, jobs.upsert_employees, jobs.close_project]
)
def test_one_call_reads_and_writes_little_of_large_tables(
    spark, data_dir, warehouse, warehouse_dir, job
):
    ids = [str(uuid.UUID(int=number * 7919**9 % 2**128)) for number in range(40_000)]
    add_input_file(data_dir, "employees", [(key, None, 1000) for key in ids])
    add_input_file(data_dir, "projects", [(key, 100, True) for key in ids])
    add_input_file(
        data_dir, "work_logs", [(key, key, date(2023, 10, 1), 8) for key in ids]
    )

    def apply_calls_of(day):
        key = ids[day]
        listed = f'[{{"employee_id": "{ids[day]}", "rate_change": 10}}]'
        arguments = {
            "employee_id": key,
            "rate": 1100,
            "project_id": key,
            "input_json": listed,
        }
        procedure = {jobs.upsert_employees: "set_rate"}.get(job, job.__name__)
        add_input_file(data_dir, "call_log", [make_call(day, procedure, **arguments)])
        job(spark, data_dir, warehouse_dir)

    with settings(spark, {ROWS_PER_FILE: 2000}):
        # The first call stores the tables, and the second has them counted from their footers.
        apply_calls_of(1)
        apply_calls_of(2)
        assert 0 < count_rows_read(spark, lambda: apply_calls_of(3)) < 2000
    assert count_rows_written(warehouse) <= 4
    table, changed = (
        ("projects", "NOT is_active")
        if job is jobs.close_project
        else ("employees", "rate = 1100")
    )
    assert collect_sorted(warehouse.read(table).where(changed), "id") == sorted(
        (key,) for key in ids[1:4]
    )
    assert warehouse.read(table).count() == len(ids) + 2


def test_a_new_rate_counts_for_the_whole_day_on_which_it_is_set(spark, data_dir):
    add_input_file(
        data_dir,
        "work_logs",
        [("e", "p", date(2023, 10, 2), 1, False, paid) for paid in (False, True, None)],
    )
    evening = make_call(2, "set_rate", employee_id="e", rate=2000) | {
        "called_at": datetime(2023, 10, 2, 23, 59)
    }
    add_input_file(
        data_dir,
        "call_log",
        [evening, make_call(3, "set_rate", employee_id="e", rate=3000)],
    )
    assert collect_sorted(queries.salary_at_historical_rates(spark, data_dir)) == [
        ("e", date(2023, 10, 1), 5, 6000, 15_000)
    ]


def test_a_project_overruns_on_the_first_day_past_its_estimate(spark, data_dir):
    entries = [
        ("e", date(2023, 10, 2), 16),
        ("stranger", date(2023, 10, 3), 1),
        (None, None, 50),
    ]
    add_input_file(
        data_dir,
        "work_logs",
        [(employee, "p", day, hours) for employee, day, hours in entries],
    )
    assert collect_sorted(queries.project_budget_burn(spark, data_dir)) == [
        ("other", 5, 0, 0, 0, None),
        ("p", 20, 71, 20_000, 2, date(2023, 10, 3)),
    ]
