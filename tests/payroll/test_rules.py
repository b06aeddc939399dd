"""Tests for the payroll rules, with manually calculated expected values."""

import json
from datetime import datetime, timedelta

from tests.support import final_plan, make_df, collect_sorted
from tillworks.payroll import history, indexing, projects, rates, reports

NOON = datetime(2023, 10, 20, 12)
TODAY = NOON.date()


def make_calls_df(spark, ddl, records):
    """Build a DataFrame of calls one second apart, with call IDs decreasing over time."""
    rows = [
        (-i, NOON + timedelta(seconds=i), *record) for i, record in enumerate(records)
    ]
    return make_df(spark, f"call_id bigint, called_at timestamp_ntz, {ddl}", rows)


def collect_in_call_order(df, *columns):
    return [
        row[1:] if len(columns) > 1 else row[1]
        for row in collect_sorted(df, "called_at", *columns)
    ]


def make_employees_df(spark, *hourly_rates):
    return make_df(
        spark,
        "employees",
        [(f"e{i}", None, rate) for i, rate in enumerate(hourly_rates)],
    )


def make_rate_changes_df(spark, *batches):
    payloads = [
        json.dumps(
            [
                {"employee_id": employee_id, "rate_change": percent}
                for employee_id, percent in batch
            ]
        )
        for batch in batches
    ]
    return rates.parse_changes(
        make_calls_df(spark, "input_json string", [(payload,) for payload in payloads])
    )


def test_percent_changes_compound_with_minimum_rate_and_rounding_per_step(spark):
    employees = make_employees_df(spark, 520, 1005, 400, None, 1000)
    first_batch = [("e0", -10), ("e1", "10"), ("e3", 5), ("nobody", 5)]
    second_batch = [("e0", 10), ("e4", 999_999_999), ("e4", 1)]
    applied = rates.apply_changes(
        employees, make_rate_changes_df(spark, first_batch, second_batch)
    )
    final_rates = dict(
        collect_sorted(rates.with_final_rates(employees, applied), "id", "rate")
    )
    assert final_rates == {"e0": 550, "e1": 1106, "e2": 400, "e3": None, "e4": 1010}
    assert collect_sorted(
        applied.where("reason IS NOT NULL"), "position", "reason"
    ) == [(2, "rate_too_high")]


def test_rejects_invalid_elements_individually_and_malformed_arrays_entirely(spark):
    # Synthetic requests, intentionally malformed.
    payload = '[{"employee_id": "a", "rate_change": 5.0}, {"employee_id": 7, "rate_change": 5}, null, '
    payload += '{"employee_id": "a", "rate_change": "x", "rate_change": "-007"}]'
    parsed = rates.parse_changes(
        make_calls_df(
            spark, "input_json string", [(payload,), ("[]",), ("[{",), (None,)]
        )
    )
    assert collect_sorted(parsed, "call_id", "position", "rate_change", "reason") == [
        (-3, None, None, "not_a_json_array"),
        (-2, None, None, "not_a_json_array"),
        (0, 1, None, "invalid_rate_change"),
        (0, 2, 5, "invalid_employee_id"),
        (0, 3, None, "invalid_employee_id"),
        (0, 4, -7, None),
    ]


def test_falls_back_to_python_only_when_json_parser_rejects_long_payload(spark):
    # Synthetic requests. The second exceeds the parser's maximum nesting depth.
    flat_json = '[{"employee_id": "a", "rate_change": 5}]'
    nested_json = (
        f'[{{"note": {"[" * 1200}{"]" * 1200}, "employee_id": "b", "rate_change": 6}}]'
    )
    flat_df = rates.parse_changes(
        make_calls_df(spark, "input_json string", [(flat_json,), (None,)]).repartition(
            2
        )
    )
    assert "Python" not in final_plan(flat_df)
    mixed_df = rates.parse_changes(
        make_calls_df(
            spark, "input_json string", [(flat_json,), (None,), (nested_json,)]
        )
    )
    assert collect_sorted(mixed_df, "employee_id", "rate_change") == [
        (None, None),
        ("a", 5),
        ("b", 6),
    ]


def test_indexing_raises_rate_twice_when_it_crosses_the_mean(spark):
    indexed = indexing.index_rates(make_employees_df(spark, 900, 990, 1000, 1110, None))
    assert collect_sorted(indexed, "old_rate", "rate", "n_raises") == [
        (None, None, 0),
        (900, 963, 1),
        (990, 1112, 2),
        (1000, 1050, 1),
        (1110, 1166, 1),
    ]


def test_one_iteration_matches_index_rates_and_unchanged_rates_stop_at_limit(spark):
    employees = make_employees_df(spark, 900, 990, 1000, 1110)
    assert collect_sorted(
        indexing.index_until_doubled(employees, at_most=1), "rate"
    ) == collect_sorted(indexing.index_rates(employees), "rate")
    assert collect_sorted(
        indexing.index_until_doubled(make_employees_df(spark, 1, 2), at_most=4),
        "rate",
        "n_rounds",
    ) == [(1, 4), (2, 4)]


def test_history_skips_no_op_updates(spark):
    requests = [("hire", rate) for rate in (500, 500, 600, 500)] + [("e0", 700)]
    set_rate_calls = make_calls_df(spark, "employee_id string, rate int", requests)
    new_versions = history.build_new_versions(
        history.build_initial_versions(make_employees_df(spark, 700)), set_rate_calls
    )
    assert collect_sorted(new_versions, "employee_id", "version", "rate") == [
        ("hire", 1, 500),
        ("hire", 2, 600),
        ("hire", 3, 500),
    ]


def test_only_first_call_closes_open_project(spark):
    projects_df = make_df(
        spark, "projects", [("open", 1, True), ("unset", 1, None), ("shut", 1, False)]
    )
    project_ids = ["open", "open", "unset", "shut", "x", "x", None]
    requests = make_calls_df(
        spark, "project_id string", [(project_id,) for project_id in project_ids]
    )
    assert collect_in_call_order(
        projects.validate_closures(projects_df, requests), "outcome"
    ) == [
        *("closed", "already_closed", "closed", "already_closed"),
        *["unknown_project"] * 3,
    ]


def test_bonus_is_three_quarters_of_unused_hours_capped_at_16_per_member(spark):
    estimates = {
        "plain": 100,
        "capped": 1000,
        "under an hour": 65,
        "overrun": 50,
        "no estimate": None,
    }
    projects_df = make_df(spark, "projects", [*estimates.items(), ("no team", 100)])
    logs = make_df(
        spark,
        "work_logs",
        [(member, project, None, 15) for project in estimates for member in "abcd"],
    )
    closures = make_calls_df(
        spark,
        "project_id string",
        [(project_id,) for project_id in [*estimates, "no team"]],
    )
    bonus_hours = {"capped": 16, "plain": 7}
    expected = [
        (project, member, TODAY, hours)
        for project, hours in bonus_hours.items()
        for member in "abcd"
    ]
    assert (
        collect_sorted(projects.build_bonus_rows(projects_df, logs, closures))
        == expected
    )


def test_entries_are_rejected_or_flagged_at_boundary_values(spark):
    accepted = ("accepted", False)
    flagged = ("accepted", True)
    invalid = ("invalid_hours", None)
    outcome_by_hours = {
        0: invalid,
        1: accepted,
        16: accepted,
        17: flagged,
        24: flagged,
        25: invalid,
        None: accepted,
    }
    outcome_by_days_ago = {8: flagged, 7: accepted, -1: flagged}
    records = [("open", TODAY, hours) for hours in outcome_by_hours]
    records += [
        ("open", TODAY - timedelta(days), 8) for days in outcome_by_days_ago
    ] + [("shut", TODAY, 0), ("x", None, 8)]
    projects_df = make_df(spark, "projects", [("open", 1, True), ("shut", 1, False)])
    validated_df = projects.validate_entries(
        projects_df,
        make_calls_df(
            spark, "project_id string, work_date date, work_hours int", records
        ),
    )
    expected = [
        *outcome_by_hours.values(),
        *outcome_by_days_ago.values(),
        ("project_closed", None),
        accepted,
    ]
    assert collect_in_call_order(validated_df, "outcome", "required_review") == expected


def test_hours_above_160_earn_25_percent_overtime_premium(spark):
    entries = [("e0", 160, False), ("e1", 170, False), ("e2", 8, True)]
    logs = [
        (employee, "p", TODAY, hours, False, is_paid)
        for employee, hours, is_paid in entries
    ]
    salaries = reports.compute_salaries(
        make_df(spark, "work_logs", logs),
        make_employees_df(spark, 1000, 1000, 1000),
        TODAY,
        TODAY,
    )
    assert collect_sorted(salaries, "employee_id", "salary") == [
        ("e0", 160_000),
        ("e1", 172_500),
    ]


def test_top_workers_groups_employees_by_name(spark):
    employees = make_df(
        spark, "employees", [("a", "Twin"), ("b", "Twin"), ("c", "Single")]
    )
    logs = make_df(
        spark,
        "work_logs",
        [("a", "p", None, 5), ("b", "p", None, 5), ("c", "p", None, 8)],
    )
    assert collect_sorted(reports.get_top_workers(logs, employees)) == [
        ("p", 1, "Twin", 10),
        ("p", 2, "Single", 8),
    ]
