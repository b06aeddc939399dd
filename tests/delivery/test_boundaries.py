"""Boundary tests for the delivery reports, with hand-computed expected results. All names are fictitious."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import add_input_file, assert_matches_sql, collect_sorted
from tillworks.delivery import jobs, pricing, queries, sql

TODAY = datetime(2021, 12, 28)
TICK = timedelta(microseconds=1)


@pytest.fixture
def run(spark, data_dir):
    """Return a function that writes the given tables, runs an entry point and returns its sorted rows."""

    def run_entry_point(entry_point, params=None, **tables):
        for name, records in tables.items():
            add_input_file(data_dir, name, records)
        return collect_sorted(entry_point(spark, data_dir, **(params or {})))

    return run_entry_point


def make_price_period(price, begin, end=None):
    return {
        "price": None if price is None else Decimal(price),
        "date_begin": begin,
        "date_end": end,
    }


def make_order_lines(*item_counts):
    return [{"item": item, "count": count} for item, count in item_counts]


def payments(*amounts):
    return [
        {"payment_id": payment_id, "payment_sum": amount and Decimal(amount)}
        for payment_id, amount in enumerate(amounts)
    ]


def january_timestamp(day, hour=0):
    return datetime(2021, 1, day, hour)


@pytest.mark.parametrize(
    ("as_of", "groups"),
    [
        (date(2021, 2, 28), {"2000-02-29": "0-20", "2000-02-28": "20-30"}),
        (date(2021, 2, 28), {"1980-02-29": "30-40", "1980-02-28": "40-100"}),
        (
            date(2021, 3, 1),
            {"2022-02-28": "0-20", "2000-02-29": "20-30", "2022-03-01": "40-100"},
        ),
        (
            date(2021, 3, 1),
            {"1990-03-02": "20-30", "1990-03-01": "30-40", " 2010-01-01": "40-100"},
        ),
    ],
)
def test_age_group_changes_on_birthday(run, as_of, groups):
    # User n has one spicy order line out of 2 ** n, so each group's percentage identifies its user.
    users = [{"user_id": birth_date, "birth_date": birth_date} for birth_date in groups]
    orders = [
        {
            "order_id": n,
            "order_dt": january_timestamp(1),
            "user_id": birth_date,
            "order_items": make_order_lines((1, 9), *[(2, 1)] * (2**n - 1)),
        }
        for n, birth_date in enumerate(groups)
    ]
    order_at_cutoff = orders[0] | {
        "order_id": 9,
        "order_dt": datetime(*as_of.timetuple()[:3]),
        "order_items": make_order_lines((2, 1)),
    }
    dishes = [{"object_id": 1, "spicy": 1}, {"object_id": 2, "spicy": 2}]
    tables = {
        "delivery_users": users,
        "delivery_orders": [*orders, order_at_cutoff],
        "dishes": dishes,
    }
    assert run(jobs.age_group_preferences, {"as_of": as_of}, **tables) == [
        (as_of - timedelta(1), group, Decimal(100) / 2**n, 0, 0)
        for n, group in enumerate(groups.values())
    ]


def test_price_validity_includes_full_start_and_end_days(run):
    valid_periods = [
        make_price_period(10, TODAY + timedelta(1) - TICK),
        make_price_period(20, january_timestamp(1), TODAY),
        make_price_period(20, january_timestamp(1), TODAY),
    ]
    excluded_periods = [
        make_price_period(99, TODAY + timedelta(1)),
        make_price_period(99, january_timestamp(1), TODAY - TICK),
        make_price_period(99, None),
    ]
    dishes = [
        {
            "object_id": 1,
            "rest_id": "[abc]",
            "prices": [
                *valid_periods,
                *excluded_periods,
                make_price_period(None, january_timestamp(1)),
            ],
        }
    ]
    dishes.append({"object_id": 2, "rest_id": "ABC", "prices": valid_periods})
    assert run(
        queries.average_dish_price, {"restaurant_code": "abc"}, dishes=dishes
    ) == [(50 / 3, 3)]


def test_price_reports_use_only_open_ended_periods_and_flags_equal_to_one(run):
    dishes = [
        {
            "object_id": 1,
            "fish": 1,
            "meat": 1,
            "prices": [
                make_price_period(1000, None),
                make_price_period(5000, None, TODAY),
            ],
        },
        {
            "object_id": 2,
            "fish": 1,
            "spicy": 2,
            "prices": [
                make_price_period("1000.50", None),
                make_price_period(None, None),
            ],
        },
    ]
    assert run(queries.expensive_dish_share, dishes=dishes) == [(1 / 3,)]
    assert run(queries.avg_price_by_category_wide) == [(1000.25, 1000, None)]
    assert dict(run(queries.avg_price_by_category)) == {
        "average price with fish": 1000.25,
        "average price with meat": 1000,
        "average price of spicy food": None,
    }


def test_above_avg_sales_includes_unmatched_items_in_mean_and_groups_by_name_after_filter(
    run,
):
    # The per-item totals are 6, 7, 5, 11, 1 and null, so the mean is 30 / 6 = 5.
    order_lines = make_order_lines(
        (1, 3), (1, 3), (2, 7), (3, 5), (99, 11), (None, 1), (4, None)
    )
    dishes = [(1, "soup"), (2, "soup"), (3, "soup"), (4, "tea"), (5, "never ordered")]
    orders = [{"order_id": 1, "order_items": order_lines}]
    assert run(
        queries.dishes_above_avg_sales, delivery_orders=orders, dishes=dishes
    ) == [("soup", 13)]


def test_names_and_types_are_matched_exactly(run):
    cities = [
        {"n_nationkey": 1, "n_name": "Alpha"},
        {"n_nationkey": 2, "n_name": "alpha"},
    ]
    type_city_pairs = [
        ("bakery", 1),
        ("Bakery", 1),
        ("bakery", 2),
        ("bakery", None),
        (None, 1),
    ]
    partners = [
        {"id": n, "chain": f"chain {n}", "type": partner_type, "city_id": city_id}
        for n, (partner_type, city_id) in enumerate(type_city_pairs)
    ]
    params = {"partner_type": "bakery", "city_name": "Alpha"}
    assert run(queries.partners_by_type, params, partners=partners, nation=cities) == [
        (0, "chain 0")
    ]
    dishes = list(enumerate(["salat", "salat 2", "Salat", " salat", None]))
    assert run(queries.dishes_by_prefix, dishes=dishes) == dishes[:2]
    users = [("a", "Ann", "ROE"), ("b", "Bo", "Roe"), ("c", "Cy", "ROE ")]
    assert run(
        queries.users_by_last_name, {"last_names": ("ROE",)}, delivery_users=users
    ) == [("a", "Ann")]


def test_birth_date_range_and_birthday_filters(run):
    birth_dates = [
        "2021-12-24",
        "2021-12-25",
        "2021-12-31",
        "2022-01-01",
        "1990-12-28",
        "1990-12-31",
        "31-12-1990",
    ]
    users = [
        {"user_id": birth_date, "city_id": 1, "birth_date": birth_date}
        for birth_date in birth_dates
    ]
    users.append({"user_id": "elsewhere", "city_id": 2, "birth_date": "2021-12-31"})
    assert run(queries.users_born_near, delivery_users=users) == [
        ("2021-12-25", 3),
        ("2021-12-31", -3),
    ]
    assert [row[0] for row in run(queries.birthdays_on, {"city_id": 1})] == [
        "1990-12-31",
        "2021-12-31",
    ]


def test_order_reports_at_day_boundaries(run):
    rows = [
        (TODAY - TICK, 1, 50),
        (TODAY, 1, 7),
        (TODAY + TICK, 2, 7),
        (TODAY, 3, None),
        (TODAY + timedelta(1), 2, 50),
    ]
    orders = [
        {
            "order_id": n,
            "order_dt": order_dt,
            "city_id": city_id,
            "final_cost": cost and Decimal(cost),
            "user_id": f"u{city_id}",
        }
        | {"payments": payments(cost, 1) if cost else []}
        for n, (order_dt, city_id, cost) in enumerate(rows)
    ]
    cities = [{"n_nationkey": key, "n_name": name} for key, name in enumerate("BAC", 1)]
    date_range = {"start": TODAY.date(), "end": TODAY.date() + timedelta(1)}
    ranking = run(
        queries.cities_by_sales, date_range, delivery_orders=orders, nation=cities
    )
    assert ranking == [(1, "C", None), (2, "A", 7), (3, "B", 7)]
    assert run(queries.orders_since_midnight) == [(2,), (4,)]
    assert run(queries.order_date_lookup, {"order_id": 2}) == [(2, TODAY + TICK)]
    assert run(queries.max_min_payment) == [(1, 50, 1), (2, 50, 1), (3, None, None)]
    counts = run(queries.user_order_count, delivery_users=[("u0",), ("u1",)])
    assert counts == [("u0", 0), ("u1", 2), ("u2", 2), ("u3", 1)]


def test_log_queries_at_day_boundaries(run):
    tomorrow = TODAY + timedelta(1)
    logs = [("v", "b", tomorrow), ("v", "a", tomorrow), ("v", "c", tomorrow - TICK)]
    logs += [("v", "d", None), (None, "e", TODAY)]
    assert [row[1] for row in run(queries.logs_after_day, user_logs=logs)] == ["a", "b"]
    assert [row[1:3] for row in run(queries.user_actions)] == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
        (4, "d"),
    ]
    assert [
        row[1] for row in run(jobs.read_logs_between, {"start": TODAY, "end": tomorrow})
    ] == ["e", "c"]
    assert run(jobs.read_logs_between, {"start": tomorrow, "end": tomorrow}) == []


def test_overlapping_price_periods_resolve_to_latest_start(run):
    overlapping_periods = [
        make_price_period(100, january_timestamp(2)),
        make_price_period(80, january_timestamp(10), january_timestamp(12)),
        make_price_period(70, january_timestamp(10), january_timestamp(12)),
    ]
    disjoint_periods = [
        make_price_period(5, january_timestamp(1), january_timestamp(3)),
        make_price_period(5, january_timestamp(4, 9), january_timestamp(5)),
        make_price_period(5, january_timestamp(8), january_timestamp(9)),
    ]
    dishes = [
        {"object_id": n, "rest_id": "r", "prices": periods}
        for n, periods in enumerate([overlapping_periods, disjoint_periods, None], 1)
    ]
    dishes.append(
        {"object_id": 4, "prices": [make_price_period(1, datetime(2020, 1, 1))]}
    )
    expected_intervals = [
        (1, 1, 100, 2, 9),
        (1, 2, 80, 10, 12),
        (1, 3, 100, 13, None),
        (2, 1, 5, 1, 5),
        (2, 2, 5, 8, 9),
    ]
    assert run(jobs.dish_price_timeline, dishes=dishes)[:-1] == [
        (
            *row,
            january_timestamp(start_day).date(),
            end_day and january_timestamp(end_day).date(),
        )
        for *row, start_day, end_day in expected_intervals
    ]
    assert run(queries.dish_price_history_audit) == [
        (1, 1, 3, date(2021, 1, 1), 1),
        (2, 358, 0, date(2021, 1, 6), 0),
        (3, 365, 0, date(2021, 1, 1), 0),
    ]
    order_lines = make_order_lines((1, 2), (1, None), (99, 1))
    orders = [
        {
            "order_id": day,
            "order_dt": january_timestamp(day, 23),
            "order_items": order_lines,
        }
        for day in (1, 12, 13)
    ]
    assert run(queries.dish_revenue_at_valid_prices, delivery_orders=orders) == [
        ("r", date(2021, 1, 1), 3, 1, 6, 360)
    ]


def test_payment_reconciliation_reports_first_issue_per_order(run):
    amounts_by_order = {
        1: (4, 6),
        2: (),
        3: (11,),
        4: ("10.01",),
        5: ("9.99", None),
        6: (),
    }
    orders = [
        {"order_id": n, "final_cost": Decimal(10), "payments": payments(*amounts)}
        for n, amounts in amounts_by_order.items()
    ]
    statuses = [(n, 2) for n in (1, 1, 2, 4, 5, 7, None)] + [(3, 1)]
    actual = run(
        queries.payment_reconciliation, delivery_orders=orders, order_statuses=statuses
    )
    expected_issues = {
        2: "no_payment",
        3: "no_status",
        4: "overpaid",
        5: "underpaid",
        7: "unknown_order",
    }
    assert {row[0]: row[-1] for row in actual} == expected_issues


def test_stage_duration_is_whole_seconds_between_earliest_status_timestamps(run):
    seconds_by_order = {1: 0, 2: 10.9, 3: 20, 4: 90, 5: -1}
    statuses = [(n, 1, TODAY) for n in seconds_by_order] + [
        (n, 2, TODAY + timedelta(seconds=s)) for n, s in seconds_by_order.items()
    ]
    statuses.append((1, 2, TODAY + timedelta(1)))
    actual = run(
        queries.order_stage_durations,
        delivery_orders=[(n,) for n in seconds_by_order],
        order_statuses=statuses,
    )
    assert actual == [(None, "payment", 4, 30.0, 10, 90)]


def test_cohort_retention_includes_inactive_months(run):
    rows = [
        ("a", january_timestamp(31, 23)),
        ("b", january_timestamp(1)),
        ("a", datetime(2021, 3, 1)),
        ("c", datetime(2021, 3, 2)),
    ]
    rows += [(None, TODAY), ("a", None), ("a", datetime(2021, 3, 9))]
    orders = [
        {
            "order_id": n,
            "user_id": user_id,
            "order_dt": order_dt,
            "final_cost": Decimal(n),
        }
        for n, (user_id, order_dt) in enumerate(rows)
    ]
    assert run(queries.user_cohort_retention, delivery_orders=orders) == [
        (date(2021, 1, 1), 0, 2, 2, 2, 1, 1.0),
        (date(2021, 1, 1), 1, 2, 0, 0, 0, 0.0),
        (date(2021, 1, 1), 2, 2, 1, 2, 8, 0.5),
        (date(2021, 3, 1), 0, 1, 1, 1, 3, 1.0),
    ]


def test_price_timeline_matches_reference_sql_for_long_price_lists(spark, data_dir):
    rng = random.Random(4)
    start = datetime(1969, 6, 1)

    def make_random_period():
        begin = start + timedelta(hours=rng.randrange(20_000))
        end = rng.choice(
            [None]
            + [begin + timedelta(days=rng.randrange(-2, rng.choice([3, 90])))] * 99
        )
        price = rng.choice([None, *map(Decimal, "1234")])
        return {
            "price": price,
            "date_begin": rng.choice([None] + [begin] * 9),
            "date_end": end,
        }

    add_input_file(
        data_dir,
        "dishes",
        [
            {"object_id": n, "prices": [make_random_period() for _ in range(n)]}
            for n in (64, 65, 400)
        ],
    )
    assert_matches_sql(
        jobs.dish_price_timeline(spark, data_dir), data_dir, sql.DISH_PRICE_TIMELINE
    )


def test_price_timeline_splits_fifty_thousand_nested_periods(spark):
    n = 50_000
    timestamp_sql = "CAST(date_from_unix_date({}) AS timestamp_ntz)".format
    periods_sql = f"transform(sequence(1, {n}), k -> struct(k AS price, {timestamp_sql('-k')} AS date_begin, {timestamp_sql('k')} AS date_end))"
    timeline = pricing.build_price_timeline(
        spark.range(1).selectExpr("id AS object_id", f"{periods_sql} AS prices")
    )
    has_expected_price = F.col("price") == F.abs(F.unix_date("valid_from"))
    assert timeline.agg(F.count("*"), F.every(has_expected_price)).first() == (
        2 * n - 1,
        True,
    )
