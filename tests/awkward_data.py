"""Small input tables sampled from edge-case values to produce many ties, nulls, duplicates and boundary cases.

All names, phone numbers and malformed documents are synthetic. Keys are skewed: the first value in each key
pool is a hot key that accounts for about a third of the rows.
"""

from __future__ import annotations

import itertools
import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from tillworks.delivery.parameters import DEFAULT_PARAMETERS

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "я",
    "～",
    "😀",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "\\N",
]
AMOUNTS = list(
    map(
        Decimal,
        [
            "0",
            "0.01",
            "-5.55",
            "10.00",
            "10.01",
            "999.99",
            "1000.00",
            "1000.01",
            "77777.77",
        ],
    )
)

CAFES = ["hot", *TEXTS, *(f"cafe {n}" for n in range(25))]
EMPLOYEES = [f"employee-{n}" for n in range(14)]
PROJECTS = [f"project-{n}" for n in range(16)]
USERS = [f"user-{n}" for n in range(60)]
VISITORS = [
    "7c1e5a90-3b64-4d2f-9a18-5e0c6f2b8d47",
    "",
    "user-1",
    *(f"visitor-{n}" for n in range(12)),
]
DISHES = list(range(1, 61))
ORDERS = [153, -4, *range(1, 120), 10**12]

# Day boundaries, quarter boundaries and US daylight saving time transitions.
_TIMESTAMPS = [
    datetime(2021, 1, 1),
    datetime(2021, 1, 2),
    datetime(2021, 3, 14, 2),
    datetime(2021, 4, 1),
    datetime(2021, 10, 1),
    datetime(2021, 11, 7, 1),
    datetime(2021, 12, 28),
    datetime(2021, 12, 29),
    datetime(2022, 1, 1),
    datetime(1970, 1, 1),
]
_OFFSETS = [
    timedelta(minutes=minutes, microseconds=micros)
    for minutes in (-30, 0, 0, 10, 30, 60, 61)
    for micros in (-1, 0, 0, 0, 1)
]
_BIRTH_DATES = [
    *(
        "2000-12-28",
        "2000-12-29",
        "1990-12-31",
        "1990-06-15",
        "1980-12-28",
        "1980-02-29",
        "2000-02-29",
    ),
    *(
        "2021-12-24",
        "2021-12-25",
        "2021-12-31",
        "2022-06-01",
        "2022-12-27",
        "2022-12-28",
        "0001-12-31",
        "9999-12-31",
    ),
    *(
        "1582-10-10",
        "0000-12-31",
        "1990-02-30",
        "31.12.1990",
        " 1990-12-31",
        "1990-12-31\n",
    ),
    *("1990-1-1", "", "١٩٩٠-١٢-٣١"),
]
_MENUS = [
    '{"Пицца": {"a": 550, "b": "550", "c": 12.5}, "Салат": {"d": 1}}',
    '{"\\u041f\\u0438\\u0446\\u0446\\u0430": {"a": 1, "a": 2, "\\"q\\"": "on request"}}',
    '{"Пицца": {"lost": 1}, "Пицца": {"kept": 10000000.5, "😀": -3}}',
    '{"Пицца": {"x": null, "y": [1], "z": {"k": 2}}, "пицца": {"w": 12345678901}}',
    '{"Пицца": "{\\"inner\\": 1}", "Акции": [1, 2], "Нет": null, "": {"": "0.125"}}',
    ' {\n "Пицца" : { "spaced" : 7 }\n} ',
    '{"Пицца": {"cut": 1',
    '{"Пицца": {"extra": 1}} x',
    '[{"Пицца": {"listed": 1}}]',
    "{}",
    "",
    "7",
]


class _RandomSampler(random.Random):
    def maybe(self, values: Sequence, null_rate: float = 0.08):
        return None if self.random() < null_rate else self.choice(values)

    def key(self, values: Sequence, null_rate: float = 0.05):
        return values[0] if self.random() < 1 / 3 else self.maybe(values, null_rate)

    def moment(
        self, null_rate: float = 0.06, among: Sequence[datetime] = _TIMESTAMPS
    ) -> datetime | None:
        return (
            None
            if self.random() < null_rate
            else self.choice(among) + self.choice(_OFFSETS)
        )

    def some(self, factory, max_size: int) -> list | None:
        return (
            None
            if self.random() < 0.08
            else [factory() for _ in range(self.randint(0, max_size))]
        )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate records for every input table, keyed by table name."""
    sampler = _RandomSampler(seed)
    return (
        _generate_cafe_tables(sampler)
        | _generate_payroll_tables(sampler)
        | _generate_delivery_tables(sampler)
        | {"call_log": _generate_call_log(sampler)}
    )


def make_ring(*vertices: tuple[float, float]) -> list[dict[str, float]]:
    """Build a closed polygon ring from (longitude, latitude) vertices."""
    return [
        {"lon": float(lon), "lat": float(lat)} for lon, lat in (*vertices, vertices[0])
    ]


def make_square(west: float, south: float, size: float) -> list[dict[str, float]]:
    return make_ring(
        (west, south),
        (west + size, south),
        (west + size, south + size),
        (west, south + size),
    )


def _generate_cafe_tables(sampler: _RandomSampler) -> dict[str, list]:
    dates = [
        date(year, month, day)
        for year in (2019, 2020, 2022, 2023, 2024)
        for month, day in ((1, 1), (12, 31))
    ]
    coordinates = [step / 2 for step in range(10)] * 3 + [999.0, float("nan"), -0.0]
    reports = [
        (
            sampler.maybe(dates),
            sampler.key(CAFES),
            sampler.maybe(
                ["coffee_shop", "restaurant", "bar", "pizzeria", "pizzeria", "Bar", ""]
            ),
            sampler.maybe(AMOUNTS, 0.2),
            sampler.maybe(["Ann", "Ann ", "Bo", ""]),
            sampler.maybe(["1", "11", ""]),
            sampler.maybe(coordinates),
            sampler.maybe(coordinates),
        )
        for _ in range(330)
    ]
    reports += [
        (dates[0], "never typed", "canteen", AMOUNTS[3], "Cy", "2"),
        (None, "never dated", "bar"),
    ]
    shape_with_hole = [[make_square(0, 0, 4), make_square(1, 1, 1)]]
    districts = [
        ("with hole", shape_with_hole),
        ("with hole", shape_with_hole),
        (
            "diamond",
            [[make_ring((2, 0), (4, 2), (2, 4), (0, 2))], [make_square(3.75, 3.75, 1)]],
        ),
        (None, [[make_ring((0, 0), (5, 0), (5, 5), (2.5, 1), (0, 5))]]),
        ("vast", [[make_square(-80, -80, 160)]]),
        ("far", [[make_square(100, 60, 0.0001)]]),
        ("no shape", None),
        ("empty shape", []),
    ]
    return {
        "raw_sales": reports + reports[:30],
        "raw_menu": [
            (sampler.key([*CAFES, "never typed"]), sampler.maybe(_MENUS))
            for _ in range(120)
        ],
        "districts": districts,
    }


_WORK_DAYS = [
    date(2020, 12, 25),
    date(2020, 12, 26),
    date(2023, 9, 30),
    date(2023, 11, 1),
] + [date(2023, 10, day) for day in (1, 2, 3, 9, 10, 11, 31)]
_HOURS = [-3, 0, 1, 8, 8, 16, 17, 24, 25]


def _generate_payroll_tables(sampler: _RandomSampler) -> dict[str, list]:
    flags = [False, False, False, True]
    logs = [
        (
            sampler.key([*EMPLOYEES, "hire-1", "stranger"]),
            sampler.key([*PROJECTS[:-2], "no such project"]),
            sampler.maybe(_WORK_DAYS),
            sampler.maybe(_HOURS),
            sampler.maybe(flags),
            sampler.maybe(flags),
        )
        for _ in range(220)
    ]
    estimates = [-1, 0, 90, 150, 5000]
    rates = [-150, 0, 450, 500, 520, 950, 990, 1005, 1110, 4000]
    return {
        "employees": [
            (employee_id, sampler.maybe(TEXTS[:5]), sampler.maybe(rates))
            for employee_id in EMPLOYEES
        ],
        "projects": [
            (
                project_id,
                sampler.maybe(estimates),
                sampler.maybe([True, True, False], 0.2),
            )
            for project_id in PROJECTS
        ],
        "work_logs": logs + logs[:20],
    }


def _generate_delivery_tables(sampler: _RandomSampler) -> dict[str, list]:
    city_ids = [1, 1, 2, 4, 4, 99]
    payment_ids = itertools.count(7, 3)
    restaurant_code = DEFAULT_PARAMETERS.restaurant_code
    flags = [0, 1, 1, 2]

    def make_line_item() -> dict:
        return {
            "item": sampler.key([*DISHES[:12], 999]),
            "count": sampler.maybe([-1, 0, 1, 2, 5]),
        }

    def make_payment() -> dict:
        return {
            "payment_id": next(payment_ids),
            "payment_sum": sampler.maybe(AMOUNTS[:5]),
        }

    def make_price_period() -> dict:
        return {
            "price": sampler.maybe(AMOUNTS),
            "date_begin": sampler.moment(),
            "date_end": sampler.moment(0.4),
        }

    def make_line_items(order_id: int) -> list | None:
        # A few orders contain most of the dishes in the catalogue.
        if order_id in (5, 6):
            return [{"item": item, "count": 1} for item in sampler.sample(DISHES, 45)]
        return sampler.some(make_line_item, 5)

    orders = [
        (
            *(
                order_id,
                sampler.moment(),
                sampler.key([*USERS, "stranger"]),
                sampler.maybe(TEXTS),
                sampler.maybe(city_ids),
            ),
            *(
                sampler.maybe(AMOUNTS),
                sampler.maybe(AMOUNTS, 0.5),
                sampler.maybe(AMOUNTS[:5]),
            ),
            *(make_line_items(order_id), sampler.some(make_payment, 2)),
        )
        for order_id in ORDERS
    ]
    statuses = [
        (
            sampler.key([*ORDERS[:70], 777]),
            sampler.maybe([1, 1, 2, 3, 4, 4, 5, 6, 9]),
            sampler.moment(among=_TIMESTAMPS[2:6]),
        )
        for _ in range(480)
    ]
    events = ["view_dish", "add_to_cart", "checkout", "order"] * 6 + [
        "Order",
        *TEXTS[-5:],
    ]
    logs = [
        (
            sampler.key(VISITORS),
            sampler.maybe(events),
            sampler.moment(),
            sampler.maybe(USERS, 0.97),
        )
        for _ in range(900)
    ]
    dishes = [
        (
            *(item, sampler.maybe(["salat", "salatnik", "Salat", " salat", *TEXTS])),
            sampler.maybe(
                [
                    restaurant_code,
                    f"[{restaurant_code}]",
                    restaurant_code.upper(),
                    "f" * 32,
                    "",
                ]
            ),
            *(
                sampler.maybe(flags),
                sampler.maybe(flags),
                sampler.maybe(flags),
                sampler.some(make_price_period, 4),
            ),
        )
        for item in DISHES
    ]
    last_names = [
        *DEFAULT_PARAMETERS.last_names,
        DEFAULT_PARAMETERS.last_names[0].lower(),
        "ТЮЛЬВЁЖИНА",
    ]
    users = [
        (
            user_id,
            sampler.maybe(TEXTS),
            sampler.maybe(last_names),
            city_id,
            sampler.maybe(TEXTS),
            birth_date,
        )
        for user_id, (city_id, birth_date) in zip(
            USERS, itertools.product([1, 4, None], [*_BIRTH_DATES, None])
        )
    ]
    return {
        "delivery_orders": orders,
        "order_statuses": statuses + statuses[:40],
        "user_logs": logs + logs[:1] * 90,
        "dishes": dishes,
        "delivery_users": users,
        "partners": [
            (
                n,
                sampler.maybe(TEXTS),
                sampler.maybe(["Пекарня", "пекарня"]),
                sampler.maybe(city_ids),
            )
            for n in range(40)
        ],
        "nation": [(n, f"NATION_{n}") for n in range(6)],
    }


def _generate_call_log(sampler: _RandomSampler) -> list[dict]:
    def make_rate_change() -> object:
        percent = sampler.maybe(
            [
                -200,
                -10,
                -1,
                0,
                3,
                10,
                "7",
                "-007",
                999_999_999,
                1_000_000_000,
                2.5,
                "ten",
                "+5",
                True,
            ]
        )
        element = {
            "employee_id": sampler.key([*EMPLOYEES, "stranger", 7]),
            "rate_change": percent,
        }
        return sampler.choice(
            [element] * 12 + [None, [element], json.dumps(element), {"rate_change": 5}]
        )

    def make_rate_changes_json() -> str | None:
        payload = json.dumps(sampler.some(make_rate_change, 6))
        return sampler.maybe(
            [payload] * 12
            + [payload[:-1], payload + "]", json.dumps(make_rate_change()), ""]
        )

    def make_new_order() -> dict | None:
        return sampler.maybe(
            [
                {
                    "user_id": sampler.maybe(USERS),
                    "city_id": 1,
                    "final_cost": sampler.maybe(AMOUNTS),
                }
            ]
        )

    argument_factories = {
        "update_employees_rate": lambda: {"input_json": make_rate_changes_json()},
        "set_rate": lambda: {
            "employee_id": sampler.key([*EMPLOYEES[:9], "hire-1", "hire-2"]),
            "employee_name": sampler.maybe(TEXTS, 0.6),
            "rate": sampler.maybe([100, 500, 500, 520]),
        },
        "close_project": lambda: {
            "project_id": sampler.key([*PROJECTS[4:], "no such project"])
        },
        "log_work": lambda: {
            "employee_id": sampler.key([*EMPLOYEES, "hire-2"]),
            "project_id": sampler.key([*PROJECTS, "no such project"]),
            "work_date": sampler.maybe(_WORK_DAYS),
            "work_hours": sampler.maybe(_HOURS),
        },
        "add_payment": lambda: {
            "order_id": sampler.key([*ORDERS, 777]),
            "payment_sum": sampler.maybe(AMOUNTS),
        },
        "insert_order": lambda: {"new_order": make_new_order()},
    }
    procedures = [*argument_factories, "set_rate", "log_work"]
    call_dates = [
        datetime(2021, 12, 20),
        datetime(2023, 10, 2),
        datetime(2023, 10, 10),
        datetime(2023, 11, 1),
    ]
    calls = []
    for call_id in sampler.sample(range(10_000), 640):
        procedure = sampler.choice(procedures)
        query_stats = {
            "query_text": sampler.key(TEXTS[::-1]),
            "exec_time": sampler.maybe(
                [
                    Decimal("0.000001"),
                    Decimal("1.5"),
                    Decimal("1.5"),
                    Decimal("912.345678"),
                ]
            ),
            "row_count": sampler.maybe([0, 3], 0.7),
        }
        call_metadata = {
            "call_id": call_id,
            "called_at": sampler.moment(0, call_dates),
            "proc_name": procedure,
        }
        calls.append(call_metadata | query_stats | argument_factories[procedure]())
    return calls + calls[:61]
