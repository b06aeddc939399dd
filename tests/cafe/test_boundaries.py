"""Edge cases for the cafe reports, with hand-computed expected results. All names and phone numbers are synthetic."""

from datetime import date
from decimal import Decimal

from tests.support import add_input_file, collect_sorted
from tillworks.cafe import queries


def january_date(day):
    return date(2022, 1, day)


def make_square(low, high):
    vertices = [(low, low), (high, low), (high, high), (low, high), (low, low)]
    return [{"lon": lon, "lat": lat} for lon, lat in vertices]


def test_returning_manager_starts_new_stint_but_counts_once_in_turnover(
    spark, data_dir
):
    daily_managers = [
        (1, "Ann"),
        (5, "Ann"),
        (5, "Bo"),
        (6, "Bo"),
        (7, None),
        (8, "Ann"),
    ]
    reports = [
        (january_date(day), "cafe", "bar", None, name, "1")
        for day, name in daily_managers
    ]
    add_input_file(data_dir, "raw_sales", reports)
    stints = queries.manager_stints(spark, data_dir)
    assert collect_sorted(
        stints, "stint_no", "manager", "start_date", "end_date", "n_days"
    ) == [
        (1, "Ann", january_date(1), january_date(5), 2),
        (2, "Bo", january_date(6), january_date(6), 1),
        (3, "Ann", january_date(8), january_date(8), 1),
    ]
    add_input_file(
        data_dir,
        "raw_sales",
        [(january_date(1), name, "bar", None, "Cy", "2") for name in "zab"],
    )
    assert queries.manager_turnover(spark, data_dir).collect() == [
        ("cafe", 2),
        ("a", 1),
        ("b", 1),
    ]


def test_oversized_json_keeps_all_dishes_and_null_price_ranks_first(spark, data_dir):
    long_name = "x" * 60_000
    huge_number = "9" * 1200
    nested_array = "[" * 1100 + "]" * 1100
    menus = {
        "a": f'"b": 7, "{long_name}": 7',
        "b": f'"good": 5, "dear": {huge_number}',
        "c": f'"good": 5, "deep": {nested_array}',
    }
    add_input_file(data_dir, "raw_sales", [(None, name, "pizzeria") for name in menus])
    add_input_file(
        data_dir,
        "raw_menu",
        [(name, f'{{"Пицца": {{{dishes}}}}}') for name, dishes in menus.items()],
    )
    columns = ("restaurant_name", "dish", "price")
    assert collect_sorted(queries.flatten_menu(spark, data_dir), *columns) == [
        ("a", "b", 7),
        ("a", long_name, 7),
        ("b", "dear", None),
        ("b", "good", 5),
        ("c", "deep", None),
        ("c", "good", 5),
    ]
    assert collect_sorted(queries.priciest_dish(spark, data_dir), "pizza_name") == [
        ("b",),
        ("dear",),
        ("deep",),
    ]


def test_district_excludes_points_on_boundary_or_in_holes(spark, data_dir):
    districts = [
        ("ring", [[make_square(0, 9), make_square(4, 6)]]),
        ("far", [[make_square(20, 21)]]),
        ("void", None),
    ]
    add_input_file(data_dir, "districts", districts)
    places = {
        "in": (1.0, "0.01"),
        "also in": (2.0, "0.02"),
        "border": (9.0, "50"),
        "hole": (5.0, "50"),
    }
    reports = [
        (
            date(year, 12, 31),
            name,
            "bar",
            Decimal(avg_check),
            None,
            None,
            coordinate,
            coordinate,
        )
        for name, (coordinate, avg_check) in places.items()
        for year in (2022, 2023)
    ]
    add_input_file(data_dir, "raw_sales", reports)
    assert collect_sorted(queries.district_extremes(spark, data_dir)) == [
        ("far", 0),
        ("ring", 2),
        ("void", 0),
    ]
    assert collect_sorted(queries.district_yearly_checks(spark, data_dir)) == [
        ("ring", 2022, 2, 2, Decimal("0.02"))
    ]
