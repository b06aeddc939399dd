from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted,
    sample_dir,
)
from tillworks.cafe import menus, model, queries, reports, sql


def tables(spark, checks):
    """Build the sales and restaurants DataFrames from (name, date, avg_check) tuples."""
    raw_sales = make_df(
        spark,
        "raw_sales",
        [(day, name, "bar", Decimal(avg_check)) for name, day, avg_check in checks],
    )
    return model.sales_in(raw_sales), model.restaurants_in(raw_sales)


def documents(spark, *pairs):
    records = [(name, text, "pizzeria") for name, text in pairs]
    return make_df(
        spark, "cafe_name string, menu string, restaurant_type string", records
    )


def test_ranking_uses_unrounded_mean(spark):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(10)]
    checks = [(name, day, "10.00") for name in "AB" for day in days[1:]]
    top_restaurants = reports.top_by_avg_check(
        *tables(spark, [*checks, ("A", days[0], "10.01"), ("B", days[0], "10.04")]), n=1
    )
    assert collect_sorted(top_restaurants) == [("B", "bar", 1, Decimal("10.00"))]


def test_yearly_change_skips_missing_and_excluded_years_and_is_null_after_zero(spark):
    avg_check_by_year = {2018: "0", 2020: "100", 2022: "110", 2023: "500", 2024: "99"}
    checks = [
        ("A", date(year, 6, 1), avg_check)
        for year, avg_check in avg_check_by_year.items()
    ]
    changes = reports.yearly_check_changes(*tables(spark, checks))
    expected = [(2018, None), (2020, None), (2022, Decimal(10)), (2024, Decimal(-10))]
    assert collect_sorted(changes, "year", "avg_check_change_percentage") == expected


def test_trend_fits_linear_data_exactly(spark):
    checks = [
        ("A", date(2024, 1, 1) + timedelta(day), 100 + 2 * day) for day in (0, 3, 10)
    ]
    trends = reports.check_trends(
        *tables(spark, [*checks, ("one day", date(2024, 1, 1), 5)]), date(2024, 1, 31)
    )
    assert_same_rows(trends.collect(), [("A", 3, 730.0, 160.0)])


def test_top_by_category_size_includes_ties(spark):
    one_pizza = '{"Пицца": {"a": 1}, "пицца": {"b": 1}}'
    two_pizzas = '{"Пицца": {"a": 1, "b": null}}'
    top_pizzerias = menus.top_by_category_size(
        documents(
            spark,
            ("A", two_pizzas),
            ("B", one_pizza),
            ("B", one_pizza),
            ("C", one_pizza),
            ("D", "{}"),
        )
    )
    assert collect_sorted(top_pizzerias) == [("A", 2), ("B", 2)]


def test_price_is_parsed_from_original_literal(spark):
    prices = {
        "9999999999.99": "9999999999.99",
        '"0012.5"': "12.5",
        '"\\u0037"': "7",
        "0": "0",
    }
    prices |= dict.fromkeys(
        [
            "1.500",
            "1e2",
            "-0",
            "12345678901",
            '"5\\n"',
            '" 5"',
            '"5."',
            '"\\"5"',
            "true",
        ]
    )
    dishes = ", ".join(f'"{i:02d}": {literal}' for i, literal in enumerate(prices))
    entries = menus.menu_entries(documents(spark, ("A", f'{{"c": {{{dishes}}}}}')))
    assert [price for _, price in collect_sorted(entries, "dish", "price")] == [
        p and Decimal(p) for p in prices.values()
    ]


def test_ranking_is_registered_as_view(spark, awkward_dir):
    top_restaurants = queries.top_restaurants_by_avg_check(spark, awkward_dir)
    assert (
        spark.sql("SELECT * FROM top_restaurants_by_avg_check").collect()
        == top_restaurants.collect()
    )


@pytest.fixture(params=["sample", "awkward"])
def located(request, awkward_dir):
    """Return a data directory and its restaurants with non-null coordinates."""
    data_dir = awkward_dir if request.param == "awkward" else sample_dir("sf0.01")
    query = f"SELECT * EXCLUDE (restaurant_uuid) FROM ({sql.RESTAURANTS}) WHERE longitude IS NOT NULL"
    return data_dir, connect_duckdb(data_dir).sql(query).fetchall()


def test_nearest_competitors_and_closest_pair(spark, located):
    data_dir, places = located
    expected = brute_force.nearest_neighbours(places)
    competitors = queries.nearest_competitor(spark, data_dir).collect()
    assert_same_rows(competitors, expected, tolerance=1e-5)
    name, restaurant_type, competitor, distance = min(
        competitors, key=lambda row: (row["distance"], row["restaurant_name"])
    )
    assert collect_sorted(queries.closest_pair(spark, data_dir)) == [
        (name, competitor, restaurant_type, distance)
    ]


def test_clusters_match_brute_force(spark, located):
    data_dir, places = located
    expected = [
        (name, min(cluster), len(cluster))
        for cluster in brute_force.cluster_by_distance(places, 150)
        for name in cluster
    ]
    assert collect_sorted(queries.restaurant_clusters(spark, data_dir)) == sorted(
        expected
    )
