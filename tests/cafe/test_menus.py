"""Tests for menu parsing and validation. All menus are synthetic, and some are intentionally malformed."""

import json
import re
from decimal import Decimal

from tests.support import final_plan, make_df, sort_rows, collect_sorted
from tillworks.cafe import menus

NUMBERS = """0 -0 -0.0 0.00 7 -7 1000 1000.00 12.5 12.50 12.500 12.345 0.01 1e2 1.5E+1 10000000.5 9999999999.99
    10000000000 10000000000.0""".split()
VALUES = [
    *NUMBERS,
    *map(json.dumps, [*NUMBERS, "007", "7\n", "", "1:2e"]),
    "9" * 50,
    "null",
    "true",
    "[7]",
    '{"a": 7}',
]


def documents(spark, texts):
    rows = [(str(i), "bar", text) for i, text in enumerate(texts)]
    return make_df(spark, "cafe_name string, restaurant_type string, menu string", rows)


def reference_menu_entries(texts):
    """Yield the expected menu entries, parsing JSON numbers as strings to preserve their original format."""
    for i, text in enumerate(texts):
        try:
            menu = json.loads(
                text or "", parse_int=str, parse_float=str, parse_constant=int
            )
        except ValueError:
            continue
        for category, dishes in menu.items() if isinstance(menu, dict) else ():
            for dish, price in dishes.items() if isinstance(dishes, dict) else ():
                is_valid_price = isinstance(price, str) and re.fullmatch(
                    r"[0-9]{1,10}(\.[0-9]{1,2})?", price
                )
                yield str(i), "bar", category, dish, (
                    Decimal(price) if is_valid_price else None
                )


def test_price_literals_are_validated_without_python_udf(spark):
    texts = [f'{{"c": {{"d": {value}, "\\u0444": 1}}}}' for value in VALUES]
    texts += [
        '{"c": {"d": 1, "d": 2}}',
        '{"c": [{"d": 1}], "e": 5, "": {"": 3}}',
        '[{"c": {"d": 1}}]',
        None,
        "",
    ]
    texts += [
        '{"c": {"d": 1}} x',
        '{"c": {"d": 1}}, 5',
        '{"c": {"d": 1}}]',
        '{"c": {"d": 1}',
        '{"c": {"d": NaN}}',
    ]
    entries = menus.menu_entries(documents(spark, texts))
    assert collect_sorted(entries) == sort_rows(reference_menu_entries(texts))
    assert "Python" not in final_plan(entries)


def test_typical_documents_use_only_variant_parser(spark):
    texts = [
        '{"c": {"d": 12.50, "e": "7"}}',
        json.dumps({"c": {f"dish {n}": n for n in range(30_000)}}),
    ]
    entries = menus.menu_entries(documents(spark, texts).repartition(2))
    assert collect_sorted(entries) == sort_rows(reference_menu_entries(texts))
    assert not re.search("Python|from_json", final_plan(entries))


def test_documents_exceeding_parser_limits_keep_all_entries(spark):
    long_key = "k" * 60_000
    texts = [
        f'{{"c": {{"{long_key}": 1}}}}',
        f'{{"deep": {"[" * 1200}{"]" * 1200}, "c": {{"d": 2}}}}',
    ]
    texts += [
        f'{{"c": {{"d": 3, "long": {"9" * 1200}}}}}',
        f'{{"deep": {"[" * 900}{"]" * 900}, "c": {{"d": 4}}}}',
    ]
    actual = collect_sorted(
        menus.menu_entries(documents(spark, texts)), "dish", "price"
    )
    assert actual == [("d", 2), ("d", 3), ("d", 4), (long_key, 1), ("long", None)]


def test_validation_falls_back_to_python_only_for_long_unparseable_documents(spark):
    restaurants = make_df(
        spark,
        "name string, restaurant_type string",
        [(str(n), "bar") for n in range(1, 9)],
    )
    long_json = json.dumps({"c": {f"dish {n}": n for n in range(9000)}})
    nested_json = f'{{"c": {"[" * 1200}{"]" * 1200}}}'
    texts = ["{}", None, "[]", long_json]
    expected_reasons = [
        "unknown_restaurant",
        "missing_document",
        "not_a_json_object",
        None,
    ]
    validated_df = menus.validate_documents(
        documents(spark, texts).repartition(2), restaurants
    )
    assert [
        reason for _, reason in collect_sorted(validated_df, "cafe_name", "reason")
    ] == expected_reasons
    assert "Python" not in final_plan(validated_df)
    validated_df = menus.validate_documents(
        documents(spark, [*texts, nested_json, nested_json[:-1]]), restaurants
    )
    assert [
        reason for _, reason in collect_sorted(validated_df, "cafe_name", "reason")
    ] == [*expected_reasons, None, "not_a_json_object"]
