"""Parsing, validation and reports for menu documents, which are JSON objects of category -> dish -> price.

Reports read one row per document rather than one array per restaurant, so parsing is distributed across
tasks even for a chain with very many documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.cafe.model import UNKNOWN_RESTAURANT, restaurant_key
from tillworks.functions import json_values
from tillworks.functions.arithmetic import MONEY_TYPE
from tillworks.operators.mutations import union_all, update_from
from tillworks.operators.ranking import filter_to_extremes, top_per_group
from tillworks.operators.spreading import balanced_lookup
from tillworks.plans.staging import stage

# The restaurant type and menu category that the pizza reports filter on.
PIZZERIA = "pizzeria"
PIZZA = "Пицца"

_PRICE_PATTERN = r"[0-9]{1,10}(\.[0-9]{1,2})?"


def validate_documents(raw_menu: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Return each raw document with its restaurant key and a rejection ``reason``, which is null if it is valid."""
    document = F.col("menu")

    def add_rejection_reason(df: DataFrame, within_limits: bool) -> DataFrame:
        reason = (
            F.when(document.isNull(), "missing_document")
            .when(F.isnull("restaurant_type"), UNKNOWN_RESTAURANT)
            .when(
                ~json_values.is_object(document, within_limits=within_limits),
                "not_a_json_object",
            )
        )
        return df.select(
            restaurant_key(), "cafe_name", document, reason.alias("reason")
        )

    return json_values.parse_with_fallback(
        of_restaurants(raw_menu, restaurants, "left"), "menu", add_rejection_reason
    )


def of_restaurants(
    documents: DataFrame, restaurants: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to restaurants, returning the report inputs ``cafe_name``, ``menu`` and ``restaurant_type``."""
    restaurant_types = stage(
        restaurants.select(F.col("name").alias("cafe_name"), "restaurant_type")
    )
    return balanced_lookup(
        documents.select("cafe_name", "menu"), restaurant_types, ["cafe_name"], how
    )


def with_menus(restaurants: DataFrame, documents: DataFrame) -> DataFrame:
    """Set each restaurant's ``menu`` to the sorted array of all its documents, including duplicates.

    An array is a single value that must fit in one task, so the reports read the document rows instead. Duplicates
    are pre-aggregated into counts, so each distinct document is shuffled once.
    """
    document_counts = documents.groupBy("restaurant_uuid", "menu").count()
    sorted_counts = F.sort_array(
        F.collect_list(F.struct("menu", F.col("count").cast("int").alias("copies")))
    )
    menu_array = F.flatten(
        F.transform(
            sorted_counts,
            lambda document: F.array_repeat(document["menu"], document["copies"]),
        )
    )
    return with_menu_lists(
        restaurants,
        document_counts.groupBy("restaurant_uuid").agg(menu_array.alias("menu")),
    )


def with_menu_lists(restaurants: DataFrame, menu_lists: DataFrame) -> DataFrame:
    """Set each restaurant's ``menu`` from the matching row of ``menu_lists``, defaulting to an empty array."""
    target = restaurants.withColumn("menu", F.array().cast("array<string>"))
    source = menu_lists.select("restaurant_uuid", F.col("menu").alias("documents"))
    return update_from(
        target, source, ["restaurant_uuid"], {"menu": F.col("documents")}
    )


def menu_entries(documents: DataFrame) -> DataFrame:
    """Return one row per well-formed document, category and dish. ``price`` is null unless it is a plain decimal.

    Documents are parsed as variants. The few that a variant can't represent losslessly fall back to text parsing,
    and of those only the ones that may exceed the parser's limits are processed in Python.
    """
    text = F.col("menu")
    variant = json_values.parse_object_variant(F.col("menu"))
    documents = documents.select(
        F.col("cafe_name").alias("restaurant_name"), "restaurant_type", text
    )
    unparsed = stage(
        documents.where(json_values.starts_with_object(text) & variant.isNull())
    )
    may_exceed_limits = json_values.may_exceed_limits(text)
    limit_flags = [
        row[0] for row in unparsed.select(may_exceed_limits).distinct().collect()
    ]
    text_entries = [
        _parse_text_entries(
            unparsed.where(may_exceed_limits == flag), within_limits=not flag
        )
        for flag in limit_flags
    ]
    return union_all(
        [_parse_variant_entries(documents.withColumn("menu", variant)), *text_entries]
    )


def top_by_category_size(
    documents: DataFrame, restaurant_type: str = PIZZERIA, category: str = PIZZA
) -> DataFrame:
    """Return the restaurants of the given type with the most entries in ``category``, including ties."""
    entries = _get_category_entries(documents, restaurant_type, category)
    counts = entries.groupBy("restaurant_name").agg(F.count("*").alias("pizza_count"))
    return filter_to_extremes(counts, "pizza_count", F.max)


def priciest_dishes(
    documents: DataFrame, restaurant_type: str = PIZZERIA, category: str = PIZZA
) -> DataFrame:
    """Return the most expensive dish in ``category`` for each restaurant of the given type. Null prices rank first."""
    entries = _get_category_entries(documents, restaurant_type, category)
    top_dishes = top_per_group(
        entries, ["restaurant_name"], [F.desc_nulls_first("price"), "dish"], 1
    )
    return top_dishes.selectExpr(
        "restaurant_name", "category AS dish_type", "dish AS pizza_name", "price"
    ).orderBy("restaurant_name")


def _get_category_entries(
    documents: DataFrame, restaurant_type: str, category: str
) -> DataFrame:
    entries = menu_entries(documents.where(F.col("restaurant_type") == restaurant_type))
    return entries.where(F.col("category") == category)


def _parse_variant_entries(documents: DataFrame) -> DataFrame:
    categories = json_values.explode_object(documents, "menu", "category", "dishes")
    entries = json_values.explode_object(categories, "dishes", "dish", "price")
    price_text = F.try_variant_get("price", "$", "string")
    return entries.withColumn(
        "price",
        F.regexp_extract(price_text, rf"\A{_PRICE_PATTERN}\z", 0).try_cast(MONEY_TYPE),
    )


def _parse_text_entries(documents: DataFrame, within_limits: bool) -> DataFrame:
    text = F.col("menu")
    restaurant_columns = ["restaurant_name", "restaurant_type"]
    categories = json_values.object_entries(
        json_values.preserve_scalars(text, within_limits=within_limits)
    )
    return (
        documents.where(json_values.is_object(text, within_limits=within_limits))
        .select(*restaurant_columns, F.inline(categories).alias("category", "dishes"))
        .select(
            *restaurant_columns,
            "category",
            F.inline(json_values.object_entries(F.col("dishes"))).alias(
                "dish", "price"
            ),
        )
        .withColumn(
            "price",
            json_values.scalar_matching(F.col("price"), _PRICE_PATTERN).cast(
                MONEY_TYPE
            ),
        )
    )
