"""Input tables for the cafe reports, read from the warehouse if available and otherwise derived from raw data."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillworks.cafe import loading, menus, model
from tillworks.sources.tables import load_table
from tillworks.sources.warehouse import Warehouse


class CafeTables:
    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> None:
        self._spark, self._data_dir = spark, data_dir
        self._stored = (
            Warehouse(spark, warehouse_dir).snapshot() if warehouse_dir else None
        )

    @cached_property
    def restaurants(self) -> DataFrame:
        return self._stored_or_derived("restaurants", model.restaurants_in)

    @cached_property
    def sales(self) -> DataFrame:
        return self._stored_or_derived("sales", model.sales_in)

    @cached_property
    def tenures(self) -> DataFrame:
        return self._stored_or_derived(loading.TENURES, model.tenures_in)

    @cached_property
    def districts(self) -> DataFrame:
        return self._raw("districts")

    @cached_property
    def documents(self) -> DataFrame:
        """Menu documents joined to their restaurants, as expected by the menu reports."""
        is_stored = self._stored and self._stored.has(loading.MENUS)
        documents = (
            self._stored.read(loading.MENUS) if is_stored else self._raw("raw_menu")
        )
        return menus.of_restaurants(documents, self.restaurants)

    def _stored_or_derived(
        self, name: str, derive: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return (
            self._stored.read(name)
            if self._stored and self._stored.has(name)
            else derive(self._raw("raw_sales"))
        )

    def _raw(self, name: str) -> DataFrame:
        return load_table(self._spark, self._data_dir, name)
