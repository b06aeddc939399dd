"""Report-facing views of the delivery data, backed by either nested array columns or normalized child tables."""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillworks.delivery import log_store
from tillworks.functions.arithmetic import or_zero
from tillworks.functions.dates import strict_date
from tillworks.operators.spreading import balanced_lookup
from tillworks.sources.files import literal_path
from tillworks.sources.key_reads import apply_per_bucket
from tillworks.sources.schemas import INPUT_SCHEMAS
from tillworks.sources.tables import load_table
from tillworks.sources.warehouse import Snapshot, Warehouse

# Order status codes.
CREATED, PAID, COOKING, ON_THE_WAY, DELIVERED, CANCELLED = range(1, 7)
STATUS_NAMES = {
    CREATED: "created",
    PAID: "paid",
    COOKING: "cooking",
    ON_THE_WAY: "on_the_way",
    DELIVERED: "delivered",
    CANCELLED: "cancelled",
}

# Taste flag columns of a dish. Only a value of 1 counts as true.
TASTES = ("spicy", "fish", "meat")

# Extra columns of the stored users table when it uses the birthday layout.
BIRTH_MONTH, BIRTHDAY = "birth_month", "birthday"

OrderJoin = Callable[[DataFrame, DataFrame], DataFrame]

_TOTAL_TYPE = "decimal(22,2)"


def unnest(
    rows: DataFrame, column: str, explode: Callable[[str], Column] = F.explode
) -> DataFrame:
    """Explode an array of structs and flatten its fields. Unlike ``inline``, this allows nested schema pruning."""
    return (
        rows.withColumn(column, explode(column)).select("*", f"{column}.*").drop(column)
    )


def ordered_items(orders: DataFrame) -> DataFrame:
    """Return the ``item`` of every order line, scanning a single column regardless of downstream filters."""
    return orders.select(F.explode("order_items.item").alias("item"))


def birth_date(users: DataFrame) -> Column:
    """Return ``birth_date`` as a date, parsing it if the column has not been migrated from string yet."""
    column = F.col("birth_date")
    return (
        column
        if isinstance(users.schema["birth_date"].dataType, DateType)
        else strict_date(column)
    )


def with_paid_flag(
    orders: DataFrame, order_statuses: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``marked_paid``: whether the order has a paid status, with or without a timestamp."""
    paid_ids = order_statuses.where(
        (F.col("status_id") == PAID) & F.col("order_id").isNotNull()
    ).select("order_id")
    paid_flags = paid_ids.distinct().withColumn("marked_paid", F.lit(True))
    return orders.join(paid_flags, "order_id", how).fillna(False, "marked_paid")


def with_taste_flags(order_lines: DataFrame, dishes: DataFrame) -> DataFrame:
    """Join order lines to their dish's taste flags, dropping unmatched lines. Handles skew from best sellers."""
    return balanced_lookup(
        order_lines, dishes.selectExpr("object_id AS item", *TASTES), ["item"]
    )


def taste_counts() -> list[Column]:
    """Return aggregates over order lines with taste flags: the total count, ``lines``, and a count per taste."""
    return [
        F.count("*").alias("lines"),
        *[F.count_if(F.col(taste) == 1).alias(taste) for taste in TASTES],
    ]


class DeliveryTables:
    """Views of the nested input tables. Order lines, payments and prices include their parent's columns.

    ``read_table`` loads a table by name and is called lazily, only for the tables that are used.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        self._read = read_table

    @staticmethod
    def load(
        spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> DeliveryTables:
        """Load tables from the latest warehouse snapshot where available, and otherwise from ``data_dir``."""
        source_tables = DeliveryTables(partial(load_table, spark, data_dir))
        return (
            source_tables.as_stored_in(Warehouse(spark, warehouse_dir).snapshot())
            if warehouse_dir
            else source_tables
        )

    def as_stored_in(self, snapshot: Snapshot) -> DeliveryTables:
        return StoredDeliveryTables(self._read, snapshot)

    def replacing(self, **views: DataFrame) -> DeliveryTables:
        """Return a copy with the given views overridden."""
        updated = copy.copy(self)
        vars(updated).update(views)
        return updated

    def per_order(
        self, join: OrderJoin, unskewed_join: OrderJoin | None = None
    ) -> DataFrame:
        """Apply ``join`` to the orders and their statuses. It must process each order independently.

        Stored tables are bucketed by order, which avoids shuffles. In that case the skewed orders (those with
        very many statuses) are known, and all others can use the simpler ``unskewed_join``.
        """
        return join(self.orders, self.order_statuses)

    def order_lines_in(self, files: Sequence[str]) -> DataFrame | None:
        """Read ``order_lines`` from a subset of its files. Return None if lines are not nested in their orders."""
        if not files:
            return self.order_lines.limit(0)
        reader = self.orders.sparkSession.read.schema(INPUT_SCHEMAS["delivery_orders"])
        return unnest(
            reader.parquet(*map(literal_path, files)).drop("payments"), "order_items"
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("delivery_orders").drop("order_items", "payments")

    @cached_property
    def nested_orders(self) -> DataFrame:
        """Orders with their ``order_items`` array."""
        return self._read("delivery_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return unnest(self.nested_orders.drop("payments"), "order_items")

    @cached_property
    def order_balances(self) -> DataFrame:
        """Each order's ``final_cost``, payment count and ``paid_total``."""

        def add_payment(acc: Column, payment: Column) -> Column:
            return (acc + or_zero(payment["payment_sum"])).cast(_TOTAL_TYPE)

        paid_total = F.aggregate("payments", F.lit(0).cast(_TOTAL_TYPE), add_payment)
        return _select_order_balances(
            self._read("delivery_orders"), F.array_size("payments"), paid_total
        )

    @cached_property
    def order_payments(self) -> DataFrame:
        """One row per order and payment. An order without payments has one row with null payment columns."""
        return unnest(
            self._read("delivery_orders").drop("order_items"),
            "payments",
            F.explode_outer,
        )

    @cached_property
    def payments(self) -> DataFrame:
        return unnest(
            self._read("delivery_orders").select("order_id", "payments"), "payments"
        )

    @cached_property
    def dishes(self) -> DataFrame:
        return self._read("dishes").drop("prices")

    @cached_property
    def nested_dishes(self) -> DataFrame:
        """Dishes with their ``prices`` array."""
        return self._read("dishes")

    @cached_property
    def dish_prices(self) -> DataFrame:
        return unnest(self._read("dishes"), "prices")

    @cached_property
    def users(self) -> DataFrame:
        return self._read("delivery_users")

    @cached_property
    def order_statuses(self) -> DataFrame:
        return self._read("order_statuses")

    @cached_property
    def user_logs(self) -> DataFrame:
        return self._read("user_logs")

    @cached_property
    def partners(self) -> DataFrame:
        return self._read("partners")

    @cached_property
    def cities(self) -> DataFrame:
        return self._read("nation").selectExpr(
            "CAST(n_nationkey AS bigint) AS city_id", "n_name AS city_name"
        )


class StoredDeliveryTables(DeliveryTables):
    """The same views backed by a warehouse, whether populated by jobs or restored from a flat dump.

    Tables missing from the warehouse fall back to ``read_table``.
    """

    def __init__(
        self, read_table: Callable[[str], DataFrame], snapshot: Snapshot
    ) -> None:
        super().__init__(read_table)
        self._stored = snapshot
        self._given = DeliveryTables(read_table)
        self._replaced: frozenset[str] = frozenset()

    def replacing(self, **views: DataFrame) -> DeliveryTables:
        updated = super().replacing(**views)
        updated._replaced = self._replaced.union(views)
        return updated

    def per_order(
        self, join: OrderJoin, unskewed_join: OrderJoin | None = None
    ) -> DataFrame:
        table_names = ["orders", "order_statuses"]
        if all(map(self._is_bucketed, table_names)):
            return apply_per_bucket(
                self._stored, table_names, unskewed_join or join, join
            )
        return super().per_order(join)

    def order_lines_in(self, files: Sequence[str]) -> DataFrame | None:
        return (
            None
            if files and self._stored.has("order_items")
            else super().order_lines_in(files)
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self._current("orders").drop("order_items")

    @cached_property
    def nested_orders(self) -> DataFrame:
        if self._stored.has("order_items"):
            return _nest_child_rows(
                self.orders, self._stored.read("order_items"), "order_id", "order_items"
            )
        return (
            self._current("orders")
            if self._stored.has("orders")
            else self._given.nested_orders
        )

    @cached_property
    def order_lines(self) -> DataFrame:
        if self._stored.has("order_items"):
            return self.orders.join(self._stored.read("order_items"), "order_id")
        return super().order_lines

    @cached_property
    def order_balances(self) -> DataFrame:
        totals = self.payments.groupBy("order_id").agg(
            F.count("*").alias("count"), F.sum("payment_sum").alias("total")
        )
        return _select_order_balances(
            self.orders.join(totals, "order_id", "left"), F.col("count"), F.col("total")
        )

    @cached_property
    def order_payments(self) -> DataFrame:
        return self.orders.join(self.payments, "order_id", "left")

    @cached_property
    def payments(self) -> DataFrame:
        return self._current("payments")

    @cached_property
    def dishes(self) -> DataFrame:
        return self._current("dishes")

    @cached_property
    def nested_dishes(self) -> DataFrame:
        if self._stored.has("dishes_prices"):
            return _nest_child_rows(
                self.dishes, self._flat_prices, "object_id", "prices"
            )
        return self._given.nested_dishes

    @cached_property
    def dish_prices(self) -> DataFrame:
        if self._stored.has("dishes_prices"):
            return self.dishes.join(self._flat_prices, "object_id")
        return self._given.dish_prices

    @cached_property
    def users(self) -> DataFrame:
        return self._current("users").drop(BIRTH_MONTH, BIRTHDAY)

    @cached_property
    def order_statuses(self) -> DataFrame:
        return self._current("order_statuses")

    @cached_property
    def user_logs(self) -> DataFrame:
        return log_store.read_full_log(self._stored, lambda: self._given.user_logs)

    @property
    def _flat_prices(self) -> DataFrame:
        return self._stored.read("dishes_prices").withColumnRenamed(
            "dishes_id", "object_id"
        )

    def _is_bucketed(self, name: str) -> bool:
        is_complete = (
            name not in self._replaced
            and self._stored.has(name)
            and not self._stored.tables[name].awaits_seed
        )
        return is_complete and self._stored.layout(name) is not None

    def _current(self, name: str) -> DataFrame:
        if not self._stored.has(name):
            return getattr(self._given, name)
        stored_df = self._stored.read(name).drop("call_id")
        if self._stored.tables[name].awaits_seed:
            return stored_df.unionByName(
                getattr(self._given, name), allowMissingColumns=True
            )
        return stored_df


def _select_order_balances(
    orders: DataFrame, count: Column, total: Column
) -> DataFrame:
    totals = [
        or_zero(count).cast("bigint").alias("n_payments"),
        or_zero(total).cast(_TOTAL_TYPE).alias("paid_total"),
    ]
    return orders.select("order_id", "final_cost", *totals)


def _nest_child_rows(
    parent_df: DataFrame, child_df: DataFrame, join_key: str, column: str
) -> DataFrame:
    """Collect a flat dump's child rows back into an array column on their parent rows."""
    nested_df = child_df.groupBy(join_key).agg(
        F.collect_list(F.struct(*child_df.drop(join_key).columns)).alias(column)
    )
    return parent_df.join(nested_df, join_key, "left")
