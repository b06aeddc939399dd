"""Key-based reads of stored tables: lookups with data skipping, and bucketed joins that avoid a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tillworks.operators.mutations import union_all
from tillworks.operators.ordering import find_skewed_groups
from tillworks.operators.spreading import lookup
from tillworks.sources.id_cover import IdCover, build_id_cover
from tillworks.sources.key_layout import (
    KEY_RANGE_COLUMN,
    KeyLayout,
    get_rows_per_row_group,
)
from tillworks.sources.warehouse import Snapshot

MAX_LISTED_KEYS = "spark.tillworks.maxListedKeys"

_DEFAULT_MAX_LISTED_KEYS = 256
# Multiplier on the IN-list size limit when the keys are known to prune most row groups.
_LONG_LIST_FACTOR = 16
# Approximate minimum stored size of a row with a string key. Only used to estimate the row group count.
_TEXT_ROW_BYTES = 32


def find(
    snapshot: Snapshot, table_name: str, key: str, values: Collection[int | str | None]
) -> DataFrame:
    """Return the current rows of a table whose ``key`` is in a small collection of values."""
    layout = snapshot.layout(table_name)
    predicate = _isin_null_safe(key, values)
    if layout is None or layout.key != key or layout.range_bits is None:
        return snapshot.read(table_name, predicate)
    return _read_key_ranges(
        snapshot, table_name, {layout.range_of(value) for value in values}
    ).where(predicate)


def read_rows_by_keys(
    snapshot: Snapshot, table_name: str, keys: DataFrame
) -> DataFrame:
    """Return the current rows of a table that match a row of ``keys`` on all key columns."""
    return KeySet(keys).rows(snapshot, table_name)


class KeySet:
    """A batch's keys, converted once into pushdown filters that can be reused across table scans.

    Up to ``spark.tillworks.maxListedKeys`` integer or string keys become an IN list, which enables bucket pruning
    and Bloom filters. Larger integer sets use ranges plus a list of isolated ids (see ``id_cover``), and dates use
    their min/max range. Larger string sets use a longer IN list if the table has more row groups than there are
    keys. Every strategy returns the same rows.
    """

    def __init__(self, keys: DataFrame) -> None:
        self.keys = keys
        self._covers: dict[str, IdCover] = {}

    @property
    def is_listed(self) -> bool:
        return bool(self._values)

    @property
    def is_empty(self) -> bool:
        """Whether the keys were collected into an IN list and that list is empty."""
        return not all(self._values.values())

    def rows(self, snapshot: Snapshot, table_name: str) -> DataFrame:
        """Return the current rows of a table that match a key on all key columns."""
        candidates_df = self.candidates(snapshot, table_name)
        if (
            snapshot.has_files(table_name)
            and len(self.keys.columns) == 1
            and self.is_listed
        ):
            return candidates_df
        return lookup(candidates_df, self.keys, self.keys.columns, "left_semi")

    def candidates(self, snapshot: Snapshot, table_name: str) -> DataFrame:
        """Return a superset of the matching rows, for callers that join with the keys anyway."""
        layout = snapshot.layout(table_name)
        if not snapshot.has_files(table_name):
            return snapshot.read(table_name)
        if layout and self._is_worth_long_list(snapshot, table_name, layout.key):
            return snapshot.read(
                table_name, _isin_null_safe(layout.key, self._leading_texts)
            )
        if (
            layout is None
            or layout.key not in self.keys.columns
            or layout.range_bits is None
        ):
            return union_all(
                snapshot.read(table_name, predicate) for predicate in self._filters
            )
        pruned_df = _read_key_ranges(snapshot, table_name, self._ranges_in(layout))
        return union_all(pruned_df.where(predicate) for predicate in self._filters)

    @cached_property
    def _limit(self) -> int:
        return int(
            self.keys.sparkSession.conf.get(
                MAX_LISTED_KEYS, str(_DEFAULT_MAX_LISTED_KEYS)
            )
        )

    @cached_property
    def _values(self) -> dict[str, set]:
        """The distinct values of each integer or string key column, or empty if the keys exceed the IN-list limit."""
        columns = [
            field.name
            for field in self.keys.schema
            if isinstance(field.dataType, IntegralType | StringType)
        ]
        key_rows = self.keys.select(columns).take(self._limit + 1)
        return (
            {name: {row[name] for row in key_rows} for name in columns}
            if len(key_rows) <= self._limit
            else {}
        )

    @cached_property
    def _filters(self) -> list[Column]:
        """One predicate per scan. Every key matches exactly one of them."""
        predicate = F.lit(True)
        leading_field = self.keys.schema[0]
        if not self.is_listed and isinstance(leading_field.dataType, IntegralType):
            return self._cover(leading_field.name).filters(leading_field.name)
        for name, values in self._values.items():
            predicate &= _isin_null_safe(name, values)
        if leading_field.name not in self._values and not isinstance(
            leading_field.dataType, StringType
        ):
            # Dates within a batch are close together, so a min/max filter skips most of the table.
            column = F.col(leading_field.name)
            bounds = self.keys.agg(
                F.min(column).cast("string"), F.max(column).cast("string")
            ).first()
            predicate &= column.isNull() | column.between(
                *(F.lit(bound).cast(leading_field.dataType) for bound in bounds)
            )
        return [predicate]

    @cached_property
    def _leading_texts(self) -> set[str | None]:
        """The distinct values of the first key column, or empty if they exceed the extended IN-list limit."""
        limit = _LONG_LIST_FACTOR * self._limit
        key_rows = self.keys.select(self.keys.columns[0]).distinct().take(limit + 1)
        return {row[0] for row in key_rows} if len(key_rows) <= limit else set()

    def _is_worth_long_list(
        self, snapshot: Snapshot, table_name: str, key: str
    ) -> bool:
        leading_field = self.keys.schema[0]
        if (
            self.is_listed
            or leading_field.name != key
            or not isinstance(leading_field.dataType, StringType)
        ):
            return False
        n_row_groups = snapshot.size(table_name) / (
            _TEXT_ROW_BYTES * get_rows_per_row_group(snapshot.spark)
        )
        return (
            n_row_groups > self._limit and 0 < len(self._leading_texts) < n_row_groups
        )

    def _cover(self, column: str) -> IdCover:
        if column not in self._covers:
            self._covers[column] = build_id_cover(
                self.keys, column, _LONG_LIST_FACTOR * self._limit
            )
        return self._covers[column]

    def _ranges_in(self, layout: KeyLayout) -> set[int]:
        if self.is_listed:
            return {layout.range_of(value) for value in self._values[layout.key]}
        cover = self._cover(layout.key)
        null_ranges = {layout.range_of(None)} if cover.has_null else set()
        return null_ranges.union(
            *(layout.ranges_between(*cell) for cell in cover.cells)
        )


def apply_per_bucket(
    snapshot: Snapshot,
    table_names: Sequence[str],
    transform: Callable[..., DataFrame],
    hot_key_transform: Callable[..., DataFrame] | None = None,
) -> DataFrame:
    """Apply ``transform``, which must process each key independently, to tables bucketed by the same key.

    Joins, aggregations and windows on that key need no shuffle, but each bucket is read by a single task. To handle
    skew, hot keys are detected by sampling the last table. The bucketed scans skip their row groups, and their rows
    are read without bucketing and passed to ``hot_key_transform``, which defaults to ``transform``.
    """
    layout = snapshot.layout(table_names[-1])
    # Any key outside the top ``layout.buckets`` keys has fewer rows than the average bucket.
    top_keys_df = (
        find_skewed_groups(snapshot.read(table_names[-1]), [layout.key])
        .orderBy(F.desc("n_rows"))
        .limit(layout.buckets)
    )
    hot_keys = {row[layout.key] for row in top_keys_df.collect()}
    tables = [
        snapshot.read_bucketed(name).drop(KEY_RANGE_COLUMN) for name in table_names
    ]
    if not hot_keys:
        return transform(*tables)
    is_hot = _isin_null_safe(layout.key, hot_keys)
    is_not_hot = ~is_hot if None in hot_keys else F.isnull(layout.key) | ~is_hot
    hot_result_df = (hot_key_transform or transform)(
        *(snapshot.read(name, is_hot) for name in table_names)
    )
    return transform(*(df.where(is_not_hot) for df in tables)).unionByName(
        hot_result_df
    )


def _read_key_ranges(
    snapshot: Snapshot, table_name: str, ranges: set[int]
) -> DataFrame:
    return (
        snapshot.read_bucketed(table_name)
        .where(F.col(KEY_RANGE_COLUMN).isin(sorted(ranges)))
        .drop(KEY_RANGE_COLUMN)
    )


def _isin_null_safe(key: str, values: Collection[int | str | None]) -> Column:
    matches_non_null = F.col(key).isin(
        sorted(value for value in values if value is not None)
    )
    return matches_non_null | F.isnull(key) if None in values else matches_non_null
