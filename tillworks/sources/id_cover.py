"""Summarize any number of integer ids as a few pushdown predicates for Parquet data skipping.

A daily batch is typically a long run of new ids plus some scattered old ones. Its min/max range spans the whole
table, and it has too many ids for an IN list. So the ids are aggregated into cells of about one row group each.
Dense cells become range predicates that prune by row-group statistics, and the ids in sparse cells go into an
IN list that prunes by Bloom filters.
"""

from __future__ import annotations

import dataclasses
import heapq
import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.sources.key_layout import get_rows_per_row_group

# Cells are widened until at most _MAX_CELLS remain, which bounds the data collected to the driver.
_MAX_CELLS, _COARSENING_BITS = 1 << 14, 6
# More ranges would make the generated filter code too large for the JVM to compile.
_MAX_ID_RANGES = 32


class IdRange(NamedTuple):
    """An inclusive range of ids from ``low`` to ``high``."""

    low: int
    high: int


@dataclasses.dataclass(frozen=True)
class IdCover:
    """An id set summary. Each id is in one of the ``cells``, and in either ``spans`` (ranges) or ``strays`` (isolated ids)."""

    cells: Sequence[IdRange]
    spans: Sequence[IdRange]
    strays: Sequence[int]
    has_null: bool

    def filters(self, column: str) -> list[Column]:
        """Return mutually exclusive predicates, each intended for a separate scan.

        Parquet checks statistics and Bloom filters against the whole predicate, so combining them would skip nothing.
        """
        range_clauses = [
            f"`{column}` BETWEEN {low}L AND {high}L" for low, high in self.spans
        ]
        range_clauses += [f"`{column}` IS NULL"] * self.has_null
        stats_filters = [F.expr(" OR ".join(range_clauses))] if range_clauses else []
        return stats_filters + (
            [F.col(column).isin(self.strays)] if self.strays else []
        )


def build_id_cover(ids: DataFrame, column: str, max_strays: int) -> IdCover:
    """Build an ``IdCover`` for a column. With more than ``max_strays`` isolated ids, widen the ranges to cover them."""
    cell_stats = _collect_cell_stats(
        ids.select(F.col(column).cast("bigint").alias("id"))
    )
    cell_counts = {
        IdRange(low, high): n_ids for low, high, n_ids in cell_stats if low is not None
    }
    # A sparse cell contains no ids other than its min and max.
    sparse_cells = {
        cell
        for cell, n_ids in cell_counts.items()
        if n_ids <= 2 or cell.low == cell.high
    }
    isolated_ids = set(itertools.chain(*sparse_cells))
    ranges = _merge_cells_into_ranges(
        sorted(
            cell_counts.keys() - sparse_cells
            if len(isolated_ids) <= max_strays
            else cell_counts
        )
    )
    uncovered_ids = sorted(
        value
        for value in isolated_ids
        if not any(low <= value <= high for low, high in ranges)
    )
    return IdCover(
        sorted(cell_counts),
        ranges,
        uncovered_ids,
        has_null=len(cell_counts) < len(cell_stats),
    )


def _collect_cell_stats(ids: DataFrame) -> list[tuple[int | None, int | None, int]]:
    """Collect the min id, max id and row count of each cell. Nulls get their own cell."""
    for bits in itertools.count(
        get_rows_per_row_group(ids.sparkSession).bit_length() - 1, _COARSENING_BITS
    ):
        cells_df = ids.groupBy(F.shiftright("id", min(bits, 63))).agg(
            F.min("id"), F.max("id"), F.count("*")
        )
        if len(cell_stats := cells_df.take(_MAX_CELLS + 1)) <= _MAX_CELLS:
            return [row[1:] for row in cell_stats]


def _merge_cells_into_ranges(cells: Sequence[IdRange]) -> list[IdRange]:
    """Merge sorted cells into ranges, splitting only at the widest gaps."""
    gaps = {i: cells[i].low - cells[i - 1].high - 1 for i in range(1, len(cells))}
    split_points = sorted(
        heapq.nlargest(_MAX_ID_RANGES - 1, filter(gaps.get, gaps), key=gaps.get)
    )
    boundaries = [0, *split_points, len(cells)] if cells else []
    return [
        IdRange(cells[start].low, cells[end - 1].high)
        for start, end in itertools.pairwise(boundaries)
    ]
