"""Stateful stream processing that turns rate settings into history changes without reading any table.

Each employee's state holds their latest settings and the version at which those begin. That is enough to handle
in-order calls, duplicates, and late calls within the retained range. An employee with a call older than that range,
or with more calls in a batch than one task should hold, is *detached*: from then on only their ID is emitted, and
their history is updated from the stored tables instead.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterator, Sequence
from datetime import date
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillworks.functions.dates import timestamp_literal

# Change types, stored in the ``kind`` column.
PUT = "put"
REMOVED = "removed"
DETACHED = "detached"

_CHANGES_SCHEMA = "employee_id string, kind string, version int, old_rate bigint, rate bigint, day int"
_CHANGES_COLUMNS = [column.split()[0] for column in _CHANGES_SCHEMA.split(",")]
# ``version`` is null for detached employees.
_STATE_SCHEMA = "version int, is_whole boolean, calls array<array<bigint>>"
_BEFORE_ALL_CALLS = -(2**63)
_MICROS_PER_DAY = 86_400 * 10**6
_MAX_CALLS_AT_ONCE = 1000

# (timestamp in microseconds, call ID, rate)
Call = tuple[int, int, int]

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stream_history_changes(
    initial_rates: DataFrame, settings: DataFrame, calls_kept: int
) -> DataFrame:
    """Return a stream of history upserts, deletes and detached employees with new calls, tagged by ``kind``.

    Both inputs are streams with an ``employee_id`` and a ``rate``. All initial rates must arrive in the first
    batch; they initialize the state and emit no changes. The state retains ``calls_kept`` settings per employee.
    """
    if calls_kept < 1:
        raise ValueError("calls_kept must be at least 1")
    epoch_seconds = (F.col("called_at") - timestamp_literal(date(1970, 1, 1))).cast(
        "decimal(19,6)"
    )
    calls = settings.select(
        "employee_id",
        (epoch_seconds * 10**6).cast("bigint").alias("micros"),
        "call_id",
        "rate",
    )
    calls = calls.union(
        initial_rates.select("employee_id", F.lit(_BEFORE_ALL_CALLS), F.lit(0), "rate")
    )
    changes = (
        calls.mapInPandas(
            _collapse_hot_key_calls, f"{calls.schema.toDDL()}, is_crowded boolean"
        )
        .groupBy("employee_id")
        .applyInPandasWithState(
            partial(_update_rate_state, calls_kept),
            _CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    return changes.withColumns(
        {"from_date": F.date_from_unix_date("day"), "cause": F.lit("set_rate")}
    ).drop("day")


def _collapse_hot_key_calls(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Collapse each hot key's calls into one flagged row to avoid shuffling them all to a single task."""
    hot_keys: set[str] = set()
    for calls in frames:
        calls = calls[~calls["employee_id"].isin(hot_keys)]
        is_hot_key = (
            calls.groupby("employee_id")["rate"].transform("size") > _MAX_CALLS_AT_ONCE
        )
        hot_keys.update(calls["employee_id"][is_hot_key])
        yield calls.assign(is_crowded=is_hot_key)[
            ~(is_hot_key & calls.duplicated("employee_id"))
        ]


def _update_rate_state(
    calls_kept: int, key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    base_version, has_full_history, retained_calls = (
        state.get if state.exists else (1, True, [])
    )
    retained_calls = list(map(tuple, retained_calls))
    new_calls = set()
    for frame in frames:
        if base_version is not None:
            new_calls.update(
                zip(*(frame[name].tolist() for name in ("micros", "call_id", "rate")))
            )
            base_version = (
                None
                if len(new_calls) > _MAX_CALLS_AT_ONCE or frame["is_crowded"].any()
                else base_version
            )
    calls = sorted(new_calls.union(retained_calls))
    if base_version is None or (not has_full_history and calls[0] < retained_calls[0]):
        state.update((None, False, []))
        yield pd.DataFrame(
            [(*key, DETACHED, None, None, None, None)], columns=_CHANGES_COLUMNS
        )
        return

    old_rows = _rows(retained_calls, base_version)
    new_rows = _rows(calls, base_version)
    n_evicted = max(len(calls) - calls_kept, 0)
    state.update(
        (
            max(_rows(calls[: n_evicted + 1], base_version)),
            has_full_history and n_evicted == 0,
            calls[n_evicted:],
        )
    )
    if calls[0][0] == _BEFORE_ALL_CALLS:
        old_rows[base_version] = new_rows[base_version]
    changes = [
        (*key, PUT, version, *row)
        for version, row in new_rows.items()
        if row != old_rows.get(version)
    ]
    changes += [
        (*key, REMOVED, version, None, None, None)
        for version in old_rows
        if version not in new_rows
    ]
    if changes:
        yield pd.DataFrame(changes, columns=_CHANGES_COLUMNS, dtype=object)


def _rows(
    calls: Sequence[Call], base_version: int
) -> dict[int, tuple[int | None, int, int]]:
    """Return ``{version: (old_rate, rate, day)}`` with one entry per run of consecutive calls at the same rate."""
    rows, old_rate = {}, None
    for version, (rate, run) in enumerate(
        itertools.groupby(calls, key=lambda call: call[2]), base_version
    ):
        rows[version], old_rate = (
            old_rate,
            rate,
            next(run)[0] // _MICROS_PER_DAY,
        ), rate
    return rows
