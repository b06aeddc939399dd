"""Tests for merge I/O and for merge correctness across sales storage layouts."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import LARGE_SCALE_CONF, make_df, collect_sorted, settings
from tillworks.cafe import merging
from tillworks.operators.constraints import ConstraintError
from tillworks.sources.warehouse import AMENDMENTS


def make_reports_df(spark, checks_by_day):
    return make_df(
        spark,
        "raw_sales",
        [
            (date(2021, 1, day), "cafe", "bar", Decimal(checks_by_day[day]))
            for day in checks_by_day
        ],
    )


def merge_checks(warehouse, checks_by_day):
    merging.merge_batch(
        warehouse,
        f"batch {warehouse.version}",
        make_reports_df(warehouse.spark, checks_by_day),
    )


def test_batch_is_evaluated_only_once(spark, warehouse):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    batch = make_reports_df(spark, {1: 10, 2: 20})
    merging.merge_batch(warehouse, "costly", batch.mapInArrow(count_rows, batch.schema))
    assert row_counter.value == warehouse.read("sales").count() == 2


@pytest.mark.parametrize(
    "changed", [{}, LARGE_SCALE_CONF], ids=["small", "as_if_large"]
)
def test_merge_appends_new_days_and_amends_existing_days_without_rewrite(
    spark, warehouse, changed
):
    merge_checks(warehouse, {1: 10, 2: 10})
    original_locations = set(warehouse.snapshot().locations("sales"))
    with settings(spark, changed):
        merge_checks(warehouse, {1: 30, 2: 5, 3: 7, 4: 8})
    assert original_locations < set(warehouse.snapshot().locations("sales"))
    assert warehouse.read("sales" + AMENDMENTS).count() == 2
    sales = warehouse.read("sales").select(F.day("date"), "avg_check", "n_reports")
    assert collect_sorted(sales) == [(1, 30, 2), (2, 10, 2), (3, 7, 1), (4, 8, 1)]
    assert collect_sorted(
        warehouse.read("rejected_reports").select(F.day("report_date"), "avg_check")
    ) == [(1, 10), (2, 5)]


def test_duplicate_sale_inserted_alongside_updates_is_rejected(warehouse, monkeypatch):
    merge_checks(warehouse, {1: 10, 2: 10})
    # Inject a fault: the lookup misses the existing sale for day 2.
    original_fn = merging._stored_sales
    monkeypatch.setattr(
        merging,
        "_stored_sales",
        lambda *args: original_fn(*args).where("day(date) = 1"),
    )
    with pytest.raises(ConstraintError, match="sales key"):
        merge_checks(warehouse, {1: 20, 2: 20})
    assert warehouse.version == 1
