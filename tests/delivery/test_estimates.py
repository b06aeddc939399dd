"""Tests that approximate aggregations stay within their stated error bounds of the exact results."""

import bisect
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    connect_duckdb,
    final_plan,
    make_df,
    collect_sorted,
    sample_dir,
)
from tillworks.delivery import baskets, queries, statements


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables_dir(request, awkward_dir, empty_dir):
    return {"sample": sample_dir("sf0.1"), "awkward": awkward_dir, "empty": empty_dir}[
        request.param
    ]


def test_approx_distinct_visitors_within_error_bounds(spark, tables_dir):
    exact = connect_duckdb(tables_dir).sql(
        """SELECT grain, period, count(*), count(DISTINCT visitor_uuid)
           FROM (SELECT visitor_uuid, unnest(['day', 'quarter', 'all']) AS grain,
                        unnest([datetime::DATE::VARCHAR, strftime(datetime, 'y%Yq') || quarter(datetime), 'all'])
                            AS period
                 FROM user_logs WHERE visitor_uuid NOTNULL AND datetime NOTNULL) GROUP BY ALL ORDER BY ALL"""
    )
    estimates = sorted(queries.approx_distinct_visitors(spark, tables_dir).collect())
    for estimate, (*exact_fields, exact_visitors) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert list(estimate[:3]) == exact_fields
        assert (
            abs(estimate["approx_visitors"] - exact_visitors) <= 0.05 * exact_visitors
        )


def test_approx_statement_latency_within_rank_error_bounds(spark, tables_dir):
    exact = connect_duckdb(tables_dir).sql(
        """SELECT query_text, list(exec_time ORDER BY exec_time) FROM (SELECT DISTINCT * FROM call_log)
           WHERE query_text NOTNULL AND exec_time NOTNULL GROUP BY ALL ORDER BY ALL"""
    )
    estimates = sorted(queries.approx_statement_latency(spark, tables_dir).collect())
    for row, (query_text, exec_times) in zip(estimates, exact.fetchall(), strict=True):
        assert (row["query_text"], row["calls"]) == (query_text, len(exec_times))
        assert row["p50_time"] <= row["p95_time"] <= row["p99_time"]
        for column, percentile in statements.PERCENTILES.items():
            min_rank = exec_times.index(row[column]) + 1
            max_rank = bisect.bisect_right(exec_times, row[column])
            rank_tolerance = 0.005 * len(exec_times) + 1
            assert (
                min_rank - rank_tolerance
                <= percentile / 100 * len(exec_times)
                <= max_rank + rank_tolerance
            )


def test_latency_quantiles_preserve_precision_of_max_decimal(spark):
    max_exec_time = Decimal("999999999999.999999")
    executions = make_df(
        spark,
        "query_text string, exec_time decimal(18,6)",
        [("q", Decimal(1)), ("q", max_exec_time)],
    )
    assert collect_sorted(statements.latency_quantiles(executions)) == [
        ("q", 2, 1, max_exec_time, max_exec_time)
    ]


def test_outlier_does_not_affect_other_statements_and_log_is_scanned_once(
    spark, tmp_path
):
    baseline_df = spark.range(3000).selectExpr(
        "'q' AS query_text", "CAST(id / 7 AS decimal(18,6)) AS exec_time"
    )
    outlier_df = make_df(
        spark, "query_text string, exec_time decimal(18,6)", [("slow", Decimal(10**11))]
    )
    baseline_df.union(outlier_df).write.parquet(str(tmp_path / "log"))
    estimates = statements.latency_quantiles(spark.read.parquet(str(tmp_path / "log")))
    assert collect_sorted(estimates)[:1] == collect_sorted(
        statements.latency_quantiles(baseline_df)
    )
    assert final_plan(estimates).split("== Initial Plan ==")[0].count("FileScan") == 1


def assert_frequent_items(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row["item"]: row["approx_lines"] for row in actual_rows}
    assert {row["total_lines"] for row in actual_rows} <= {total}
    assert {
        item for item, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for item, estimate in estimates.items():
        assert (
            exact_counts[item] >= total / 2000
            and abs(estimate - exact_counts[item]) <= total / 2000
        )


def test_approx_best_selling_dishes_within_error_bounds(spark, tables_dir):
    order_lines_sql = "SELECT unnest(order_items).item AS item FROM delivery_orders"
    exact_counts = connect_duckdb(tables_dir).sql(
        f"SELECT item, count(*) FROM ({order_lines_sql}) WHERE item NOTNULL GROUP BY ALL"
    )
    assert_frequent_items(
        queries.approx_best_selling_dishes(spark, tables_dir).collect(),
        dict(exact_counts.fetchall()),
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    long_tail_item = F.floor(F.pow(1e9, F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1e9))
    order_lines = spark.range(400_000, numPartitions=8).select(
        long_tail_item.alias("item")
    )
    exact_counts = order_lines.groupBy("item").count().toArrow().to_pydict()
    assert len(exact_counts["item"]) > 150_000
    assert_frequent_items(
        baskets.frequent_items(order_lines).collect(),
        dict(zip(exact_counts["item"], exact_counts["count"])),
    )
