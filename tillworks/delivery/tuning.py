"""Speed up the slowest recurring reports by storing their tables in an optimized layout.

Reports that filter get a table sorted or partitioned by the filter columns, which enables data skipping. Reports that
join or group all rows by a key get tables bucketed by that key, and pure aggregations get pre-aggregated tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.delivery import log_store, reports
from tillworks.delivery.parameters import ReportParameters
from tillworks.delivery.suite import REPORTS, Report
from tillworks.delivery.tables import TASTES, DeliveryTables, birth_date
from tillworks.functions.dates import day_of
from tillworks.operators.profiling import Fingerprint, fingerprint
from tillworks.plans.concurrency import run_concurrently
from tillworks.plans.measuring import timed
from tillworks.sources import layouts
from tillworks.sources.key_layout import KeyLayout, compute_bucket_count
from tillworks.sources.key_reads import apply_per_bucket
from tillworks.sources.literals import create_literal_df
from tillworks.sources.warehouse import Snapshot, Transaction, Warehouse

_COMPARISON_SCHEMA = """
    report_no int, report_name string, layout string, rewritten boolean, layout_seconds double,
    seconds_before double, seconds_after double, speedup double,
    rows_before bigint, rows_after bigint, same_result boolean"""


@dataclass(frozen=True)
class Layout:
    """A report's storage layout, written by ``store``. If ``view`` is set, the table ``name`` replaces that view."""

    name: str
    store: Callable[[Transaction, DeliveryTables], object]
    view: str | None = None


def _materialized_layout(
    name: str,
    view: str,
    build_df: Callable[[DeliveryTables], DataFrame],
    partition_by: str | None = None,
) -> Layout:
    return Layout(
        name, lambda tx, tables: tx.replace(name, build_df(tables), partition_by), view
    )


def _sorted_layout(view: str, *keys: str) -> Layout:
    return _materialized_layout(
        f"{view}_by_{keys[0]}",
        view,
        lambda tables: layouts.cluster_by_keys(getattr(tables, view), keys),
    )


def _bucketed_layout(key: str, views_by_table: dict[str, str]) -> Layout:
    """Return a layout that stores each view as a table, all co-bucketed by ``key``."""

    def write_tables(tx: Transaction, tables: DeliveryTables) -> None:
        dfs = {name: getattr(tables, view) for name, view in views_by_table.items()}
        layout = KeyLayout(
            key, compute_bucket_count(tx.spark, max(df.count() for df in dfs.values()))
        )
        run_concurrently(
            tx.spark,
            *[partial(tx.replace, name, df, layout=layout) for name, df in dfs.items()],
        )

    return Layout(f"buckets_by_{key}", write_tables)


def _users_with_parsed_birth_dates(tables: DeliveryTables) -> DataFrame:
    return layouts.cluster_by_keys(
        tables.users.withColumn("birth_date", birth_date(tables.users)),
        ["city_id", "birth_date"],
    )


def _monthly_payment_extremes(tables: DeliveryTables) -> DataFrame:
    by_city_month = tables.order_payments.groupBy(
        "city_id", F.trunc(day_of("order_dt"), "month").alias("month")
    )
    min_max_df = by_city_month.agg(
        F.array(F.min("payment_sum"), F.max("payment_sum")).alias("payment_sum")
    )
    return min_max_df.withColumn("payment_sum", F.explode("payment_sum"))


def _joined_order_counts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Count orders per user with a join. The original report aggregates a union, which loses the bucketing."""
    order_counts = orders.groupBy("user_id").agg(F.count("*").alias("n_orders"))
    return (
        users.select("user_id")
        .join(order_counts, "user_id", "full")
        .dropna(subset="user_id")
        .fillna(0)
    )


def _open_prices(tables: DeliveryTables) -> DataFrame:
    return tables.dish_prices.where("date_end IS NULL").select(
        "price", "date_end", *TASTES
    )


def _item_totals(tables: DeliveryTables) -> DataFrame:
    return tables.order_lines.groupBy("item").agg(F.sum("count").alias("count"))


_VIEWS_BY_ORDER_ID = {
    "orders_by_order_id": "orders",
    "order_statuses_by_order_id": "order_statuses",
}
_VIEWS_BY_USER_ID = {"users_by_user_id": "users", "orders_by_user_id": "orders"}
_ORDER_BUCKET_LAYOUT = _bucketed_layout("order_id", _VIEWS_BY_ORDER_ID)
_OPEN_PRICES_LAYOUT = _materialized_layout("open_prices", "dish_prices", _open_prices)
_QUARTERLY_LOGS_LAYOUT = _materialized_layout(
    "user_logs_by_period",
    "user_logs",
    lambda t: layouts.add_quarter_partition(t.user_logs, "datetime"),
    layouts.PERIOD_COLUMN,
)

# The best-performing layout for each report.
LAYOUTS = {
    "average_dish_price": _sorted_layout("dish_prices", "rest_id", "date_begin"),
    "order_info": _ORDER_BUCKET_LAYOUT,
    "users_by_last_name": _sorted_layout("users", "last_name"),
    "dishes_by_prefix": _sorted_layout("dishes", "name"),
    "max_min_payment": _materialized_layout(
        "monthly_payment_extremes", "order_payments", _monthly_payment_extremes
    ),
    "partners_by_type": _sorted_layout("partners", "type", "city_id"),
    "user_actions": Layout(
        log_store.BY_VISITOR_TABLE,
        lambda tx, t: log_store.store_by_visitor(tx, t.user_logs),
    ),
    "logs_after_day": _QUARTERLY_LOGS_LAYOUT,
    "unpaid_status_rows": _ORDER_BUCKET_LAYOUT,
    "expensive_dish_share": _OPEN_PRICES_LAYOUT,
    "users_born_near": _materialized_layout(
        "users_by_birth_date", "users", _users_with_parsed_birth_dates
    ),
    "avg_price_by_category": _OPEN_PRICES_LAYOUT,
    "cities_by_sales": _sorted_layout("orders", "order_dt"),
    "user_order_count": _bucketed_layout("user_id", _VIEWS_BY_USER_ID),
    "dishes_above_avg_sales": _materialized_layout(
        "item_totals", "order_lines", _item_totals
    ),
}

# Reports that need a query rewrite to benefit from their layout. The others benefit unchanged.
REWRITES: dict[str, Callable[[Snapshot, ReportParameters], DataFrame]] = {
    "order_info": lambda snapshot, params: apply_per_bucket(
        snapshot,
        list(_VIEWS_BY_ORDER_ID),
        reports.current_statuses_by_rank,
        reports.current_statuses,
    ),
    "user_actions": lambda snapshot, params: log_store.presorted_actions(snapshot),
    "logs_after_day": lambda snapshot, params: layouts.filter_time_range(
        snapshot.read(_QUARTERLY_LOGS_LAYOUT.name),
        "datetime",
        params.as_of + timedelta(1),
        None,
    ),
    "unpaid_status_rows": lambda snapshot, params: reports.unpaid_statuses_per_city(
        apply_per_bucket(
            snapshot, list(_VIEWS_BY_ORDER_ID), reports.with_status_summary
        )
    ),
    "user_order_count": lambda snapshot, params: apply_per_bucket(
        snapshot, list(_VIEWS_BY_USER_ID), _joined_order_counts
    ),
}


def build_tuned_report(
    report: Report,
    tables: DeliveryTables,
    snapshot: Snapshot,
    parameters: ReportParameters,
) -> DataFrame:
    """Build a report against its optimized layout in ``snapshot``."""
    if report.name in REWRITES:
        return REWRITES[report.name](snapshot, parameters)
    layout = LAYOUTS[report.name]
    return report.build(
        tables.replacing(**{layout.view: snapshot.read(layout.name)}), parameters
    )


def tune_slowest(
    warehouse: Warehouse,
    tables: DeliveryTables,
    parameters: ReportParameters,
    n: int = 5,
    readings: int = 2,
) -> DataFrame:
    """Time all reports, write layouts for the ``n`` slowest, and benchmark those with and without their layout.

    The baseline and tuned versions each warm up once, then alternate for ``readings`` runs; the fastest of each
    is reported. ``layout_seconds`` is the time taken to write the layout. Results are compared by fingerprint to
    check that tuning did not change the output. The layouts are committed together with the comparison table,
    ``tuning_results``, which is returned.
    """
    if readings < 1:
        raise ValueError("readings must be at least 1")

    def run_baseline(report: Report) -> tuple[Fingerprint, float]:
        return timed(lambda: fingerprint(report.build(tables, parameters)))

    def run_tuned(report: Report) -> tuple[Fingerprint, float]:
        return timed(
            lambda: fingerprint(build_tuned_report(report, tables, tx, parameters))
        )

    def benchmark_report(report: Report) -> tuple[object, ...]:
        layout = LAYOUTS[report.name]
        baseline = first_runs[report][0]
        tuned = run_tuned(report)[0]
        secs_before, secs_after = map(
            min,
            zip(
                *[
                    (run_baseline(report)[1], run_tuned(report)[1])
                    for _ in range(readings)
                ]
            ),
        )
        metadata = (
            report.number,
            report.name,
            layout.name,
            report.name in REWRITES,
            layout_seconds[layout],
        )
        return (
            *metadata,
            secs_before,
            secs_after,
            secs_before / secs_after,
            baseline.n_rows,
            tuned.n_rows,
            baseline == tuned,
        )

    first_runs = {report: run_baseline(report) for report in REPORTS}
    slowest = sorted(REPORTS, key=lambda report: first_runs[report][1], reverse=True)[
        :n
    ]
    with warehouse.transaction() as tx:
        required_layouts = {LAYOUTS[report.name] for report in slowest}
        layout_seconds = {
            layout: timed(partial(layout.store, tx, tables))[1]
            for layout in required_layouts
        }
        rows = [benchmark_report(report) for report in slowest]
        return tx.replace(
            "tuning_results",
            create_literal_df(tx.spark, rows, _COMPARISON_SCHEMA).coalesce(1),
        )
