"""Run the fifteen standard reports as a suite."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.delivery import reports
from tillworks.delivery.parameters import ReportParameters
from tillworks.delivery.tables import DeliveryTables
from tillworks.plans.measuring import timed
from tillworks.sources.files import compute_files_digest
from tillworks.sources.literals import create_literal_df
from tillworks.sources.warehouse import Warehouse

_PROGRESS_KEY = "report_suite"
# Together, these views cover every input file that the reports read.
_VIEWS = (
    "order_lines",
    "payments",
    "order_statuses",
    "users",
    "dish_prices",
    "user_logs",
    "partners",
    "cities",
)


class Report(NamedTuple):
    number: int
    name: str
    build: Callable[[DeliveryTables, ReportParameters], DataFrame]


def _orders_with_status_summary(tables: DeliveryTables) -> DataFrame:
    return tables.per_order(reports.with_status_summary)


REPORTS = (
    Report(
        1,
        "average_dish_price",
        lambda t, p: reports.mean_price_on(t.dish_prices, p.restaurant_code, p.as_of),
    ),
    Report(
        2,
        "order_info",
        lambda t, p: t.per_order(
            reports.current_statuses, reports.current_statuses_by_rank
        ),
    ),
    Report(
        3,
        "users_by_last_name",
        lambda t, p: reports.filter_users_by_last_name(t.users, p.last_names),
    ),
    Report(
        4,
        "dishes_by_prefix",
        lambda t, p: reports.filter_dishes_by_prefix(t.dishes, p.dish_prefix),
    ),
    Report(
        5, "max_min_payment", lambda t, p: reports.payment_extremes(t.order_payments)
    ),
    Report(
        6,
        "partners_by_type",
        lambda t, p: reports.filter_partners(
            t.partners, t.cities, p.partner_type, p.partner_city
        ),
    ),
    Report(7, "user_actions", lambda t, p: reports.number_visitor_events(t.user_logs)),
    Report(8, "logs_after_day", lambda t, p: reports.logs_after(t.user_logs, p.as_of)),
    Report(
        9,
        "unpaid_status_rows",
        lambda t, p: reports.unpaid_statuses_per_city(_orders_with_status_summary(t)),
    ),
    Report(
        10,
        "expensive_dish_share",
        lambda t, p: reports.expensive_share(t.dish_prices, p.price_threshold),
    ),
    Report(
        11,
        "users_born_near",
        lambda t, p: reports.filter_users_born_near(
            t.users, p.birth_city_id, p.as_of, p.birth_days
        ),
    ),
    Report(
        12, "avg_price_by_category", lambda t, p: reports.category_prices(t.dish_prices)
    ),
    Report(
        13,
        "cities_by_sales",
        lambda t, p: reports.city_ranking(
            t.orders, t.cities, p.sales_start, p.sales_end
        ),
    ),
    Report(
        14, "user_order_count", lambda t, p: reports.orders_per_user(t.orders, t.users)
    ),
    Report(
        15,
        "dishes_above_avg_sales",
        lambda t, p: reports.above_average_dishes(t.order_lines, t.dishes),
    ),
)


def run_suite(
    warehouse: Warehouse, tables: DeliveryTables, parameters: ReportParameters
) -> DataFrame:
    """Write each report to a table of the same name, then write ``report_runs`` and the ``slowest_reports`` CSV.

    Reports run sequentially so that their timings are independent, and each is committed as it finishes.
    An interrupted run resumes from the first unfinished report, provided that the parameters and input
    files are unchanged. Otherwise, all reports are rerun. Returns ``report_runs``.
    """
    input_digest = compute_files_digest(*(getattr(tables, view) for view in _VIEWS))
    run_id = hashlib.sha256(f"{parameters!r} {input_digest}".encode()).hexdigest()
    runs = [
        (
            report.number,
            report.name,
            *_run_report(warehouse, report, tables, parameters, run_id),
        )
        for report in REPORTS
    ]
    run_log = create_literal_df(
        warehouse.spark,
        runs,
        "report_no int, report_name string, n_rows bigint, seconds double",
    )
    with warehouse.transaction() as tx:
        del tx.marks[_PROGRESS_KEY]
        tx.replace_csv(
            "slowest_reports", run_log.orderBy(F.desc("seconds"), "report_no").limit(5)
        )
        return tx.replace("report_runs", run_log.coalesce(1))


def _run_report(
    warehouse: Warehouse,
    report: Report,
    tables: DeliveryTables,
    parameters: ReportParameters,
    run_id: str,
) -> tuple[int, float]:
    """Write one report unless this run already committed it. Returns its row count and duration in seconds."""
    with warehouse.transaction() as tx:
        progress = tx.marks.setdefault(_PROGRESS_KEY, {})
        if progress.get(report.name, {}).get("run_id") != run_id:
            stored, seconds = timed(
                lambda: tx.replace(report.name, report.build(tables, parameters))
            )
            progress[report.name] = {
                "run_id": run_id,
                "n_rows": stored.count(),
                "seconds": seconds,
            }
    return progress[report.name]["n_rows"], progress[report.name]["seconds"]
