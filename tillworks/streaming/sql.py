"""DuckDB reference queries for each stream's expected output after it has processed all input files."""

from tillworks.payroll.sql import RATE_HISTORY, WORK_ENTRY_OUTCOMES
from tillworks.sql_fragments import procedure_calls_subquery

LIVE_RATE_HISTORY = f"SELECT * EXCLUDE (id) FROM ({RATE_HISTORY})"

PROJECT_ENTRY_TOTALS = f"""
SELECT project_id, count(*) FILTER (outcome = 'project_closed') AS n_closed,
       count(*) FILTER (outcome = 'invalid_hours') AS n_invalid_hours,
       count(*) FILTER (outcome = 'accepted') AS n_accepted, count(*) FILTER (required_review) AS n_review,
       coalesce(sum(work_hours) FILTER (outcome = 'accepted'), 0)::BIGINT AS accepted_hours
FROM ({WORK_ENTRY_OUTCOMES}) GROUP BY ALL"""

# Payment IDs assume a single batch. Different batch boundaries change the IDs but nothing else.
RECORDED_PAYMENTS = f"""
SELECT call_id,
       call_no + (SELECT coalesce(max(p.payment_id), 0) FROM (SELECT unnest(payments) AS p FROM delivery_orders))
           AS payment_id,
       order_id, payment_sum, called_at AS payment_timestamp, 2 AS status_id, called_at AS status_dt
FROM {procedure_calls_subquery("add_payment")}"""

CURRENT_ORDER_STATUSES = """
SELECT *, min(status_dt) FILTER (status_id = 2) OVER (PARTITION BY order_id) AS paid_at
FROM order_statuses WHERE order_id IS NOT NULL AND status_id IS NOT NULL AND status_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY status_dt DESC, status_id DESC) = 1"""

DAILY_EVENT_COUNTS = """
SELECT datetime::DATE AS log_date, event, count(*) AS n_events, count(user_id) AS n_signed_in,
       max(datetime) AS last_datetime
FROM user_logs GROUP BY ALL"""

OVERDUE_ORDERS = """
FROM (SELECT order_id, order_dt, city_id, final_cost,
             (SELECT min(status_dt) FROM order_statuses s WHERE s.order_id = o.order_id AND status_id = 2) AS paid_at
      FROM delivery_orders o WHERE order_dt IS NOT NULL)
WHERE paid_at IS NULL OR paid_at > order_dt + INTERVAL 30 MINUTE"""
