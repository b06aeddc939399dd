"""DuckDB reference queries for the delivery entry points. Estimates and models are tested against error bounds."""

from tillworks.sql_fragments import procedure_calls_subquery, ratio, parse_strict_date

_LINES = "(SELECT order_id, order_dt, user_id, unnest(order_items, recursive := true) FROM delivery_orders)"
_PAYMENTS = (
    "(SELECT order_id, unnest(payments, recursive := true) FROM delivery_orders)"
)
_PRICES = "(SELECT * EXCLUDE (prices), unnest(prices, recursive := true) FROM dishes)"
_USERS = f"(SELECT *, {parse_strict_date('birth_date')} AS born FROM delivery_users)"
_IS_PAID = "EXISTS (FROM order_statuses paid WHERE paid.order_id = o.order_id AND paid.status_id = 2)"
_DAYS_OF_2021 = "(SELECT DATE '2021-01-01' + n::INTEGER AS day FROM range(365) days(n))"
_AS_OF = "DATE '2021-12-28'"


def _valid_on(day: str) -> str:
    return f"price IS NOT NULL AND {day} BETWEEN date_begin::DATE AND coalesce(date_end::DATE, {day})"


def _current_statuses_sql(orders: str, statuses: str) -> str:
    return f"""
        SELECT user_id, order_id, order_dt, final_cost,
               ['created', 'paid', 'cooking', 'on_the_way', 'delivered', 'cancelled'][status_id] AS status_name
        FROM {orders} JOIN {statuses} USING (order_id)
        QUALIFY status_dt = max(status_dt) OVER (PARTITION BY order_id) AND status_id BETWEEN 1 AND 6"""


def _age_group_preferences_sql(report_days: str) -> str:
    def to_yyyymmdd(day: str) -> str:
        return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"

    shares = ", ".join(
        f"{ratio(f'100 * count(*) FILTER ({category} = 1)', 'count(*)', 'DECIMAL(5,2)')} AS {category}_percentage"
        for category in ("spicy", "fish", "meat")
    )
    return f"""
        SELECT day AS report_date,
               CASE WHEN age IS NULL OR age < 0 OR age > 40 THEN '40-100'
                    WHEN age > 30 THEN '30-40' WHEN age > 20 THEN '20-30' ELSE '0-20' END AS age_group, {shares}
        FROM (SELECT *, trunc(({to_yyyymmdd("day + 1")} - {to_yyyymmdd("born")}) / 10000) AS age
              FROM {_LINES} JOIN {_USERS} USING (user_id) JOIN dishes ON item = object_id
              JOIN {report_days} ON order_dt::DATE <= day)
        GROUP BY ALL"""


AVERAGE_DISH_PRICE = f"""
SELECT avg(price) AS avg_price, count(*) AS n_prices FROM {_PRICES}
WHERE contains(rest_id, '5be0a7c31d9f4e62b8a4c07f3e19d256') AND {_valid_on(_AS_OF)}"""

ORDERS_WITH_CURRENT_STATUS = _current_statuses_sql("delivery_orders", "order_statuses")

USERS_BY_LAST_NAME = """
SELECT user_id, first_name FROM delivery_users
WHERE last_name IN ('БРЮЛАНОВА', 'ВЕЛТОРИНА', 'ЖУРМАЙОВА', 'КВИРУСЕНКО', 'ТЮЛЬВЁЖИНА') ORDER BY user_id DESC"""

SALADS = "SELECT object_id, name FROM dishes WHERE starts_with(name, 'salat')"

PAYMENT_EXTREMES = f"""
SELECT city_id, max(payment_sum) AS max_payment, min(payment_sum) AS min_payment
FROM delivery_orders LEFT JOIN {_PAYMENTS} USING (order_id) GROUP BY ALL"""

USER_ACTIONS = """
SELECT visitor_uuid, row_number() OVER (PARTITION BY visitor_uuid ORDER BY datetime, event) AS step, event, datetime
FROM user_logs WHERE visitor_uuid IS NOT NULL"""

LOGS_AFTER_DAY = f"FROM user_logs WHERE date_diff('day', {_AS_OF}, datetime) > 0"

UNPAID_STATUS_ROWS = f"""
SELECT city_id, count(s.order_id) FILTER (NOT is_paid) AS n_rows
FROM (SELECT *, {_IS_PAID} AS is_paid FROM delivery_orders o) LEFT JOIN order_statuses s USING (order_id)
GROUP BY ALL"""

UNPAID_ORDERS = f"SELECT city_id, count(*) FILTER (NOT {_IS_PAID}) AS n_orders FROM delivery_orders o GROUP BY city_id"

EXPENSIVE_DISH_SHARE = (
    f"SELECT avg(if(price > 1000, 1, 0)) AS share FROM {_PRICES} WHERE date_end IS NULL"
)

USERS_BORN_NEAR = f"""
SELECT user_id, ({_AS_OF} - born)::INTEGER AS days_since_birth FROM {_USERS}
WHERE city_id = 1 AND abs(days_since_birth) <= 3"""

BIRTHDAYS = f"""
SELECT user_id, first_name, last_name, city_id, gender FROM {_USERS}
WHERE city_id = 4 AND strftime(born, '%m-%d') = '12-31'"""

CATEGORY_PRICES_WIDE = f"""
SELECT avg(price) FILTER (fish = 1) AS avg_fish_price, avg(price) FILTER (meat = 1) AS avg_meat_price,
       avg(price) FILTER (spicy = 1) AS avg_spicy_price
FROM {_PRICES} WHERE date_end IS NULL"""

CATEGORY_PRICES = f"""
SELECT unnest(['average price with fish', 'average price with meat', 'average price of spicy food']) AS label,
       unnest([avg_fish_price, avg_meat_price, avg_spicy_price]) AS avg_price
FROM ({CATEGORY_PRICES_WIDE}) ORDER BY avg_price"""

CITIES_BY_SALES = """
SELECT row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, city_name)::INTEGER AS rank, *
FROM (SELECT n_name AS city_name, sum(final_cost)::DECIMAL(22,2) AS total_sales
      FROM delivery_orders JOIN nation ON city_id = n_nationkey
      WHERE order_dt::DATE = DATE '2021-01-01' GROUP BY ALL)"""

USER_ORDER_COUNTS = """
SELECT user_id, count(order_id) AS n_orders FROM delivery_users FULL JOIN delivery_orders USING (user_id)
WHERE user_id IS NOT NULL GROUP BY ALL"""

DISHES_ABOVE_AVERAGE = f"""
SELECT name, sum(total)::BIGINT AS orders_quantity
FROM (SELECT item, sum(count) AS total FROM {_LINES} GROUP BY item
      QUALIFY total * count(*) OVER () > sum(total) OVER ())
JOIN dishes ON item = object_id GROUP BY ALL ORDER BY orders_quantity DESC"""

ORDER_DATE = "SELECT order_id, order_dt FROM delivery_orders WHERE order_id = 153"

ORDERS_SINCE_MIDNIGHT = "SELECT order_id FROM delivery_orders WHERE order_dt > TIMESTAMP '2021-12-28 00:00:00'"

SLOWEST_STATEMENTS = """
SELECT query_text, count(*) AS calls, sum(exec_time)::DECIMAL(28,6) AS total_time, avg(exec_time) AS avg_time,
       max(exec_time) AS max_time, coalesce(sum(row_count), 0)::BIGINT AS total_rows
FROM (SELECT DISTINCT * FROM call_log) WHERE query_text IS NOT NULL AND exec_time IS NOT NULL
GROUP BY ALL ORDER BY total_time DESC, query_text LIMIT 5"""

MONTHLY_DISH_REVENUE = f"""
SELECT rest_id, date_trunc('month', order_dt)::DATE AS month_start, count(*) AS n_lines,
       count(*) - count(price) AS n_unpriced, sum(count)::BIGINT AS quantity,
       coalesce(sum(count * price::DECIMAL(24,2)), 0)::DECIMAL(32,2) AS revenue
FROM (SELECT *, (SELECT price FROM {_PRICES} p WHERE p.object_id = item AND {_valid_on("order_dt::DATE")}
                 ORDER BY date_begin DESC, price DESC LIMIT 1) AS price
      FROM {_LINES} WHERE count IS NOT NULL AND order_dt IS NOT NULL)
JOIN dishes ON item = object_id GROUP BY ALL"""

PRICE_HISTORY_FAULTS = f"""
WITH calendar AS (SELECT object_id, unnest((SELECT list(day) FROM {_DAYS_OF_2021})) AS day FROM dishes),
cover AS (
    SELECT c.object_id, day, count(price) AS n
    FROM calendar c LEFT JOIN {_PRICES} p ON p.object_id = c.object_id AND {_valid_on("day")} GROUP BY ALL)
FROM (SELECT object_id, count_if(n = 0)::INTEGER AS gap_days, count_if(n > 1)::INTEGER AS overlap_days,
             min(day) FILTER (n <> 1) AS first_bad_day,
             (SELECT count(*) FROM {_PRICES} p WHERE p.object_id = cover.object_id AND date_end IS NULL)::INTEGER
                 AS n_open
      FROM cover GROUP BY object_id)
WHERE gap_days > 0 OR overlap_days > 0 OR n_open > 1"""

PAYMENT_PROBLEMS = f"""
WITH facts AS (
    SELECT order_id, final_cost, known, count(payment_id) AS n_payments,
           coalesce(sum(payment_sum), 0)::DECIMAL(22,2) AS paid_total, coalesce(marked, false) AS marked_paid
    FROM (SELECT order_id, final_cost, true AS known FROM delivery_orders)
    FULL JOIN (SELECT DISTINCT order_id, true AS marked FROM order_statuses
               WHERE status_id = 2 AND order_id IS NOT NULL) USING (order_id)
    LEFT JOIN {_PAYMENTS} USING (order_id) GROUP BY ALL)
SELECT * EXCLUDE (known),
       CASE WHEN known IS NULL THEN 'unknown_order'
            WHEN marked_paid AND n_payments = 0 THEN 'no_payment'
            WHEN n_payments > 0 AND NOT marked_paid THEN 'no_status'
            WHEN n_payments > 0 AND paid_total > final_cost THEN 'overpaid'
            WHEN n_payments > 0 AND paid_total < final_cost THEN 'underpaid' END AS problem
FROM facts WHERE problem IS NOT NULL"""

ORDER_STAGE_DURATIONS = """
WITH times AS (SELECT order_id, status_id, epoch_us(min(status_dt)) AS micros FROM order_statuses GROUP BY ALL),
durations AS (
    SELECT city_id, stage, (b.micros - a.micros) // 1000000 AS seconds
    FROM (VALUES ('payment', 1, 2), ('kitchen', 2, 4), ('delivery', 4, 5)) stages(stage, opens, ends)
    JOIN times a ON a.status_id = opens JOIN times b ON b.status_id = ends AND b.order_id = a.order_id
    JOIN delivery_orders o ON o.order_id = a.order_id WHERE b.micros >= a.micros)
SELECT city_id, stage, count(*) AS n_orders, avg(seconds) AS mean_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS median_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds
FROM durations GROUP BY ALL"""

DISHES_ORDERED_TOGETHER = f"""
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS support, count(DISTINCT order_id) OVER () AS n_baskets
    FROM (SELECT DISTINCT order_id, item FROM {_LINES} WHERE item IS NOT NULL))
SELECT a.item AS item_1, b.item AS item_2, count(*) AS n_orders,
       count(*) * any_value(a.n_baskets) / any_value(a.support * b.support) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item < b.item GROUP BY ALL HAVING n_orders >= 2"""

VISITOR_SESSIONS = """
WITH marked AS (
    SELECT *, datetime > lag(datetime) OVER (PARTITION BY visitor_uuid ORDER BY datetime) + INTERVAL 30 MINUTE
              AS opens
    FROM user_logs WHERE visitor_uuid IS NOT NULL AND datetime IS NOT NULL),
numbered AS (
    SELECT *, sum(if(opens, 1, 0)) OVER (PARTITION BY visitor_uuid ORDER BY datetime) AS session FROM marked)
SELECT visitor_uuid, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS n_events,
       coalesce(bool_or(event = 'order'), false) AS has_order
FROM numbered GROUP BY visitor_uuid, session"""

DAILY_ORDER_FUNNEL = """
WITH RECURSIVE actions AS (
    SELECT visitor_uuid, datetime::DATE AS log_date, datetime,
           list_position(['view_dish', 'add_to_cart', 'checkout', 'order'], event) AS step
    FROM user_logs WHERE visitor_uuid IS NOT NULL AND datetime IS NOT NULL),
reached AS (
    SELECT visitor_uuid, log_date, min(datetime) AS datetime, 0 AS step FROM actions GROUP BY ALL
    UNION
    SELECT a.* FROM reached r JOIN actions a
      ON a.visitor_uuid = r.visitor_uuid AND a.log_date = r.log_date AND a.step = r.step + 1
     AND a.datetime >= r.datetime)
SELECT log_date, count(*) FILTER (step = 0) AS n_visitors, count(*) FILTER (step = 1) AS n_viewed,
       count(*) FILTER (step = 2) AS n_carted, count(*) FILTER (step = 3) AS n_checkout,
       count(*) FILTER (step = 4) AS n_ordered
FROM (SELECT DISTINCT visitor_uuid, log_date, step FROM reached) GROUP BY ALL"""

ORDERS_AFTER_APPEND = f"""
SELECT * EXCLUDE (order_items, payments) FROM delivery_orders
UNION ALL
SELECT call_no + (SELECT coalesce(max(order_id), 0) FROM delivery_orders), called_at, new_order.*
FROM {procedure_calls_subquery("insert_order")}"""

_ALL_STATUSES = f"""(
    FROM order_statuses UNION ALL SELECT order_id, 2, called_at FROM {procedure_calls_subquery("add_payment")})"""

PAYMENTS_AFTER_APPEND = f"""
SELECT *, (SELECT count(*) FROM {_ALL_STATUSES} s WHERE s.order_id = p.order_id AND status_id = 2) AS n_paid_statuses
FROM (SELECT payment_id, order_id, payment_sum, NULL::TIMESTAMP AS payment_timestamp FROM {_PAYMENTS}
      UNION ALL
      SELECT call_no + (SELECT coalesce(max(payment_id), 0) FROM {_PAYMENTS}), order_id, payment_sum, called_at
      FROM {procedure_calls_subquery("add_payment")}) p"""

ORDERS_NAMED_BY_CALLS = f"""
WITH orders AS (
    SELECT *, if(order_id IN (SELECT order_id FROM delivery_orders), 'old', 'new') AS origin
    FROM ({ORDERS_AFTER_APPEND})),
named AS (
    SELECT order_id FROM orders WHERE origin = 'new'
    UNION SELECT order_id FROM {procedure_calls_subquery("add_payment")} WHERE order_id IS NOT NULL),
paid AS (
    SELECT order_id, count(*) AS n, sum(payment_sum) AS total, max(payment_id) AS last_payment_id
    FROM ({PAYMENTS_AFTER_APPEND}) GROUP BY ALL),
statuses AS (SELECT order_id, count(*) AS n, max(status_dt) AS last_status_dt FROM {_ALL_STATUSES} GROUP BY ALL)
SELECT order_id, coalesce(origin, 'unknown') AS origin, order_dt, final_cost, coalesce(paid.n, 0) AS n_payments,
       coalesce(total, 0)::DECIMAL(22,2) AS paid_total, coalesce(statuses.n, 0) AS n_statuses, last_payment_id,
       last_status_dt
FROM named LEFT JOIN orders USING (order_id) LEFT JOIN paid USING (order_id) LEFT JOIN statuses USING (order_id)"""

CURRENT_STATUSES_AFTER_CALLS = _current_statuses_sql(
    f"({ORDERS_AFTER_APPEND})", _ALL_STATUSES
)

CITY_DEBTS_AFTER_CALLS = f"""
SELECT city_id, count(*) FILTER (is_unpaid) AS n_orders,
       coalesce(sum(n_statuses) FILTER (is_unpaid), 0)::BIGINT AS n_status_rows,
       coalesce(sum(final_cost) FILTER (is_unpaid), 0)::DECIMAL(22,2) AS amount_owed,
       min(order_dt) FILTER (is_unpaid) AS oldest_order_dt
FROM (SELECT o.order_id, city_id, order_dt, final_cost, count(s.order_id) AS n_statuses,
             count(*) FILTER (status_id = 2) = 0 AS is_unpaid
      FROM ({ORDERS_AFTER_APPEND}) o LEFT JOIN {_ALL_STATUSES} s USING (order_id) GROUP BY ALL)
GROUP BY ALL"""

WIDE_ORDERS = f"""
WITH lines AS (
    SELECT order_id, count(object_id) AS n_dish_lines, count(*) FILTER (spicy = 1) AS n_spicy,
           count(*) FILTER (fish = 1) AS n_fish, count(*) FILTER (meat = 1) AS n_meat
    FROM delivery_orders LEFT JOIN {_LINES} USING (order_id) LEFT JOIN dishes ON item = object_id GROUP BY ALL)
SELECT order_id, order_dt, o.user_id, o.city_id, final_cost, n_name AS city_name, u.user_id IS NOT NULL AS known_user,
       born AS birth_date, coalesce(len(order_items), 0) AS n_lines, n_dish_lines, n_spicy, n_fish, n_meat,
       coalesce(list_sum([p.payment_sum FOR p IN payments]), 0)::DECIMAL(22,2) AS paid_total,
       (SELECT count(*) FROM order_statuses s WHERE s.order_id = o.order_id) AS n_statuses, {_IS_PAID} AS marked_paid
FROM delivery_orders o JOIN lines USING (order_id) LEFT JOIN nation ON o.city_id = n_nationkey
LEFT JOIN {_USERS} u ON u.user_id = o.user_id"""

BIRTH_DATE_OUTCOMES = f"""
SELECT user_id, born AS birth_date,
       CASE WHEN born IS NOT NULL THEN 'converted' WHEN u.birth_date IS NULL THEN 'missing' ELSE 'invalid' END
           AS outcome
FROM {_USERS} u"""

AGE_GROUP_PREFERENCES = _age_group_preferences_sql(f"(SELECT {_AS_OF} - 1 AS day)")

AGE_GROUP_PREFERENCES_OF_THREE_DAYS = _age_group_preferences_sql(
    f"(SELECT {_AS_OF} - unnest([1, 2, 3]) AS day)"
)

AGE_GROUP_PREFERENCES_OF_THE_YEAR = _age_group_preferences_sql(_DAYS_OF_2021)

LOG_PERIODS = """
SELECT coalesce(strftime(datetime, 'y%Yq') || quarter(datetime), 'undated') AS period, count(*) AS n_rows,
       count(DISTINCT visitor_uuid) AS n_visitors, min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM user_logs GROUP BY ALL"""

VISITOR_HISTORY = """
SELECT event, datetime FROM user_logs WHERE visitor_uuid = '7c1e5a90-3b64-4d2f-9a18-5e0c6f2b8d47'
ORDER BY datetime NULLS LAST"""

MIGRATED_TABLES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, count(*) AS n_rows, count({date_col}) AS n_dated,
               max({date_col})::DATE AS last_date, max({id_col})::BIGINT AS max_id FROM {source}"""
    for table, source, date_col, id_col in [
        ("orders", f"({ORDERS_AFTER_APPEND})", "order_dt", "order_id"),
        ("payments", f"({PAYMENTS_AFTER_APPEND})", "payment_timestamp", "payment_id"),
        ("order_statuses", _ALL_STATUSES, "status_dt", "NULL"),
        ("users", _USERS, "born", "NULL"),
        ("user_logs", "user_logs", "datetime", "NULL"),
        ("age_group_preferences", f"({AGE_GROUP_PREFERENCES})", "report_date", "NULL"),
    ]
)

LOGS_OF_THE_HALF_YEAR = (
    "FROM user_logs WHERE datetime >= '2021-07-01' AND datetime < '2021-12-28'"
)

DAILY_CITY_STANDINGS = f"""
WITH days AS (
    SELECT DISTINCT called_at::DATE AS day FROM call_log WHERE proc_name IN ('insert_order', 'add_payment')),
stored_orders AS (
    SELECT order_id, order_dt, city_id, '-infinity'::DATE AS since FROM delivery_orders
    UNION ALL
    SELECT call_no + (SELECT coalesce(max(order_id), 0) FROM delivery_orders), called_at, new_order.city_id,
           called_at::DATE
    FROM {procedure_calls_subquery("insert_order")}),
new_payments AS (SELECT order_id, payment_sum, called_at::DATE AS since FROM {procedure_calls_subquery("add_payment")}),
paid AS (
    SELECT order_id, min(since) AS paid_since
    FROM (SELECT order_id, since FROM new_payments
          UNION ALL SELECT order_id, '-infinity'::DATE FROM order_statuses WHERE status_id = 2)
    GROUP BY ALL),
sums AS (
    SELECT day, order_id, count(*) AS n, max(payment_sum) AS highest, min(payment_sum) AS lowest
    FROM (FROM new_payments UNION ALL SELECT order_id, payment_sum, '-infinity'::DATE FROM {_PAYMENTS})
    JOIN days ON since <= day GROUP BY ALL)
SELECT day AS business_date, city_id, count(*) AS n_orders, count(*) FILTER (order_dt > day) AS n_since_midnight,
       count(*) FILTER (paid_since IS NULL OR paid_since > day) AS n_unpaid, coalesce(sum(n), 0)::BIGINT AS n_payments,
       max(highest) AS max_payment, min(lowest) AS min_payment
FROM stored_orders JOIN days ON since <= day LEFT JOIN paid USING (order_id) LEFT JOIN sums USING (day, order_id)
GROUP BY ALL"""

LOOKED_UP_ROWS = f"""
SELECT 'orders' AS table_name, order_id::VARCHAR AS row_id, order_dt, NULL::DECIMAL(12,2) AS payment_sum,
       NULL::DATE AS birth_date, (SELECT count(*) FROM delivery_orders) AS n_stored
FROM delivery_orders WHERE order_id IN (153, 12345)
UNION ALL
SELECT 'payments', payment_id::VARCHAR, NULL, payment_sum, NULL, (SELECT count(*) FROM {_PAYMENTS})
FROM {_PAYMENTS} WHERE order_id IN (153, 12345)
UNION ALL
SELECT 'users', user_id, NULL, NULL, born, (SELECT count(*) FROM delivery_users)
FROM {_USERS} WHERE city_id = 4 AND strftime(born, '%m-%d') = '12-31'"""

DISH_PRICE_TIMELINE = f"""
WITH borders AS (SELECT DISTINCT object_id, unnest([date_begin::DATE, date_end::DATE + 1]) AS day FROM {_PRICES}),
priced AS (
    SELECT b.object_id, day, first(price ORDER BY date_begin DESC, price DESC) AS price
    FROM borders b LEFT JOIN {_PRICES} p ON p.object_id = b.object_id AND {_valid_on("day")}
    WHERE day IS NOT NULL GROUP BY ALL),
changes AS (FROM priced QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY object_id ORDER BY day)),
runs AS (SELECT *, lead(day) OVER (PARTITION BY object_id ORDER BY day) - 1 AS valid_to FROM changes)
SELECT object_id, (row_number() OVER (PARTITION BY object_id ORDER BY day))::INTEGER AS version, price,
       day AS valid_from, valid_to
FROM runs WHERE price IS NOT NULL"""

COHORT_RETENTION = """
WITH used AS (
    SELECT user_id, final_cost, date_trunc('month', order_dt)::DATE AS month,
           min(month) OVER (PARTITION BY user_id) AS cohort_month
    FROM delivery_orders WHERE user_id IS NOT NULL AND order_dt IS NOT NULL),
calendar AS (
    SELECT *, unnest(range(datediff('month', cohort_month, (SELECT max(month) FROM used)) + 1)) AS months_since
    FROM (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM used GROUP BY ALL))
SELECT c.cohort_month, months_since::INTEGER AS months_since, cohort_size, count(DISTINCT user_id) AS n_active,
       count(user_id) AS n_orders, coalesce(sum(final_cost), 0)::DECIMAL(22,2) AS total_sales,
       count(DISTINCT user_id) / cohort_size AS retention
FROM calendar c
LEFT JOIN used u ON u.cohort_month = c.cohort_month AND datediff('month', u.cohort_month, month) = months_since
GROUP BY c.cohort_month, c.months_since, cohort_size"""
