"""Reference SQL for each entry point, and the sort columns for those with ordered results."""

from tillworks.cafe import jobs as cafe_jobs
from tillworks.cafe import queries as cafe_queries
from tillworks.cafe import sql as cafe_sql
from tillworks.delivery import jobs as delivery_jobs
from tillworks.delivery import queries as delivery_queries
from tillworks.delivery import sql as delivery_sql
from tillworks.payroll import jobs as payroll_jobs
from tillworks.payroll import queries as payroll_queries
from tillworks.payroll import sql as payroll_sql
from tillworks.quality import checks
from tillworks.quality import sql as checks_sql
from tillworks.streaming import delivery as delivery_streams
from tillworks.streaming import payroll as payroll_streams
from tillworks.streaming import sql as stream_sql

REFERENCE_SQL = {
    cafe_jobs.cafe_warehouse_build: cafe_sql.RESTAURANT_SUMMARY,
    cafe_jobs.build_restaurants: cafe_sql.RESTAURANTS,
    cafe_jobs.build_managers: cafe_sql.MANAGERS,
    cafe_jobs.build_manager_tenures: cafe_sql.MANAGER_TENURES,
    cafe_jobs.build_sales: cafe_sql.SALES,
    cafe_jobs.attach_menus: cafe_sql.RESTAURANT_MENUS,
    cafe_jobs.yearly_avg_check_changes: cafe_sql.YEARLY_AVG_CHECK_CHANGES,
    cafe_queries.top_restaurants_by_avg_check: cafe_sql.TOP_RESTAURANTS_BY_AVG_CHECK,
    cafe_queries.manager_turnover: cafe_sql.MANAGER_TURNOVER,
    cafe_queries.manager_stints: cafe_sql.MANAGER_STINTS,
    cafe_queries.avg_check_trend_forecast: cafe_sql.AVG_CHECK_TRENDS,
    cafe_queries.flatten_menu: cafe_sql.MENU_ENTRIES,
    cafe_queries.largest_menu_category: cafe_sql.LARGEST_PIZZA_MENUS,
    cafe_queries.priciest_dish: cafe_sql.PRICIEST_PIZZAS,
    cafe_queries.district_counts: cafe_sql.DISTRICT_COUNTS,
    cafe_queries.district_extremes: cafe_sql.DISTRICT_EXTREMES,
    cafe_queries.district_yearly_checks: cafe_sql.DISTRICT_YEARLY_CHECKS,
    payroll_jobs.payroll_month_end_run: payroll_sql.MONTH_END_EMPLOYEES,
    payroll_jobs.update_employees_rate: payroll_sql.RATES_AFTER_PERCENT_CHANGES,
    payroll_jobs.indexing_salary: payroll_sql.INDEXED_RATES,
    payroll_jobs.upsert_employees: payroll_sql.MERGED_EMPLOYEES,
    payroll_jobs.seed_rate_history: payroll_sql.OPENING_RATE_HISTORY,
    payroll_jobs.employee_rate_history: payroll_sql.RATE_HISTORY,
    payroll_jobs.capture_rate_changes: payroll_sql.HISTORY_OF_PERCENT_CHANGES,
    payroll_jobs.payroll_rate_replay: payroll_sql.REPLAYED_RATE_HISTORY,
    payroll_jobs.close_project: payroll_sql.CLOSURE_OUTCOMES,
    payroll_jobs.project_bonus: payroll_sql.PROJECT_BONUSES,
    payroll_jobs.log_work: payroll_sql.WORK_ENTRY_OUTCOMES,
    payroll_jobs.payroll_call_replay: payroll_sql.REPLAYED_PROJECTS,
    payroll_jobs.pay_month_salary: payroll_sql.MONTH_PAYOUTS,
    payroll_queries.calculate_month_salary: payroll_sql.MONTH_SALARIES,
    payroll_queries.best_project_workers: payroll_sql.BEST_PROJECT_WORKERS,
    payroll_queries.salary_at_historical_rates: payroll_sql.PAY_AT_HISTORICAL_RATES,
    payroll_queries.project_budget_burn: payroll_sql.PROJECT_BUDGET_BURN,
    payroll_queries.indexing_salary_rounds: payroll_sql.RATES_INDEXED_UNTIL_DOUBLED,
    delivery_jobs.delivery_schema_migration: delivery_sql.MIGRATED_TABLES,
    delivery_jobs.append_orders: delivery_sql.ORDERS_AFTER_APPEND,
    delivery_jobs.add_payment: delivery_sql.PAYMENTS_AFTER_APPEND,
    delivery_jobs.retype_birth_date: delivery_sql.BIRTH_DATE_OUTCOMES,
    delivery_jobs.age_group_preferences: delivery_sql.AGE_GROUP_PREFERENCES,
    delivery_jobs.age_group_preferences_backfill: delivery_sql.AGE_GROUP_PREFERENCES_OF_THE_YEAR,
    delivery_jobs.partition_user_logs: delivery_sql.LOG_PERIODS,
    delivery_jobs.cluster_user_logs: delivery_sql.VISITOR_HISTORY,
    delivery_jobs.slowest_statements: delivery_sql.SLOWEST_STATEMENTS,
    delivery_jobs.delivery_daily_cycle: delivery_sql.DAILY_CITY_STANDINGS,
    delivery_jobs.delivery_lookup_layouts: delivery_sql.LOOKED_UP_ROWS,
    delivery_jobs.delivery_live_lookups: delivery_sql.ORDERS_NAMED_BY_CALLS,
    delivery_jobs.live_order_info: delivery_sql.CURRENT_STATUSES_AFTER_CALLS,
    delivery_jobs.live_unpaid_orders: delivery_sql.CITY_DEBTS_AFTER_CALLS,
    delivery_jobs.presorted_user_actions: delivery_sql.USER_ACTIONS,
    delivery_jobs.delivery_order_mart: delivery_sql.WIDE_ORDERS,
    delivery_jobs.age_group_preferences_daily: delivery_sql.AGE_GROUP_PREFERENCES_OF_THREE_DAYS,
    delivery_jobs.read_logs_between: delivery_sql.LOGS_OF_THE_HALF_YEAR,
    delivery_jobs.dish_price_timeline: delivery_sql.DISH_PRICE_TIMELINE,
    delivery_queries.user_cohort_retention: delivery_sql.COHORT_RETENTION,
    delivery_queries.average_dish_price: delivery_sql.AVERAGE_DISH_PRICE,
    delivery_queries.order_info: delivery_sql.ORDERS_WITH_CURRENT_STATUS,
    delivery_queries.users_by_last_name: delivery_sql.USERS_BY_LAST_NAME,
    delivery_queries.dishes_by_prefix: delivery_sql.SALADS,
    delivery_queries.max_min_payment: delivery_sql.PAYMENT_EXTREMES,
    delivery_queries.user_actions: delivery_sql.USER_ACTIONS,
    delivery_queries.logs_after_day: delivery_sql.LOGS_AFTER_DAY,
    delivery_queries.unpaid_status_rows: delivery_sql.UNPAID_STATUS_ROWS,
    delivery_queries.unpaid_orders: delivery_sql.UNPAID_ORDERS,
    delivery_queries.expensive_dish_share: delivery_sql.EXPENSIVE_DISH_SHARE,
    delivery_queries.users_born_near: delivery_sql.USERS_BORN_NEAR,
    delivery_queries.birthdays_on: delivery_sql.BIRTHDAYS,
    delivery_queries.avg_price_by_category: delivery_sql.CATEGORY_PRICES,
    delivery_queries.avg_price_by_category_wide: delivery_sql.CATEGORY_PRICES_WIDE,
    delivery_queries.cities_by_sales: delivery_sql.CITIES_BY_SALES,
    delivery_queries.user_order_count: delivery_sql.USER_ORDER_COUNTS,
    delivery_queries.dishes_above_avg_sales: delivery_sql.DISHES_ABOVE_AVERAGE,
    delivery_queries.order_date_lookup: delivery_sql.ORDER_DATE,
    delivery_queries.orders_since_midnight: delivery_sql.ORDERS_SINCE_MIDNIGHT,
    delivery_queries.dish_revenue_at_valid_prices: delivery_sql.MONTHLY_DISH_REVENUE,
    delivery_queries.dish_price_history_audit: delivery_sql.PRICE_HISTORY_FAULTS,
    delivery_queries.payment_reconciliation: delivery_sql.PAYMENT_PROBLEMS,
    delivery_queries.order_stage_durations: delivery_sql.ORDER_STAGE_DURATIONS,
    delivery_queries.dishes_ordered_together: delivery_sql.DISHES_ORDERED_TOGETHER,
    delivery_queries.visitor_sessions: delivery_sql.VISITOR_SESSIONS,
    delivery_queries.visitor_order_funnel: delivery_sql.DAILY_ORDER_FUNNEL,
    checks.check_primary_keys: checks_sql.PRIMARY_KEY_VIOLATIONS,
    checks.check_foreign_keys: checks_sql.FOREIGN_KEY_VIOLATIONS,
    checks.check_domains: checks_sql.DOMAIN_VIOLATIONS,
    payroll_streams.stream_rate_history: stream_sql.LIVE_RATE_HISTORY,
    payroll_streams.stream_log_work: stream_sql.PROJECT_ENTRY_TOTALS,
    delivery_streams.stream_add_payment: stream_sql.RECORDED_PAYMENTS,
    delivery_streams.stream_order_status_upsert: stream_sql.CURRENT_ORDER_STATUSES,
    delivery_streams.stream_user_logs_ingest: stream_sql.DAILY_EVENT_COUNTS,
    delivery_streams.stream_unpaid_orders: stream_sql.OVERDUE_ORDERS,
}

ORDERED_BY = {
    cafe_queries.top_restaurants_by_avg_check: ["restaurant_type", "place"],
    cafe_jobs.yearly_avg_check_changes: ["restaurant_name", "year"],
    cafe_queries.manager_turnover: ["restaurant_name"],
    cafe_queries.priciest_dish: ["restaurant_name"],
    cafe_queries.district_extremes: ["restaurant_count"],
    payroll_queries.calculate_month_salary: ["employee_name"],
    delivery_queries.users_by_last_name: ["user_id"],
    delivery_queries.avg_price_by_category: ["label"],
    delivery_queries.dishes_above_avg_sales: ["orders_quantity"],
    delivery_jobs.slowest_statements: ["query_text"],
    delivery_jobs.cluster_user_logs: ["datetime"],
}
