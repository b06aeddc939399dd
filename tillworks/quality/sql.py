"""DuckDB reference queries for the constraint checks."""

PRIMARY_KEY_VIOLATIONS = """
SELECT table_name, key_1, key_2, count(*) AS n_rows, if(has_null, 'null_key', 'duplicate') AS problem
FROM (SELECT 'raw_sales' AS table_name, cafe_name AS key_1, report_date::VARCHAR AS key_2,
             cafe_name IS NULL OR report_date IS NULL AS has_null FROM raw_sales
      UNION ALL SELECT 'call_log', call_id::VARCHAR, NULL, call_id IS NULL FROM call_log
      UNION ALL SELECT 'delivery_orders', order_id::VARCHAR, NULL, order_id IS NULL FROM delivery_orders
      UNION ALL SELECT 'employees', id, NULL, id IS NULL FROM employees)
GROUP BY table_name, key_1, key_2, has_null HAVING has_null OR count(*) > 1"""

FOREIGN_KEY_VIOLATIONS = (
    "WITH order_items AS (SELECT unnest(order_items).item AS item FROM delivery_orders)\n"
    + (
        "\nUNION ALL\n".join(
            f"""SELECT '{child}' AS child_column, {child}::VARCHAR AS orphan_value, count(*) AS n_rows
            FROM {child.split(".")[0]} ANTI JOIN {parent.split(".")[0]} ON {child} = {parent}
            WHERE {child} IS NOT NULL GROUP BY ALL"""
            for child, parent in [
                ("raw_menu.cafe_name", "raw_sales.cafe_name"),
                ("work_logs.employee_id", "employees.id"),
                ("work_logs.project_id", "projects.id"),
                ("order_statuses.order_id", "delivery_orders.order_id"),
                ("delivery_orders.user_id", "delivery_users.user_id"),
                ("order_items.item", "dishes.object_id"),
            ]
        )
    )
)

DOMAIN_VIOLATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               if({column} IS NULL, 'not_null', 'allowed_value') AS rule, {column}::VARCHAR AS bad_value,
               count(*) AS n_rows
        FROM {table} WHERE {violation_predicate} GROUP BY {column}"""
    for table, column, violation_predicate in [
        ("raw_sales", "cafe_name", "cafe_name IS NULL"),
        ("raw_sales", "report_date", "report_date IS NULL"),
        (
            "raw_sales",
            "type",
            "type IS NULL OR type NOT IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')",
        ),
        ("employees", "rate", "rate IS NULL"),
        ("work_logs", "employee_id", "employee_id IS NULL"),
        ("work_logs", "project_id", "project_id IS NULL"),
        ("work_logs", "work_date", "work_date IS NULL"),
        (
            "work_logs",
            "work_hours",
            "work_hours IS NULL OR work_hours NOT BETWEEN 1 AND 24",
        ),
        ("order_statuses", "status_id", "status_id NOT BETWEEN 1 AND 6"),
    ]
)
