"""Explicit schemas for the input tables. Schema inference is never used."""

INPUT_SCHEMAS = {
    "raw_sales": """
        report_date date, cafe_name string, type string, avg_check decimal(12,2),
        manager string, manager_phone string, latitude double, longitude double""",
    "raw_menu": "cafe_name string, menu string",
    # A geometry is nested as polygons, then rings (exterior first, then holes), then vertices.
    "districts": "district_name string, district_geom array<array<array<struct<lon: double, lat: double>>>>",
    "employees": "id string, name string, rate int",
    "projects": "id string, estimated_time int, is_active boolean",
    "work_logs": """
        employee_id string, project_id string, work_date date, work_hours int,
        required_review boolean, is_paid boolean""",
    "delivery_users": """
        user_id string, first_name string, last_name string, city_id bigint, gender string,
        birth_date string""",
    "dishes": """
        object_id bigint, name string, rest_id string, spicy int, fish int, meat int,
        prices array<struct<price: decimal(12,2), date_begin: timestamp_ntz, date_end: timestamp_ntz>>""",
    "delivery_orders": """
        order_id bigint, order_dt timestamp_ntz, user_id string, device_type string, city_id bigint,
        total_cost decimal(12,2), discount decimal(12,2), final_cost decimal(12,2),
        order_items array<struct<item: bigint, count: int>>,
        payments array<struct<payment_id: bigint, payment_sum: decimal(12,2)>>""",
    "order_statuses": "order_id bigint, status_id int, status_dt timestamp_ntz",
    "user_logs": "visitor_uuid string, event string, datetime timestamp_ntz, user_id string",
    "partners": "id bigint, chain string, type string, city_id bigint",
    # City lookup table.
    "nation": "n_nationkey int, n_name string",
    "call_log": """
        call_id bigint, called_at timestamp_ntz, proc_name string, input_json string,
        employee_id string, employee_name string, rate int, project_id string, work_date date,
        work_hours int, order_id bigint, payment_sum decimal(12,2),
        new_order struct<
            user_id: string, device_type: string, city_id: bigint,
            total_cost: decimal(12,2), discount: decimal(12,2), final_cost: decimal(12,2)>,
        query_text string, exec_time decimal(18,6), row_count bigint""",
}
