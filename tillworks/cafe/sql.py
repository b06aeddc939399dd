"""DuckDB reference queries for the cafe entry points. Geodesic distances are tested by brute force instead."""

from tillworks.sql_fragments import ratio, surrogate_key

_TYPES = "['coffee_shop', 'restaurant', 'bar', 'pizzeria']"
_MEAN_CHECK = ratio("sum(avg_check)", "count(avg_check)")

WAREHOUSE_TABLES = f"""
first_reports AS (
    SELECT *, longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AS located
    FROM raw_sales WHERE cafe_name IS NOT NULL AND list_contains({_TYPES}, type)
    QUALIFY row_number() OVER (PARTITION BY cafe_name ORDER BY report_date, type, longitude, latitude) = 1),
restaurants AS (
    SELECT {surrogate_key("restaurant", "cafe_name")} AS restaurant_uuid, cafe_name AS name,
           type AS restaurant_type, if(located, longitude, NULL) AS longitude,
           if(located, latitude, NULL) AS latitude
    FROM first_reports),
managers AS (
    SELECT DISTINCT {surrogate_key("manager", "manager", "manager_phone")} AS manager_uuid, manager, manager_phone
    FROM raw_sales WHERE manager IS NOT NULL AND manager_phone IS NOT NULL),
tenures AS (
    SELECT restaurant_uuid, manager_uuid, name, manager, manager_phone,
           min(report_date) AS start_date, max(report_date) AS end_date
    FROM raw_sales JOIN managers USING (manager, manager_phone) JOIN restaurants ON name = cafe_name
    GROUP BY ALL),
sales AS (
    SELECT report_date AS date, restaurant_uuid, name, restaurant_type,
           max(avg_check) AS avg_check, count(*) AS n_reports
    FROM raw_sales JOIN restaurants ON name = cafe_name WHERE report_date IS NOT NULL GROUP BY ALL)"""

_MENUS = rf"""{WAREHOUSE_TABLES},
documents AS MATERIALIZED (
    SELECT row_number() OVER () AS document_no, name, restaurant_type, menu
    FROM raw_menu JOIN restaurants ON name = cafe_name
    WHERE CASE WHEN json_valid(menu) THEN json_type(menu) = 'OBJECT' END),
categories AS (
    SELECT document_no, name, restaurant_type, member.key AS category, member.value AS dishes, member.type
    FROM documents, json_each(menu) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY document_no, member.key)),
entries AS (
    SELECT name AS restaurant_name, restaurant_type, category, member.key AS dish,
           CASE WHEN regexp_full_match(member.value ->> '$', '\d{{1,10}}(\.\d\d?)?')
                THEN (member.value ->> '$')::DECIMAL(12,2) END AS price
    FROM (FROM categories WHERE type = 'OBJECT'), json_each(dishes) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY document_no, category, member.key)),
pizzas AS (FROM entries WHERE restaurant_type = 'pizzeria' AND category = 'Пицца')"""

_DISTRICTS = f"""{WAREHOUSE_TABLES},
numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM districts),
polygons AS (SELECT row_no, generate_subscripts(district_geom, 1) AS polygon_no, unnest(district_geom) AS rings
             FROM numbered),
edges AS (
    SELECT row_no, polygon_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (SELECT row_no, polygon_no, unnest(rings) AS ring FROM polygons)),
sides AS (
    SELECT *, (b.lon - a.lon) * (latitude - a.lat) - (b.lat - a.lat) * (longitude - a.lon) AS side
    FROM edges JOIN restaurants ON latitude BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)),
inside AS (
    SELECT DISTINCT row_no, name FROM sides GROUP BY row_no, polygon_no, name
    HAVING count_if((a.lat > latitude) <> (b.lat > latitude) AND (side > 0) = (b.lat > a.lat)) % 2 = 1
       AND NOT bool_or(side = 0 AND longitude BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon))),
counts AS (
    SELECT district_name, count(name) AS restaurant_count
    FROM numbered LEFT JOIN inside USING (row_no) GROUP BY ALL)"""

RESTAURANTS = f"WITH {WAREHOUSE_TABLES} FROM restaurants"

MANAGERS = f"WITH {WAREHOUSE_TABLES} SELECT manager_uuid, manager AS name, manager_phone AS phone FROM managers"

MANAGER_TENURES = f"""
WITH {WAREHOUSE_TABLES}
SELECT restaurant_uuid, manager_uuid, name AS restaurant_name, manager AS manager_name, manager_phone,
       start_date, end_date
FROM tenures"""

SALES = f"""
WITH {WAREHOUSE_TABLES}
SELECT date, restaurant_uuid, name AS restaurant_name, avg_check, n_reports FROM sales"""

RESTAURANT_MENUS = f"""
WITH {_MENUS}
SELECT r.name, r.restaurant_type, coalesce(list(menu ORDER BY menu) FILTER (menu IS NOT NULL), []) AS menu,
       count(menu)::INTEGER AS n_menus
FROM restaurants r LEFT JOIN documents USING (name) GROUP BY ALL"""

RESTAURANT_SUMMARY = f"""
WITH {_MENUS}
SELECT r.name, r.restaurant_uuid, r.restaurant_type,
       (SELECT count(*) FROM documents d WHERE d.name = r.name) AS n_menus,
       (SELECT count(*) FROM tenures t WHERE t.name = r.name) AS n_managers,
       count(date) AS n_sales, min(date) AS first_date, max(date) AS last_date,
       sum(avg_check)::DECIMAL(22,2) AS check_total
FROM restaurants r LEFT JOIN sales USING (name) GROUP BY r.name, r.restaurant_uuid, r.restaurant_type"""

TOP_RESTAURANTS_BY_AVG_CHECK = f"""
WITH {WAREHOUSE_TABLES},
means AS (
    SELECT name, restaurant_type, {_MEAN_CHECK} AS shown,
           (sum(avg_check) * 100)::HUGEINT * 1000000000000000 // nullif(count(avg_check), 0) AS exact
    FROM sales GROUP BY ALL)
SELECT name AS restaurant_name, restaurant_type,
       row_number() OVER (PARTITION BY restaurant_type ORDER BY exact DESC NULLS FIRST, name)::INTEGER AS place,
       shown AS avg_check
FROM means QUALIFY place <= 3 ORDER BY list_position({_TYPES}, restaurant_type), place"""

YEARLY_AVG_CHECK_CHANGES = f"""
WITH {WAREHOUSE_TABLES},
years AS (
    SELECT year(date)::INTEGER AS year, name AS restaurant_name, restaurant_type, {_MEAN_CHECK} AS avg_check
    FROM sales WHERE year(date) <> 2023 GROUP BY ALL),
paired AS (
    SELECT *, lag(avg_check) OVER (PARTITION BY restaurant_name ORDER BY year) AS prev_year_avg_check FROM years)
SELECT *, {ratio("100 * (avg_check - prev_year_avg_check)", "prev_year_avg_check", "DECIMAL(18,2)")}
       AS avg_check_change_percentage
FROM paired ORDER BY restaurant_name, year"""

MANAGER_TURNOVER = f"""
WITH {WAREHOUSE_TABLES}
SELECT name AS restaurant_name, count(*) AS manager_changes
FROM tenures GROUP BY ALL ORDER BY manager_changes DESC, name LIMIT 3"""

MANAGER_STINTS = """
WITH days AS (
    FROM raw_sales WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL
                     AND manager IS NOT NULL AND manager_phone IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cafe_name, report_date ORDER BY manager, manager_phone) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY cafe_name ORDER BY report_date)
            - row_number() OVER (PARTITION BY cafe_name, manager, manager_phone ORDER BY report_date) AS island
    FROM days)
SELECT cafe_name, row_number() OVER (PARTITION BY cafe_name ORDER BY min(report_date))::INTEGER AS stint_no,
       manager, manager_phone, min(report_date) AS start_date, max(report_date) AS end_date, count(*) AS n_days
FROM islands GROUP BY cafe_name, manager, manager_phone, island"""

AVG_CHECK_TRENDS = f"""
WITH {WAREHOUSE_TABLES}
SELECT name AS restaurant_name, count(*) AS n_days,
       365 * regr_slope(avg_check, date - DATE '2024-12-31') AS yearly_change,
       regr_intercept(avg_check, date - DATE '2024-12-31') AS forecast_check
FROM sales WHERE avg_check IS NOT NULL GROUP BY ALL HAVING n_days >= 2"""

MENU_ENTRIES = f"WITH {_MENUS} FROM entries"

LARGEST_PIZZA_MENUS = f"""
WITH {_MENUS}
SELECT restaurant_name, count(*) AS pizza_count FROM pizzas GROUP BY restaurant_name
QUALIFY pizza_count = max(pizza_count) OVER ()"""

PRICIEST_PIZZAS = f"""
WITH {_MENUS}
SELECT restaurant_name, category AS dish_type, dish AS pizza_name, price FROM pizzas
QUALIFY row_number() OVER (PARTITION BY restaurant_name ORDER BY price DESC NULLS FIRST, dish) = 1
ORDER BY restaurant_name"""

DISTRICT_COUNTS = f"WITH {_DISTRICTS} FROM counts"

DISTRICT_EXTREMES = f"""
WITH {_DISTRICTS}
FROM counts QUALIFY restaurant_count IN (min(restaurant_count) OVER (), max(restaurant_count) OVER ())
ORDER BY restaurant_count DESC"""

DISTRICT_YEARLY_CHECKS = f"""
WITH {_DISTRICTS}
SELECT district_name, year(date)::INTEGER AS year, count(DISTINCT name) AS n_restaurants, count(*) AS n_sales,
       {_MEAN_CHECK} AS avg_check
FROM (SELECT DISTINCT district_name, name FROM inside JOIN numbered USING (row_no)) JOIN sales USING (name)
WHERE district_name IS NOT NULL AND year(date) <> 2023 GROUP BY ALL"""
