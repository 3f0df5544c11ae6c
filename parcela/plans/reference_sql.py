"""Reference SQL (DuckDB dialect) stating what the report and audit jobs return.

Each constant is a standalone query over the input tables registered as
views under their own names.  The spatial lookups are written as plain ray
casting over the zone layers' coordinates, independently of the Spark grid
index, so the tests compare two different routes to the same answer.
"""

from __future__ import annotations

# Silver orders: one landed row per order_id (NULL ids one group), the first
# delivered, with the date text sliced into day, month, year and time.
_SILVER = """
silver_winner AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id
            ORDER BY landed_at ASC NULLS LAST, "date" ASC NULLS LAST, latitude ASC NULLS LAST,
                     longitude ASC NULLS LAST, customer_id ASC NULLS LAST, employee_id ASC NULLS LAST,
                     quantity_products ASC NULLS LAST) AS rn
        FROM landed_orders)
    WHERE rn = 1
),
silver AS (
    SELECT *,
           row_number() OVER (ORDER BY order_id NULLS FIRST) AS rid,
           substr(split_part("date", ' ', 1), 9, 2) AS day,
           substr(split_part("date", ' ', 1), 6, 2) AS month,
           substr(split_part("date", ' ', 1), 1, 4) AS year,
           CASE WHEN strpos("date", ' ') > 0 THEN split_part("date", ' ', 2) END AS time
    FROM silver_winner
)"""

# District layer edges, from the WKT of each WKB polygon (x = lon, y = lat).
_DISTRICT_EDGES = r"""
dz_rings AS (
    SELECT feature_index AS zone_order, identificacion AS label,
           unnest(regexp_extract_all(ST_AsText(geometry), '\(([^()]*)\)', 1)) AS ring
    FROM district_zones
),
dz_pts AS (
    SELECT zone_order, label,
           list_transform(string_split(ring, ','),
                          lambda p: list_transform(string_split(trim(p), ' '), lambda v: CAST(v AS DOUBLE))) AS pts
    FROM dz_rings
),
dz_edges AS (
    SELECT zone_order, label, pts[i][1] AS x1, pts[i][2] AS y1, pts[i + 1][1] AS x2, pts[i + 1][2] AS y2
    FROM (SELECT zone_order, label, pts, unnest(range(1, len(pts))) AS i FROM dz_pts)
)"""

# Postal layer edges: GeoJSON Polygon/MultiPolygon in Web Mercator metres,
# each vertex converted to degrees.
_POSTAL_EDGES = """
pz_polys AS (
    SELECT feature_index AS zone_order, codigo_postal AS label,
           CASE json_extract_string(geometry, '$.type')
               WHEN 'Polygon' THEN [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
           END AS polys
    FROM postal_zones
),
pz_rings AS (SELECT zone_order, label, unnest(flatten(polys)) AS ring FROM pz_polys),
pz_pts AS (
    SELECT zone_order, label,
           list_transform(ring, lambda p: [p[1] / 6378137.0 * (180.0 / pi()),
                                      (2.0 * atan(exp(p[2] / 6378137.0)) - pi() / 2.0) * (180.0 / pi())]) AS pts
    FROM pz_rings
),
pz_edges AS (
    SELECT zone_order, label, pts[i][1] AS x1, pts[i][2] AS y1, pts[i + 1][1] AS x2, pts[i + 1][2] AS y2
    FROM (SELECT zone_order, label, pts, unnest(range(1, len(pts))) AS i FROM pz_pts)
)"""


def _inside(points: str, edges: str, name: str) -> str:
    """CTE ``name``: (rid, zone_order, label) for every zone strictly containing a point."""
    return f"""
{name}_hits AS (
    SELECT p.rid, e.zone_order, e.label,
           bool_or((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1) = 0
                   AND p.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)) AS on_edge,
           sum(CASE WHEN (e.y1 > p.y) <> (e.y2 > p.y)
                     AND (((e.x2 - e.x1) * (p.y - e.y1) - (e.y2 - e.y1) * (p.x - e.x1)) > 0) = (e.y2 > e.y1)
                    THEN 1 ELSE 0 END) AS crossings
    FROM {points} p
    JOIN {edges} e ON p.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AND p.x <= greatest(e.x1, e.x2)
    GROUP BY p.rid, e.zone_order, e.label
),
{name} AS (SELECT rid, zone_order, label FROM {name}_hits WHERE NOT on_edge AND crossings % 2 = 1),
{name}_first AS (
    SELECT i.rid, i.zone_order, i.label
    FROM {name} i JOIN (SELECT rid, min(zone_order) AS zone_order FROM {name} GROUP BY rid) m
      ON i.rid = m.rid AND i.zone_order = m.zone_order
)"""


_SILVER_POINTS = """
silver_pts AS (
    SELECT rid, CAST(longitude AS DOUBLE) AS x, CAST(latitude AS DOUBLE) AS y
    FROM silver WHERE isfinite(latitude) AND isfinite(longitude)
)"""

# Silver orders with comuna, codigo_postal and the first district's zone_order.
_SILVER_ZONED = (
    "WITH "
    + _SILVER
    + ","
    + _DISTRICT_EDGES
    + ","
    + _POSTAL_EDGES
    + ","
    + _SILVER_POINTS
    + ","
    + _inside("silver_pts", "dz_edges", "dz_in")
    + ","
    + _inside("silver_pts", "pz_edges", "pz_in")
    + """,
silver_zoned AS (
    SELECT s.*, d.label AS comuna, d.zone_order AS district_order, z.label AS codigo_postal
    FROM silver s
    LEFT JOIN dz_in_first d ON s.rid = d.rid
    LEFT JOIN pz_in_first z ON s.rid = z.rid
)
"""
)

_PLAIN = "WITH " + _SILVER + "\n"
_IN_YEARS = "year BETWEEN '2023' AND '2024'"
_VALID_DATE = (
    """(regexp_full_match("date", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"""
    """ AND try_strptime("date", '%Y-%m-%d %H:%M:%S') IS NOT NULL)"""
)

# Timestamps are returned as naive UTC values, as Spark returns them.
_UTC = "CAST(timezone('UTC', {c}) AS TIMESTAMP)"

DEDUPE_ORDERS_SQL = (
    _PLAIN
    + "SELECT latitude, longitude, \"date\", customer_id, employee_id, quantity_products, order_id, "
    + _UTC.format(c="landed_at")
    + " AS landed_at FROM silver"
)

SPLIT_ORDER_DATE_SQL = """
SELECT order_id, "date",
       substr(split_part("date", ' ', 1), 9, 2) AS day,
       substr(split_part("date", ' ', 1), 6, 2) AS month,
       substr(split_part("date", ' ', 1), 1, 4) AS year,
       CASE WHEN strpos("date", ' ') > 0 THEN split_part("date", ' ', 2) END AS time
FROM landed_orders
"""

_LANDED_POINTS = """
landed AS (
    SELECT *, row_number() OVER (ORDER BY order_id, landed_at, "date", latitude, longitude, customer_id,
                                          employee_id, quantity_products) AS rid
    FROM landed_orders
),
landed_pts AS (
    SELECT rid, CAST(longitude AS DOUBLE) AS x, CAST(latitude AS DOUBLE) AS y
    FROM landed WHERE isfinite(latitude) AND isfinite(longitude)
)"""

ASSIGN_DISTRICT_SQL = (
    "WITH "
    + _LANDED_POINTS
    + ","
    + _DISTRICT_EDGES
    + ","
    + _inside("landed_pts", "dz_edges", "dz_in")
    + """
SELECT l.order_id, l.latitude, l.longitude, d.label AS comuna
FROM landed l LEFT JOIN dz_in_first d ON l.rid = d.rid
"""
)

ASSIGN_POSTAL_CODE_SQL = (
    "WITH "
    + _LANDED_POINTS
    + ","
    + _POSTAL_EDGES
    + ","
    + _inside("landed_pts", "pz_edges", "pz_in")
    + """
SELECT l.order_id, l.latitude, l.longitude, z.label AS codigo_postal
FROM landed l LEFT JOIN pz_in_first z ON l.rid = z.rid
"""
)

BUILD_SILVER_SQL = (
    _SILVER_ZONED
    + """SELECT latitude, longitude, customer_id, employee_id, quantity_products, order_id,
       day, month, year, time, comuna, codigo_postal
FROM silver_zoned"""
)

BRONZE_LISTING_SQL = (
    "SELECT latitude, longitude, \"date\", customer_id, employee_id, quantity_products, order_id, "
    + _UTC.format(c="landed_at")
    + " AS landed_at FROM landed_orders"
)
LOAD_CUSTOMER_DIMENSION_SQL = "SELECT customer_id, name, phone, address FROM customers"
LOAD_EMPLOYEE_DIMENSION_SQL = "SELECT employee_id, comission FROM employees"

DELIVERY_LISTING_SQL = (
    _SILVER_ZONED
    + """SELECT s.order_id AS Numero_de_orden, s.quantity_products AS Cantidad_de_productos,
       c.name AS Nombre_cliente, c.phone AS Telefono_cliente, c.address AS Direccion_cliente,
       s.comuna AS Comuna, s.codigo_postal AS Codigo_postal
FROM silver_zoned s JOIN (SELECT DISTINCT customer_id, name, phone, address FROM customers) c
  ON s.customer_id = c.customer_id"""
)

ORDER_COMMISSIONS_SQL = (
    _PLAIN
    + """SELECT s.employee_id, CAST(s.quantity_products AS DOUBLE) * e.comission AS final_commission
FROM silver s JOIN (SELECT DISTINCT employee_id, comission FROM employees) e ON s.employee_id = e.employee_id
ORDER BY final_commission DESC NULLS LAST"""
)

UNITS_BY_CUSTOMER_SQL = (
    _PLAIN
    + f"""SELECT customer_id, CAST(sum(quantity_products) AS BIGINT) AS total_quantity_products
FROM silver WHERE {_IN_YEARS}
GROUP BY customer_id ORDER BY total_quantity_products DESC NULLS LAST"""
)

UNITS_BY_EMPLOYEE_YEAR_SQL = (
    _PLAIN
    + f"""SELECT employee_id, CAST(year AS INTEGER) AS sale_year,
       CAST(sum(quantity_products) AS BIGINT) AS total_quantity_products_sells
FROM silver WHERE {_IN_YEARS}
GROUP BY employee_id, sale_year ORDER BY employee_id ASC NULLS FIRST, sale_year"""
)

UNITS_BY_DISTRICT_SQL = (
    _SILVER_ZONED
    + f"""SELECT comuna AS Comuna, CAST(sum(quantity_products) AS BIGINT) AS total_quantity_products_sells
FROM silver_zoned WHERE {_IN_YEARS}
GROUP BY comuna ORDER BY total_quantity_products_sells DESC NULLS LAST"""
)

CUSTOMERS_BY_DISTRICT_SQL = (
    _SILVER_ZONED
    + f"""SELECT comuna AS Comuna, count(DISTINCT customer_id) AS num_customers
FROM silver_zoned WHERE {_IN_YEARS}
GROUP BY comuna ORDER BY num_customers DESC"""
)

REFRESH_GOLD_REPORTS_SQL = (
    _SILVER_ZONED
    + f"""SELECT 'order_commissions' AS report,
       (SELECT count(*) FROM silver s JOIN (SELECT DISTINCT employee_id, comission FROM employees) e
          ON s.employee_id = e.employee_id) AS row_count
UNION ALL SELECT 'units_by_customer', (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM silver WHERE {_IN_YEARS}))
UNION ALL SELECT 'units_by_employee_year',
       (SELECT count(*) FROM (SELECT DISTINCT employee_id, year FROM silver WHERE {_IN_YEARS}))
UNION ALL SELECT 'units_by_district', (SELECT count(*) FROM (SELECT DISTINCT comuna FROM silver_zoned WHERE {_IN_YEARS}))
UNION ALL SELECT 'customers_by_district', (SELECT count(*) FROM (SELECT DISTINCT comuna FROM silver_zoned WHERE {_IN_YEARS}))"""
)

TOP_CUSTOMERS_BY_UNITS_SQL = (
    _PLAIN
    + f"""SELECT CAST(row_number() OVER (ORDER BY total_quantity_products DESC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
       customer_id, total_quantity_products
FROM (SELECT customer_id, CAST(sum(quantity_products) AS BIGINT) AS total_quantity_products
      FROM silver WHERE {_IN_YEARS} GROUP BY customer_id)
ORDER BY rank LIMIT 20"""
)

UNITS_BY_DISTRICT_NAMED_SQL = (
    _SILVER_ZONED
    + f"""SELECT u.Comuna, n.nombre, u.total_quantity_products_sells
FROM (SELECT comuna AS Comuna, CAST(sum(quantity_products) AS BIGINT) AS total_quantity_products_sells
      FROM silver_zoned WHERE {_IN_YEARS} GROUP BY comuna) u
LEFT JOIN (SELECT identificacion, min(nombre) AS nombre FROM district_names
           WHERE identificacion IS NOT NULL GROUP BY identificacion) n
  ON u.Comuna = n.identificacion
ORDER BY total_quantity_products_sells DESC NULLS LAST"""
)

COMMISSION_BY_EMPLOYEE_SQL = (
    _PLAIN
    + """SELECT s.employee_id, count(*) AS orders,
       sum(CAST(s.quantity_products AS DOUBLE) * e.comission) AS total_commission
FROM silver s JOIN (SELECT DISTINCT employee_id, comission FROM employees) e ON s.employee_id = e.employee_id
GROUP BY s.employee_id ORDER BY total_commission DESC NULLS LAST"""
)

ORDERS_BY_CUSTOMER_SQL = (
    _PLAIN
    + f"""SELECT customer_id, count(*) AS orders, CAST(sum(quantity_products) AS BIGINT) AS units
FROM silver WHERE {_IN_YEARS} GROUP BY customer_id ORDER BY orders DESC"""
)

TOP_EMPLOYEES_BY_UNITS_SQL = (
    _PLAIN
    + f"""SELECT CAST(row_number() OVER (ORDER BY total_units DESC, employee_id ASC) AS INTEGER) AS rank,
       employee_id, total_units
FROM (SELECT employee_id, CAST(coalesce(sum(quantity_products), 0) AS BIGINT) AS total_units
      FROM silver WHERE {_IN_YEARS} AND employee_id IS NOT NULL GROUP BY employee_id)
ORDER BY rank LIMIT 10"""
)

UNITS_BY_POSTAL_CODE_SQL = (
    _SILVER_ZONED
    + f"""SELECT codigo_postal, count(*) AS orders, CAST(sum(quantity_products) AS BIGINT) AS units
FROM silver_zoned WHERE {_IN_YEARS} GROUP BY codigo_postal ORDER BY units DESC NULLS LAST"""
)

UNITS_BY_DISTRICT_MONTH_SQL = (
    _SILVER_ZONED
    + """SELECT comuna AS Comuna, year, month, count(*) AS orders, CAST(sum(quantity_products) AS BIGINT) AS units
FROM silver_zoned GROUP BY comuna, year, month"""
)

DISTRICT_POSTAL_CROSSTAB_SQL = (
    _SILVER_ZONED
    + """SELECT comuna AS Comuna, codigo_postal, count(*) AS orders
FROM silver_zoned GROUP BY comuna, codigo_postal"""
)

UNASSIGNED_ORDERS_SUMMARY_SQL = (
    _SILVER_ZONED
    + """, reasons AS (
    SELECT CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_coordinates'
                WHEN NOT isfinite(latitude) OR NOT isfinite(longitude) THEN 'non_finite'
                WHEN district_order IS NOT NULL THEN 'unlabelled_zone'
                ELSE 'outside' END AS reason
    FROM silver_zoned WHERE comuna IS NULL
)
SELECT r.reason, count(x.reason) AS orders
FROM (VALUES ('no_coordinates'), ('non_finite'), ('unlabelled_zone'), ('outside')) r(reason)
LEFT JOIN reasons x ON x.reason = r.reason
GROUP BY r.reason"""
)

ORPHAN_ORDERS_SQL = (
    _PLAIN
    + """SELECT order_id, customer_id, employee_id, customer_known, employee_known FROM (
    SELECT s.order_id, s.customer_id, s.employee_id,
           s.customer_id IS NOT NULL AND s.customer_id IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) AS customer_known,
           s.employee_id IS NOT NULL AND s.employee_id IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL) AS employee_known
    FROM silver s)
WHERE NOT customer_known OR NOT employee_known"""
)

DUPLICATE_ORDER_AUDIT_SQL = """
SELECT order_id, count(*) AS landed_rows,
       count(DISTINCT (latitude, longitude, "date", customer_id, employee_id, quantity_products, landed_at)) AS distinct_rows,
       count(DISTINCT (latitude, longitude, "date", customer_id, employee_id, quantity_products)) AS distinct_events
FROM landed_orders GROUP BY order_id HAVING count(*) > 1
"""

CUSTOMER_DISTRICT_SPREAD_SQL = (
    _SILVER_ZONED
    + """SELECT customer_id, count(*) AS orders, count(DISTINCT comuna) AS districts
FROM silver_zoned WHERE customer_id IS NOT NULL GROUP BY customer_id"""
)

UNITS_BY_HOUR_SQL = (
    _PLAIN
    + f"""SELECT substr(time, 1, 2) AS hour, count(*) AS orders, CAST(sum(quantity_products) AS BIGINT) AS units
FROM silver WHERE {_IN_YEARS} GROUP BY hour"""
)

CUSTOMER_ORDER_SPAN_SQL = (
    _PLAIN
    + f"""SELECT customer_id, count(*) AS orders,
       min(CASE WHEN {_VALID_DATE} THEN "date" END) AS first_date,
       max(CASE WHEN {_VALID_DATE} THEN "date" END) AS last_date
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id"""
)

EMPLOYEE_DISTRICT_COVERAGE_SQL = (
    _SILVER_ZONED
    + """SELECT employee_id, count(*) AS orders, count(DISTINCT comuna) AS districts,
       CAST(sum(quantity_products) AS BIGINT) AS units
FROM silver_zoned WHERE employee_id IS NOT NULL GROUP BY employee_id"""
)

LANDED_QUALITY_SUMMARY_SQL = f"""
WITH flags AS (
    SELECT order_id IS NULL AS null_order_id,
           latitude IS NULL OR longitude IS NULL AS null_coordinates,
           coalesce(NOT isfinite(latitude), false) OR coalesce(NOT isfinite(longitude), false) AS non_finite_coordinates,
           "date" IS NULL OR NOT coalesce({_VALID_DATE}, false) AS bad_date,
           quantity_products IS NULL OR quantity_products < 1 OR quantity_products > 100 AS quantity_out_of_range,
           customer_id IS NULL AS null_customer,
           employee_id IS NULL AS null_employee,
           order_id IS NOT NULL AND count(*) OVER (PARTITION BY order_id) > 1 AS repeated_order_id
    FROM landed_orders
)
SELECT 'null_order_id' AS "check", count(*) FILTER (WHERE null_order_id) AS "rows" FROM flags
UNION ALL SELECT 'null_coordinates', count(*) FILTER (WHERE null_coordinates) FROM flags
UNION ALL SELECT 'non_finite_coordinates', count(*) FILTER (WHERE non_finite_coordinates) FROM flags
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE bad_date) FROM flags
UNION ALL SELECT 'quantity_out_of_range', count(*) FILTER (WHERE quantity_out_of_range) FROM flags
UNION ALL SELECT 'null_customer', count(*) FILTER (WHERE null_customer) FROM flags
UNION ALL SELECT 'null_employee', count(*) FILTER (WHERE null_employee) FROM flags
UNION ALL SELECT 'repeated_order_id', count(*) FILTER (WHERE repeated_order_id) FROM flags
"""

POSTAL_OVERLAP_ORDERS_SQL = (
    "WITH "
    + _SILVER
    + ","
    + _POSTAL_EDGES
    + ","
    + _SILVER_POINTS
    + ","
    + _inside("silver_pts", "pz_edges", "pz_in")
    + """
SELECT s.order_id, count(*) AS zones, min(p.zone_order) AS first_zone
FROM silver s JOIN pz_in p ON s.rid = p.rid
GROUP BY s.rid, s.order_id HAVING count(*) >= 2"""
)

ARRIVAL_LAG_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, count(*) AS "rows",
       count(*) FILTER (WHERE {_VALID_DATE}) AS dated_rows,
       min(CASE WHEN {_VALID_DATE} THEN "date" END) AS oldest_event,
       max(CASE WHEN {_VALID_DATE} THEN "date" END) AS newest_event
FROM landed_orders GROUP BY landing_day
"""

DIMENSION_DUPLICATE_AUDIT_SQL = """
SELECT 'customers' AS dimension, customer_id AS id, count(*) AS "rows",
       count(DISTINCT (customer_id, name, phone, address)) AS distinct_rows
FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'employees', employee_id, count(*), count(DISTINCT (employee_id, comission))
FROM employees GROUP BY employee_id HAVING count(*) > 1
"""

INACTIVE_CUSTOMERS_SQL = (
    _PLAIN
    + f"""SELECT c.customer_id, count(s.rid) AS orders
FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL) c
LEFT JOIN silver s ON s.customer_id = c.customer_id
WHERE c.customer_id NOT IN (SELECT customer_id FROM silver WHERE {_IN_YEARS} AND customer_id IS NOT NULL)
GROUP BY c.customer_id"""
)

ORDERS_IN_DISTRICT_SQL = (
    "WITH "
    + _SILVER
    + ","
    + _DISTRICT_EDGES
    + ","
    + _SILVER_POINTS
    + ","
    + _inside("silver_pts", "dz_edges", "dz_in")
    + """
SELECT order_id, latitude, longitude FROM silver
WHERE rid IN (SELECT rid FROM dz_in WHERE label = 'SECTOR 8')"""
)

FEED_RATE_BY_MINUTE_SQL = """
WITH chunks AS (
    SELECT connection_id, seq, min(received_at) AS received_at, any_value(chunk) AS chunk
    FROM order_feed GROUP BY connection_id, seq
)
SELECT CAST(date_trunc('minute', timezone('UTC', received_at)) AS TIMESTAMP) AS window_start,
       count(*) AS chunks, CAST(sum(length(chunk)) AS BIGINT) AS characters
FROM chunks GROUP BY window_start
"""

DISTRICT_UNIT_SHARE_SQL = (
    _SILVER_ZONED
    + f""", per AS (
    SELECT year, comuna AS Comuna, CAST(coalesce(sum(quantity_products), 0) AS BIGINT) AS units
    FROM silver_zoned WHERE {_IN_YEARS} GROUP BY year, comuna
)
SELECT year, Comuna, units,
       CASE WHEN sum(units) OVER (PARTITION BY year) <> 0
            THEN units / sum(units) OVER (PARTITION BY year) END AS share
FROM per"""
)

COMMISSION_BY_DISTRICT_YEAR_SQL = (
    _SILVER_ZONED
    + f"""SELECT s.year, s.comuna AS Comuna, count(*) AS orders,
       sum(CAST(s.quantity_products AS DOUBLE) * e.comission) AS total_commission
FROM silver_zoned s JOIN (SELECT DISTINCT employee_id, comission FROM employees) e ON s.employee_id = e.employee_id
WHERE s.{_IN_YEARS} GROUP BY s.year, s.comuna"""
)

UNITS_BY_CUSTOMER_YEAR_SQL = (
    _PLAIN
    + """SELECT customer_id, year, count(*) AS orders, CAST(sum(quantity_products) AS BIGINT) AS units
FROM silver GROUP BY customer_id, year"""
)

NEW_CUSTOMERS_BY_MONTH_SQL = (
    _PLAIN
    + f"""SELECT substr(first_order, 1, 7) AS month, count(*) AS new_customers
FROM (SELECT customer_id, min(CASE WHEN {_VALID_DATE} THEN "date" END) AS first_order
      FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id)
WHERE first_order IS NOT NULL GROUP BY month"""
)

EMPLOYEE_YEAR_OVER_YEAR_SQL = (
    _PLAIN
    + """SELECT employee_id, units_2023, units_2024, units_2024 - units_2023 AS change FROM (
    SELECT employee_id,
           CAST(coalesce(sum(quantity_products) FILTER (WHERE year = '2023'), 0) AS BIGINT) AS units_2023,
           CAST(coalesce(sum(quantity_products) FILTER (WHERE year = '2024'), 0) AS BIGINT) AS units_2024
    FROM silver WHERE year IN ('2023', '2024') AND employee_id IS NOT NULL GROUP BY employee_id)"""
)

CUSTOMER_ORDER_HISTORY_SQL = (
    _SILVER_ZONED
    + """SELECT order_id, "date", quantity_products, comuna AS Comuna FROM silver_zoned WHERE customer_id = 1000"""
)

ORDER_CORRECTIONS_SQL = """
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id
               ORDER BY landed_at ASC NULLS LAST, "date" ASC NULLS LAST, latitude ASC NULLS LAST,
                        longitude ASC NULLS LAST, customer_id ASC NULLS LAST, employee_id ASC NULLS LAST,
                        quantity_products ASC NULLS LAST) AS first_rank,
           row_number() OVER (PARTITION BY order_id
               ORDER BY landed_at DESC NULLS LAST, "date" DESC NULLS LAST, latitude DESC NULLS LAST,
                        longitude DESC NULLS LAST, customer_id DESC NULLS LAST, employee_id DESC NULLS LAST,
                        quantity_products DESC NULLS LAST) AS latest_rank
    FROM landed_orders WHERE order_id IS NOT NULL
),
counts AS (
    SELECT order_id, count(*) AS landed_rows,
           count(DISTINCT (latitude, longitude, "date", customer_id, employee_id, quantity_products)) AS distinct_events
    FROM landed_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT c.order_id, c.landed_rows, c.distinct_events,
       CAST(timezone('UTC', f.landed_at) AS TIMESTAMP) AS winner_landed_at,
       CAST(timezone('UTC', l.landed_at) AS TIMESTAMP) AS latest_landed_at,
       f."date" AS winner_date, l."date" AS latest_date,
       f.quantity_products AS winner_quantity, l.quantity_products AS latest_quantity
FROM counts c
JOIN ranked f ON f.order_id = c.order_id AND f.first_rank = 1
JOIN ranked l ON l.order_id = c.order_id AND l.latest_rank = 1
WHERE c.distinct_events > 1
"""

# Shape counts and bounding box of each district feature, from its WKT.
READ_DISTRICT_LAYER_SQL = r"""
WITH z AS (
    SELECT feature_index AS zone_order, identificacion AS label, ST_AsText(geometry) AS wkt FROM district_zones
),
r AS (
    SELECT zone_order, unnest(regexp_extract_all(wkt, '\(([^()]*)\)', 1)) AS ring FROM z
),
c AS (
    SELECT zone_order,
           CAST(string_split(trim(pt), ' ')[1] AS DOUBLE) AS x,
           CAST(string_split(trim(pt), ' ')[2] AS DOUBLE) AS y
    FROM (SELECT zone_order, unnest(string_split(ring, ',')) AS pt FROM r)
)
SELECT z.zone_order, z.label,
       CAST(len(regexp_extract_all(z.wkt, '\(\(')) AS INTEGER) AS parts,
       CAST(len(regexp_extract_all(z.wkt, '\(([^()]*)\)', 1)) AS INTEGER) AS rings,
       CAST((SELECT count(*) FROM c WHERE c.zone_order = z.zone_order) AS INTEGER) AS vertices,
       (SELECT min(x) FROM c WHERE c.zone_order = z.zone_order) AS min_lon,
       (SELECT min(y) FROM c WHERE c.zone_order = z.zone_order) AS min_lat,
       (SELECT max(x) FROM c WHERE c.zone_order = z.zone_order) AS max_lon,
       (SELECT max(y) FROM c WHERE c.zone_order = z.zone_order) AS max_lat
FROM z
"""

# Defect checks of both layers on their stored positions.
ZONE_LAYER_VALIDATION_SQL = r"""
WITH dz AS (
    SELECT feature_index AS zone_order, identificacion AS label,
           list_transform(regexp_extract_all(ST_AsText(geometry), '\(([^()]*)\)', 1),
                          lambda ring: list_transform(string_split(ring, ','), lambda p: trim(p))) AS rings
    FROM district_zones
),
pz AS (
    SELECT feature_index AS zone_order, codigo_postal AS label,
           CASE json_extract_string(geometry, '$.type')
               WHEN 'Polygon' THEN CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])
               WHEN 'MultiPolygon' THEN flatten(CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]))
           END AS rings
    FROM postal_zones
),
layers AS (
    SELECT 'district' AS layer, zone_order, label,
           list_bool_and(list_transform(rings, lambda r: len(r) > 0 AND r[1] = r[len(r)])) AS closed,
           list_min(list_transform(rings, lambda r: len(r))) AS min_ring_points
    FROM dz
    UNION ALL
    SELECT 'postal', zone_order, label,
           list_bool_and(list_transform(rings, lambda r: len(r) > 0 AND r[1] = r[len(r)])),
           list_min(list_transform(rings, lambda r: len(r)))
    FROM pz
)
SELECT layer, zone_order, coalesce(closed, false) AS closed, CAST(min_ring_points AS INTEGER) AS min_ring_points,
       label IS NOT NULL AND trim(regexp_replace(label, '\s', ' ', 'g')) <> '' AS labelled,
       label IS NOT NULL AND count(*) OVER (PARTITION BY layer, label) > 1 AS duplicate_label
FROM layers
"""

DISTRICT_MONTH_SHARE_SQL = (
    _SILVER_ZONED
    + """SELECT comuna AS Comuna, year, month, units, units / nullif(sum(units) OVER (PARTITION BY year, month), 0) AS share FROM (
    SELECT comuna, year, month, CAST(sum(quantity_products) AS BIGINT) AS units FROM silver_zoned GROUP BY comuna, year, month)"""
)

CUSTOMER_RETENTION_SQL = (
    _PLAIN
    + f""", active AS (
    SELECT DISTINCT customer_id, date_trunc('month', strptime("date", '%Y-%m-%d %H:%M:%S')) AS month
    FROM silver WHERE customer_id IS NOT NULL AND {_VALID_DATE}),
cohorts AS (SELECT customer_id, min(month) AS cohort FROM active GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM cohorts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS customers, count(*) / any_value(size) AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""
)

ORDER_HEAT_TILES_SQL = (
    _PLAIN
    + """, points AS (
    SELECT CAST(longitude AS DOUBLE) AS lon, radians(CAST(latitude AS DOUBLE)) AS phi, quantity_products FROM silver
    WHERE longitude >= -180 AND longitude < 180 AND latitude > -85.05 AND latitude < 85.05)
SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor(2 ** zoom * (lon + 180) / 360) AS INTEGER) AS tile_x,
       CAST(floor(2 ** zoom * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2) AS INTEGER) AS tile_y,
       count(*) AS orders, CAST(sum(quantity_products) AS BIGINT) AS units
FROM points, range(10, 17) AS zooms(zoom) GROUP BY ALL"""
)

COMPACT_BRONZE_LAYER_SQL = """SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_day, count(*) AS row_count, 1 AS files
FROM landed_orders GROUP BY landing_day"""

REFRESH_SILVER_BY_YEAR_SQL = (
    _PLAIN
    + """, known AS (SELECT DISTINCT order_id FROM landed_orders WHERE landed_at < TIMESTAMPTZ '2024-12-01 00:00:00+00')
SELECT year, count(*) AS orders,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.order_id IS NOT DISTINCT FROM silver.order_id)) AS added,
       added > 0 AS replaced
FROM silver GROUP BY year"""
)

RESTATED_UNITS_BY_MONTH_SQL = (
    "WITH as_ofs AS (SELECT DISTINCT strftime(timezone('UTC', landed_at), '%Y-%m') AS as_of FROM landed_orders),"
    + """
known AS (
    SELECT a.as_of, l.*, row_number() OVER (
        PARTITION BY a.as_of, order_id
        ORDER BY landed_at, "date" NULLS LAST, latitude NULLS LAST, longitude NULLS LAST, customer_id NULLS LAST,
                 employee_id NULLS LAST, quantity_products NULLS LAST) AS rn
    FROM as_ofs a JOIN landed_orders l ON strftime(timezone('UTC', landed_at), '%Y-%m') <= a.as_of
),
months AS (
    SELECT as_of, substr("date", 1, 7) AS month, count(*) AS orders, CAST(coalesce(sum(quantity_products), 0) AS BIGINT) AS units
    FROM known WHERE rn = 1 AND """
    + _VALID_DATE
    + """ GROUP BY ALL
)
SELECT as_of, month, orders, units,
       orders - coalesce(lag(orders) OVER earlier, 0) AS added_orders, units - coalesce(lag(units) OVER earlier, 0) AS added_units
FROM months WINDOW earlier AS (PARTITION BY month ORDER BY as_of)"""
)

REENTERED_ORDERS_SQL = (
    _PLAIN
    + """, placed AS (
    SELECT *, epoch(strptime("date", '%Y-%m-%d %H:%M:%S')) AS at, CAST(longitude AS DOUBLE) AS x, CAST(latitude AS DOUBLE) AS y
    FROM silver
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND isfinite(latitude) AND isfinite(longitude) AND """
    + _VALID_DATE
    + """
),
pairs AS (
    SELECT b.order_id, b.customer_id, a.order_id AS first_order_id, CAST(b.at - a.at AS BIGINT) AS seconds_apart,
           sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2) AS distance,
           a.quantity_products IS NOT DISTINCT FROM b.quantity_products AS same_quantity,
           row_number() OVER (PARTITION BY b.order_id ORDER BY a.at, a.landed_at, a.order_id) AS rn
    FROM placed a JOIN placed b ON a.customer_id = b.customer_id AND a.at BETWEEN b.at - 600 AND b.at
    WHERE (a.at, a.landed_at, a.order_id) < (b.at, b.landed_at, b.order_id) AND sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2) <= 0.001
)
SELECT * EXCLUDE (rn) FROM pairs WHERE rn = 1"""
)

# Exact numbers, which the summaries of customers_any_period estimate.
CUSTOMERS_ANY_PERIOD_SQL = (
    _SILVER_ZONED
    + """, dated AS (
    SELECT comuna, customer_id, bool_or("date" BETWEEN '2023-01-01' AND '2023-12-31 24') AS first,
           bool_or("date" BETWEEN '2024-01-01' AND '2024-06-21 24') AS second
    FROM silver_zoned WHERE customer_id IS NOT NULL AND """
    + _VALID_DATE
    + """ GROUP BY comuna, customer_id
)
SELECT comuna AS Comuna, count(*) FILTER (WHERE first) AS first_customers, count(*) FILTER (WHERE second) AS second_customers,
       count(*) FILTER (WHERE first AND NOT second) AS lost_customers
FROM dated WHERE first OR second GROUP BY comuna"""
)

NEAREST_DISTRICT_SQL = (
    _SILVER_ZONED
    + """, outside AS (
    SELECT s.rid, order_id, latitude, longitude, p.x, p.y FROM silver_zoned s JOIN silver_pts p ON s.rid = p.rid WHERE comuna IS NULL
),
steps AS (
    SELECT o.rid, e.*, o.x, o.y, greatest(0, least(1, coalesce(
        ((o.x - x1) * (x2 - x1) + (o.y - y1) * (y2 - y1)) / nullif((x2 - x1) ** 2 + (y2 - y1) ** 2, 0), 0))) AS t
    FROM outside o CROSS JOIN dz_edges e WHERE label IS NOT NULL
),
apart AS (
    SELECT s.rid, s.zone_order, s.label,
           CASE WHEN any_value(i.rid) IS NOT NULL THEN 0 ELSE min(sqrt((x - x1 - t * (x2 - x1)) ** 2 + (y - y1 - t * (y2 - y1)) ** 2)) END AS distance
    FROM steps s LEFT JOIN dz_in i ON s.rid = i.rid AND s.zone_order = i.zone_order GROUP BY s.rid, s.zone_order, s.label
),
near AS (SELECT *, min(distance) OVER (PARTITION BY rid) AS least FROM apart),
first AS (SELECT rid, arg_min(label, zone_order) AS label, arg_min(distance, zone_order) AS distance FROM near WHERE distance <= least + 1e-9 GROUP BY rid)
SELECT order_id, latitude, longitude, label AS nearest_comuna, CASE WHEN distance < 1e-9 THEN 0 ELSE distance END AS distance
FROM outside LEFT JOIN first USING (rid)"""
)
