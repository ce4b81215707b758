"""DuckDB SQL for :mod:`ordercast.queries.records`."""

from ordercast.queries.orders_sql import SCRUBBED_EXPORT
from ordercast.queries.terms_sql import (
    finite_or_null_sql,
    parse_number_sql,
    parse_timestamp_sql,
)

DAILY_RECORDS = f"""
WITH records AS (
    SELECT * REPLACE (({parse_timestamp_sql("order_date")})::DATE AS order_date, {parse_number_sql("quantity")} AS quantity)
    FROM ({SCRUBBED_EXPORT})
),
calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM records
)
SELECT order_date, coalesce(product_id, 'No Product') AS product_id, coalesce(order_number, 'No Order') AS order_number,
       coalesce(supplier, 'No Supplier') AS supplier, coalesce(quantity, 0) AS quantity, remark
FROM calendar LEFT JOIN records USING (order_date)
"""

RECORDS_WITH_LATEST_CHANGE = f"""
SELECT order_date, product_id, order_number, supplier, {finite_or_null_sql("quantity")} AS quantity, update_id, changed_at
FROM (SELECT * FROM demand_records UNION ALL BY NAME SELECT * FROM demand_updates)
WHERE order_date IS NOT NULL AND product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_date, product_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""

UPDATED_RECORDS = f"SELECT * EXCLUDE (changed_at) FROM ({RECORDS_WITH_LATEST_CHANGE})"

VERSION_CHANGES = f"""
WITH compared AS (
    SELECT v2.order_date, v2.product_id, v1.product_id IS NULL AS added,
           {finite_or_null_sql("v1.quantity")} AS old_quantity, v2.quantity AS new_quantity,
           list_filter([
               CASE WHEN v1.order_number IS DISTINCT FROM v2.order_number THEN 'order_number' END,
               CASE WHEN v1.supplier IS DISTINCT FROM v2.supplier THEN 'supplier' END,
               CASE WHEN old_quantity IS DISTINCT FROM new_quantity THEN 'quantity' END
           ], lambda name: name IS NOT NULL) AS differing
    FROM ({UPDATED_RECORDS}) v2
    LEFT JOIN demand_records v1 ON v1.order_date = v2.order_date AND v1.product_id = v2.product_id
)
SELECT order_date, product_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS change_type,
       old_quantity, new_quantity, CASE WHEN added THEN [] ELSE differing END AS changed_columns
FROM compared WHERE added OR len(differing) > 0
"""

LOADED_DEMAND = f"""
WITH products AS (
    SELECT product_id, count(*) AS n_rows, min(order_date) AS first_date, max(order_date) AS last_date,
           count(DISTINCT supplier) AS n_suppliers, sum({finite_or_null_sql("quantity")}) AS quantity
    FROM demand_records GROUP BY product_id
)
SELECT 1 AS requested_version, product_id, 'feature_table' AS loaded_from, * EXCLUDE (product_id) FROM products
UNION ALL
SELECT 2, product_id, 'file', * EXCLUDE (product_id) FROM products
"""
