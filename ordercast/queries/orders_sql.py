"""DuckDB SQL for :mod:`ordercast.queries.orders`."""

from ordercast.queries.terms_sql import (
    finite_or_null_sql,
    parse_number_sql,
    normalize_text_sql,
    serial_to_date_sql,
    parse_timestamp_sql,
)

SCRUBBED_EXPORT = f"""
SELECT {normalize_text_sql("ponumber")} AS order_number, {normalize_text_sql("orderdate")} AS order_date,
       {normalize_text_sql("skuname")} AS product_id, {normalize_text_sql("suppliername")} AS supplier,
       {normalize_text_sql("noofpitems")} AS quantity, {normalize_text_sql("remark")} AS remark
FROM po_export
WHERE coalesce(ponumber, orderdate, skuname, suppliername, noofpitems, po_export.remark) IS NOT NULL
"""

TYPED_LINES = f"""
SELECT ponumber AS order_number, {serial_to_date_sql("orderdate")} AS order_date, skuname AS product_id,
       suppliername AS supplier, {parse_number_sql("noofpitems")} AS quantity, entered_on, pack
FROM po_lines
"""

CLEAN_LINES = f"SELECT DISTINCT * FROM ({TYPED_LINES}) WHERE COLUMNS(*) IS NOT NULL"

CLEANING_LOSSES = f"""
WITH lines AS ({TYPED_LINES}),
stages AS (
    SELECT 'raw' AS stage, * FROM lines
    UNION ALL SELECT 'readable', * FROM lines WHERE quantity IS NOT NULL
    UNION ALL SELECT DISTINCT 'distinct', * FROM lines WHERE quantity IS NOT NULL
    UNION ALL SELECT 'kept', * FROM ({CLEAN_LINES})
)
SELECT coalesce(product_id, 'No Product') AS product_id,
       count(*) FILTER (stage = 'raw') AS n_lines,
       count(*) FILTER (stage = 'raw') - count(*) FILTER (stage = 'readable') AS bad_quantity,
       count(*) FILTER (stage = 'readable') - count(*) FILTER (stage = 'distinct') AS duplicates,
       count(*) FILTER (stage = 'distinct') - count(*) FILTER (stage = 'kept') AS incomplete,
       count(*) FILTER (stage = 'kept') AS kept,
       coalesce(sum(quantity) FILTER (stage = 'kept'), 0) AS kept_quantity
FROM stages GROUP BY 1
"""

ALL_ORDER_SOURCES = f"""
SELECT 'po_lines' AS source_table, order_date, product_id, order_number, supplier, quantity FROM ({TYPED_LINES})
UNION ALL
SELECT 'po_export', ({parse_timestamp_sql("orderdate")})::DATE, skuname, ponumber, suppliername, {parse_number_sql("noofpitems")}
FROM po_export
UNION ALL
SELECT 'demand_records', order_date, product_id, order_number, supplier, {finite_or_null_sql("quantity")} FROM demand_records
"""

DAILY_DEMAND = f"""
SELECT product_id, order_date, sum(quantity) AS quantity, count(*) AS n_lines, min(supplier) AS supplier
FROM ({CLEAN_LINES}) GROUP BY product_id, order_date
"""


def resample_sql(lines_sql: str, period: str) -> str:
    """Return SQL that sums quantity by product and period, zero-filling gaps with a per-product date spine."""
    interval = "INTERVAL 3 MONTH" if period == "quarter" else f"INTERVAL 1 {period}"
    return f"""
    WITH totals AS (
        SELECT product_id, date_trunc('{period}', order_date)::TIMESTAMP AS start, sum(quantity) AS quantity
        FROM ({lines_sql}) GROUP BY 1, 2
    ),
    calendar AS (
        SELECT product_id, unnest(generate_series(min(start), max(start), {interval})) AS start
        FROM totals GROUP BY product_id
    )
    SELECT product_id, (start + {interval})::DATE - 1 AS order_date, coalesce(quantity, 0) AS quantity
    FROM calendar LEFT JOIN totals USING (product_id, start)
    """


DEMAND_AT_ALL_GRAINS = f"WITH lines AS ({CLEAN_LINES})\n" + "UNION ALL\n".join(
    f"SELECT '{grain}' AS grain, product_id, order_date AS period_end, quantity "
    f"FROM ({resample_sql('FROM lines', grain)})\n"
    for grain in ("week", "month", "quarter", "year")
)

UNUSUAL_LINES = f"""
WITH lines AS ({TYPED_LINES}),
quartiles AS (
    SELECT product_id, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
    FROM lines GROUP BY product_id
),
fences AS (SELECT product_id, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles)
SELECT product_id, order_number, order_date, quantity, lower_fence, upper_fence,
       CASE WHEN quantity < lower_fence THEN 'low' ELSE 'high' END AS side
FROM lines JOIN fences USING (product_id)
WHERE quantity NOT BETWEEN lower_fence AND upper_fence
"""
