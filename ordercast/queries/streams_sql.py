"""DuckDB SQL for the expected output of the :mod:`ordercast.queries.streams` jobs after all input is processed."""

from ordercast.queries.evaluation_sql import LOGGED_PREDICTIONS, error_metrics_sql
from ordercast.queries.orders_sql import DAILY_DEMAND
from ordercast.queries.preparation_sql import DAILY_PANEL
from ordercast.queries.terms_sql import (
    finite_or_null_sql,
    parse_number_sql,
    normalize_text_sql,
    parse_timestamp_sql,
)

DAILY_TOTALS = f"SELECT * EXCLUDE (supplier) FROM ({DAILY_DEMAND})"

TRIAGED_EXPORT = f"""
SELECT ({parse_timestamp_sql("orderdate")})::DATE AS order_date,
       coalesce({normalize_text_sql("skuname")}, 'No Product') AS product_id,
       coalesce({normalize_text_sql("ponumber")}, 'No Order') AS order_number,
       coalesce({normalize_text_sql("suppliername")}, 'No Supplier') AS supplier,
       coalesce({parse_number_sql("noofpitems")}, 0) AS quantity,
       CASE WHEN order_date IS NOT NULL THEN 'accepted' WHEN {normalize_text_sql("orderdate")} IS NULL THEN 'no_date'
            ELSE 'bad_date' END AS status,
       CASE WHEN order_date IS NULL THEN orderdate END AS raw_date
FROM po_export WHERE coalesce(ponumber, orderdate, skuname, suppliername, noofpitems, remark) IS NOT NULL
"""

OUTLIER_ALERTS = """
WITH quartiles AS (
    SELECT product_id, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
    FROM demand_records WHERE isfinite(quantity) GROUP BY product_id HAVING count(*) >= 3
),
fences AS (SELECT product_id, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quartiles)
SELECT DISTINCT update_id, product_id, order_date, quantity, lower_fence, upper_fence,
       CASE WHEN quantity < lower_fence THEN 'low' ELSE 'high' END AS side
FROM demand_updates JOIN fences USING (product_id)
WHERE isfinite(quantity) AND quantity NOT BETWEEN lower_fence AND upper_fence
"""

LATEST_HISTORY = f"""
SELECT product_id, max(order_date) AS origin_date, last(supplier ORDER BY order_date) AS supplier,
       list(quantity ORDER BY order_date) AS history, count(*)::INTEGER AS history_length
FROM (SELECT * FROM ({DAILY_PANEL}) QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC) <= 30)
GROUP BY product_id HAVING count(*) >= 15
"""

FEED_HEALTH = f"""
SELECT coalesce(sku, 'No Product') AS sku, date_trunc('week', received_at)::DATE + 6 AS week_end,
       count(event_time) AS n_rows, count(*) - count(event_time) AS dropped_time,
       count(event_time) FILTER ({finite_or_null_sql("units_sold")} IS NULL) AS n_missing,
       count(event_time) FILTER ({finite_or_null_sql("units_sold")} < 0) AS negatives,
       count(*) FILTER (received_at > event_time + INTERVAL 24 HOUR) AS n_late, max(event_time) AS last_event_time
FROM demand_feed GROUP BY 1, 2
"""

MONTHLY_FORECAST_ERRORS = f"""{LOGGED_PREDICTIONS}
SELECT subset, model_type, ds, count(*) AS n_rows, {error_metrics_sql("yhat")}
FROM scored WHERE phase IN ('test', 'future') GROUP BY 1, 2, 3
"""
