"""DuckDB SQL for :mod:`ordercast.queries.features`."""

from ordercast.queries.orders_sql import CLEAN_LINES, resample_sql
from ordercast.queries.terms_sql import finite_or_null_sql

MONTHLY_HISTORY = f"SELECT product_id, order_date, {finite_or_null_sql('quantity')} AS quantity FROM monthly_history"

_WAREHOUSE_LINES = f"""
SELECT DISTINCT * FROM (
    SELECT l_orderkey, o_orderdate AS order_date, p_name AS product_id, s_name, {finite_or_null_sql("l_quantity")} AS quantity
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
) WHERE COLUMNS(*) IS NOT NULL
"""


def _features_sql(
    demand_sql: str, min_rows: int, lags: int = 2, window: int = 3, skip: int = 0
) -> str:
    lag_columns = ", ".join(
        f"coalesce(lag(quantity, {n}) OVER series, 0) AS lag_{n}"
        for n in range(1, lags + 1)
    )
    return f"""
    SELECT product_id, order_date, quantity,
           month(order_date)::INTEGER AS month, year(order_date)::INTEGER AS year,
           quarter(order_date)::INTEGER AS quarter,
           (order_date IN (SELECT holiday_date FROM public_holidays WHERE country = 'PK'))::INTEGER AS is_holiday,
           {lag_columns},
           CASE WHEN count(quantity) OVER frame = {window} THEN avg(quantity) OVER frame ELSE 0 END AS rolling_mean,
           CASE WHEN count(quantity) OVER frame = {window} THEN stddev_samp(quantity) OVER frame ELSE 0 END
               AS rolling_std
    FROM ({demand_sql})
    WINDOW series AS (PARTITION BY product_id ORDER BY order_date),
           frame AS (PARTITION BY product_id ORDER BY order_date
                     ROWS BETWEEN {window - 1 + skip} PRECEDING AND {skip} PRECEDING)
    QUALIFY count(*) OVER (PARTITION BY product_id) >= {min_rows}
    """


MONTHLY_FEATURES = _features_sql(resample_sql(CLEAN_LINES, "month"), min_rows=3)
WEEKLY_FEATURES = _features_sql(resample_sql(CLEAN_LINES, "week"), min_rows=3)
DAILY_FEATURES = _features_sql(
    resample_sql(CLEAN_LINES, "day"), min_rows=8, lags=7, window=7
)
WAREHOUSE_MONTHLY_FEATURES = _features_sql(
    resample_sql(_WAREHOUSE_LINES, "month"), min_rows=3
)
FEATURE_MATRIX = _features_sql(MONTHLY_HISTORY, min_rows=1)
PAST_ONLY_FEATURES = _features_sql(MONTHLY_HISTORY, min_rows=1, skip=1)

REFRESHED_MONTHLY_FEATURES = f"""
SELECT *, product_id IN (
    SELECT product_id FROM ({CLEAN_LINES})
    WHERE date_trunc('month', entered_on) = (SELECT date_trunc('month', max(entered_on)) FROM po_lines)
) AS refreshed
FROM ({MONTHLY_FEATURES})
"""
