"""DuckDB SQL for :mod:`ordercast.queries.preparation`."""

from ordercast.queries.features_sql import MONTHLY_HISTORY
from ordercast.queries.terms_sql import demand

IMPUTED_HISTORY = f"""
WITH carried AS (
    SELECT *, last_value(quantity IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY order_date) AS latest
    FROM ({MONTHLY_HISTORY})
),
averaged AS (SELECT *, avg(latest) OVER (PARTITION BY product_id) AS average FROM carried)
SELECT product_id, order_date, coalesce(latest, average) AS quantity,
       CASE WHEN averaged.quantity IS NOT NULL THEN 'observed' WHEN latest IS NOT NULL THEN 'forward'
            WHEN average IS NOT NULL THEN 'mean' ELSE 'unfilled' END AS fill_method
FROM averaged
"""

OUTLIER_SPLIT = f"""
WITH imputed AS ({IMPUTED_HISTORY}),
quartiles AS (
    SELECT product_id, quantile_cont(quantity, 0.25) AS q1, quantile_cont(quantity, 0.75) AS q3
    FROM imputed GROUP BY product_id HAVING count(*) >= 3
)
SELECT product_id, order_date, quantity, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
       CASE WHEN quantity BETWEEN lower_fence AND upper_fence THEN 'cleaned' ELSE 'outliers' END AS subset
FROM imputed LEFT JOIN quartiles USING (product_id)
"""

TRAINABLE_SERIES = f"""
SELECT subset, product_id, n_rows, n_targets,
       CASE WHEN n_rows < 3 THEN 'too_few_rows' WHEN n_rows = 3 THEN 'too_few_for_folds'
            WHEN n_targets < 2 THEN 'too_few_targets' ELSE 'trainable' END AS status,
       CASE WHEN status = 'trainable' THEN greatest(1, n_rows // 5) ELSE 0 END AS test_rows,
       CASE WHEN status = 'trainable' THEN least(3, (n_rows - 2) // test_rows) ELSE 0 END::INTEGER AS n_folds
FROM (SELECT subset, product_id, count(*) AS n_rows, count(quantity) AS n_targets FROM ({OUTLIER_SPLIT}) GROUP BY 1, 2)
"""


def expanding_folds_sql(history_sql: str) -> str:
    """Return SQL that splits each product's history into up to three expanding-window train/test folds."""
    return f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)::INTEGER AS row_no,
               count(*) OVER (PARTITION BY product_id) AS n
        FROM ({history_sql})
    ),
    repeated AS (SELECT *, greatest(1, n // 5) AS t, unnest([0, 1, 2]) AS fold FROM numbered WHERE n >= 4)
    SELECT product_id, fold, order_date, row_no,
           CASE WHEN row_no <= n - (3 - fold) * t THEN 'train' ELSE 'test' END AS fold_role, quantity
    FROM repeated WHERE row_no <= n - (2 - fold) * t
    QUALIFY count(quantity) FILTER (row_no <= n - (3 - fold) * t) OVER (PARTITION BY product_id, fold) >= 2
    """


EXPANDING_FOLDS = expanding_folds_sql(MONTHLY_HISTORY)

FUTURE_PERIODS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date) AS row_no FROM ({MONTHLY_HISTORY})
),
steps AS (
    SELECT product_id, max(order_date) AS latest, count(*) AS n, unnest([1, 2, 3]) AS step
    FROM numbered GROUP BY product_id
)
SELECT steps.product_id, step, last_day(latest + to_months(step)) AS ds,
       order_date AS tail_date, quantity AS tail_quantity
FROM steps LEFT JOIN numbered ON numbered.product_id = steps.product_id AND row_no = n - 3 + step
"""

DAILY_PANEL = f"""
WITH calendar AS (
    SELECT product_id, arg_min(supplier, order_date) FILTER (supplier IS NOT NULL) AS first_supplier,
           unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM demand_records GROUP BY product_id
)
SELECT product_id, order_date,
       coalesce(last_value(supplier IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY order_date), first_supplier)
           AS supplier,
       {demand("quantity")} AS quantity,
       (order_date - (SELECT min(order_date) FROM demand_records))::INTEGER AS time_idx,
       (isodow(order_date) - 1)::INTEGER AS dayofweek, month(order_date)::INTEGER AS month
FROM calendar LEFT JOIN demand_records USING (product_id, order_date)
"""

_ELIGIBLE_SERIES_CTES = f"""
WITH long_enough AS (SELECT * FROM ({DAILY_PANEL}) QUALIFY count(*) OVER (PARTITION BY product_id) >= 44),
kept AS (SELECT *, max(order_date) OVER () - 14 AS cutoff FROM long_enough),
training AS (SELECT * FROM kept WHERE order_date <= cutoff)
"""

_WINDOWS = """
list(quantity) OVER (PARTITION BY product_id ORDER BY order_date ROWS 29 PRECEDING) AS history,
list(quantity) OVER (PARTITION BY product_id ORDER BY order_date ROWS BETWEEN 1 FOLLOWING AND 14 FOLLOWING) AS future
"""

HOLDOUT_SPLIT = f"""{_ELIGIBLE_SERIES_CTES}
SELECT product_id, order_date, quantity, CASE WHEN order_date <= cutoff THEN 'train' ELSE 'holdout' END AS split_role
FROM kept
"""

CATEGORY_CODES = f"""{_ELIGIBLE_SERIES_CTES},
products AS (SELECT DISTINCT product_id, dense_rank() OVER (ORDER BY product_id) AS code FROM training),
suppliers AS (
    SELECT DISTINCT supplier, dense_rank() OVER (ORDER BY supplier) AS code FROM training WHERE supplier IS NOT NULL
)
SELECT product_id, order_date, supplier,
       coalesce(products.code, 0)::INTEGER AS product_code, coalesce(suppliers.code, 0)::INTEGER AS supplier_code
FROM kept LEFT JOIN products USING (product_id) LEFT JOIN suppliers USING (supplier)
"""

TRAINING_SAMPLES = f"""{_ELIGIBLE_SERIES_CTES}
SELECT *, len(history)::INTEGER AS history_length
FROM (SELECT product_id, order_date AS origin_date, supplier, time_idx, dayofweek, month, {_WINDOWS} FROM training)
WHERE len(history) >= 15 AND len(future) >= 1
"""

VALIDATION_SAMPLES = f"""{_ELIGIBLE_SERIES_CTES}
SELECT product_id, order_date AS origin_date, supplier, time_idx, {_WINDOWS}, order_date < cutoff AS overlaps_training
FROM kept QUALIFY order_date = max(order_date) OVER (PARTITION BY product_id) - 14
"""
