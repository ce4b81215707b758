"""DuckDB SQL for the linear trend models in :mod:`ordercast.queries.models`."""

from ordercast.queries.preparation_sql import expanding_folds_sql

_FINITE_HISTORY = "SELECT * FROM monthly_history WHERE isfinite(quantity)"


def _zero_if_negligible_sql(expr: str, alias: str) -> str:
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END AS {alias}"


_RESIDUAL = "(quantity - a - b * day)"
_ERROR_METRICS = f"{_zero_if_negligible_sql(f'avg(abs{_RESIDUAL})', 'mae')}, {_zero_if_negligible_sql(f'sqrt(avg({_RESIDUAL} ** 2))', 'rmse')}"

TREND_LINES = f"""
WITH points AS (SELECT *, order_date - min(order_date) OVER (PARTITION BY product_id) AS day FROM ({_FINITE_HISTORY})),
lines AS (
    SELECT product_id, regr_intercept(quantity, day) AS a, regr_slope(quantity, day) AS b
    FROM points GROUP BY product_id HAVING count(*) >= 4
)
SELECT product_id, count(*) AS n_rows, min(order_date) AS first_date,
       {_zero_if_negligible_sql("a", "intercept")}, {_zero_if_negligible_sql("b", "slope")}, {_ERROR_METRICS}
FROM points JOIN lines USING (product_id) GROUP BY product_id, a, b
"""

TREND_FOLD_ERRORS = f"""
WITH points AS (
    SELECT *, order_date - min(order_date) OVER (PARTITION BY product_id) AS day FROM ({expanding_folds_sql(_FINITE_HISTORY)})
),
lines AS (
    SELECT product_id, fold, count(*) AS n_train, regr_intercept(quantity, day) AS a, regr_slope(quantity, day) AS b
    FROM points WHERE fold_role = 'train' GROUP BY product_id, fold
)
SELECT product_id, fold, n_train, count(*) AS n_test, {_ERROR_METRICS}
FROM points JOIN lines USING (product_id, fold) WHERE fold_role = 'test' GROUP BY product_id, fold, n_train
"""
