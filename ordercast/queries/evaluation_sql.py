"""DuckDB SQL for :mod:`ordercast.queries.evaluation`."""

from ordercast.queries.terms_sql import demand

LOGGED_PREDICTIONS = """
WITH predictions AS (SELECT DISTINCT * FROM model_forecasts WHERE isfinite(yhat)),
actuals AS (SELECT product_id, order_date AS ds, quantity AS actual FROM monthly_history WHERE isfinite(quantity)),
scored AS (SELECT * FROM predictions JOIN actuals USING (product_id, ds)),
tested AS (SELECT * FROM scored WHERE phase = 'test' AND fold IS NOT NULL),
sides AS (SELECT * REPLACE (CASE WHEN phase = 'test' THEN fold ELSE 0 END AS fold) FROM predictions),
pairs AS (
    SELECT subset, product_id, phase, fold, ds, s.yhat AS seasonal, b.yhat AS boosted
    FROM (SELECT * FROM sides WHERE model_type = 'seasonal' AND fold IS NOT NULL) s
    FULL JOIN (SELECT * FROM sides WHERE model_type = 'boosted' AND fold IS NOT NULL) b
    USING (subset, product_id, phase, fold, ds)
)
"""

_WEIGHTED_BLEND = "coalesce(0.7 * boosted + 0.3 * seasonal, boosted, seasonal)"
_EQUAL_BLEND = "coalesce((boosted + seasonal) / 2, boosted, seasonal)"


def error_metrics_sql(prediction: str) -> str:
    """Return SQL aggregates for the MAE and RMSE of ``prediction`` against the ``actual`` column."""
    return f"avg(abs(actual - {prediction})) AS mae, sqrt(avg((actual - {prediction}) ** 2)) AS rmse"


BLENDED_FORECASTS = f"""{LOGGED_PREDICTIONS}
SELECT subset, product_id, ds, row_number() OVER (PARTITION BY subset, product_id ORDER BY ds)::INTEGER AS step,
       seasonal, boosted, {_WEIGHTED_BLEND} AS yhat
FROM pairs WHERE phase = 'future'
"""

FOLD_ERRORS = f"""{LOGGED_PREDICTIONS}
SELECT subset, product_id, model_type, fold, count(*) AS n_rows, {error_metrics_sql("yhat")} FROM tested GROUP BY 1, 2, 3, 4
"""

MODEL_COMPARISON = f"""{LOGGED_PREDICTIONS},
started AS (SELECT *, min(ds) OVER (PARTITION BY subset, product_id, model_type, fold) AS start FROM tested),
with_naive AS (
    SELECT started.*, coalesce(earlier.actual, 0) AS naive
    FROM started ASOF LEFT JOIN actuals earlier ON earlier.product_id = started.product_id AND earlier.ds < start
),
folds AS (
    SELECT subset, product_id, model_type, fold, {error_metrics_sql("yhat")}, avg(abs(actual - naive)) AS naive_mae
    FROM with_naive GROUP BY 1, 2, 3, 4
),
models AS (
    SELECT subset, product_id, model_type, count(*) AS n_folds,
           avg(mae) AS mae, avg(rmse) AS rmse, avg(naive_mae) AS naive_mae
    FROM folds GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (lowest),
       row_number() OVER (PARTITION BY subset, product_id ORDER BY mae - lowest > 1e-9, model_type) = 1 AS is_best
FROM (SELECT *, min(mae) OVER (PARTITION BY subset, product_id) AS lowest FROM models)
"""

BLEND_FIT_ERRORS = f"""{LOGGED_PREDICTIONS}
SELECT subset, product_id, count(*) AS n_rows, count(seasonal + boosted) AS n_both, {error_metrics_sql(_WEIGHTED_BLEND)}
FROM pairs JOIN actuals USING (product_id, ds) WHERE phase = 'fit' GROUP BY 1, 2
"""

BLEND_BACKTEST_ERRORS = f"""{LOGGED_PREDICTIONS},
folds AS (
    SELECT subset, product_id, fold, {error_metrics_sql(_EQUAL_BLEND)}
    FROM pairs JOIN actuals USING (product_id, ds) WHERE phase = 'test' GROUP BY 1, 2, 3
)
SELECT subset, product_id, count(*) AS n_folds, avg(mae) AS mae, avg(rmse) AS rmse FROM folds GROUP BY 1, 2
"""

BEST_BLEND_WEIGHTS = f"""{LOGGED_PREDICTIONS},
weighted AS (
    SELECT *, unnest(range(11)) / 10 AS weight
    FROM pairs JOIN actuals USING (product_id, ds) WHERE phase = 'test' AND seasonal + boosted IS NOT NULL
),
folds AS (
    SELECT subset, product_id, weight, fold, count(*) AS n, {error_metrics_sql("(weight * boosted + (1 - weight) * seasonal)")}
    FROM weighted GROUP BY 1, 2, 3, 4
),
losses AS (
    SELECT subset, product_id, weight, sum(n)::BIGINT AS n_pairs, avg(mae) AS loss,
           avg(mae) - min(avg(mae)) OVER (PARTITION BY subset, product_id) <= 1e-9 AS tied
    FROM folds GROUP BY 1, 2, 3
)
SELECT subset, product_id, n_pairs, min(weight) FILTER (tied) AS boosted_weight,
       arg_min(loss, weight) FILTER (tied) AS best_mae, max(loss) FILTER (weight = 0.7) AS default_mae
FROM losses GROUP BY 1, 2, 3
"""

BEST_TRIALS = """
WITH trials AS (
    SELECT *, list_avg(list_filter(fold_maes, lambda mae: isfinite(mae))) AS loss FROM tuning_trials
),
searches AS (
    SELECT run_id, subset, product_id, count(*) AS n_trials, count(loss) AS n_scored, min(loss) AS lowest
    FROM trials GROUP BY 1, 2, 3
),
winners AS (
    SELECT trials.* FROM trials JOIN searches USING (run_id, subset, product_id) WHERE loss - lowest <= 1e-9
    QUALIFY row_number() OVER (PARTITION BY run_id, subset, product_id ORDER BY trial_id) = 1
)
SELECT run_id, subset, product_id, n_trials, n_scored, trial_id, loss,
       params.n_estimators, params.learning_rate, params.max_depth, params.min_child_weight
FROM searches LEFT JOIN winners USING (run_id, subset, product_id)
"""

_QUANTILE_CTES = f"""
WITH forecasts AS (
    SELECT DISTINCT * FROM quantile_forecasts
    WHERE len(quantiles) = 7 AND len(list_filter(quantiles, lambda q: isfinite(q))) = 7
),
scored AS (
    SELECT f.*, {demand("quantity")} AS actual
    FROM forecasts f LEFT JOIN demand_records r ON r.product_id = f.product_id AND order_date = ds
),
levels AS (
    SELECT epoch_no, unnest([1, 2, 3, 4, 5, 6, 7]) AS level_no,
           unnest([0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98]::DOUBLE[]) AS q, actual - unnest(quantiles) AS e
    FROM scored
)
"""

QUANTILE_LOSS = f"""{_QUANTILE_CTES}
SELECT epoch_no, level_no, q AS quantile_level, count(*) AS n_rows,
       avg(greatest(q * e, (q - 1) * e)) AS pinball_loss, avg((e <= 0)::INTEGER) AS share_covered
FROM levels GROUP BY 1, 2, 3
"""

HOLDOUT_ERRORS = f"""{_QUANTILE_CTES}
SELECT epoch_no, count(DISTINCT product_id) AS n_products, count(*) AS n_rows, {error_metrics_sql("quantiles[4]")}
FROM scored GROUP BY epoch_no
"""

BEST_CHECKPOINT = f"""{_QUANTILE_CTES},
losses AS (SELECT epoch_no, avg(greatest(q * e, (q - 1) * e)) AS val_loss FROM levels GROUP BY epoch_no),
marked AS (
    SELECT *, row_number() OVER (ORDER BY epoch_no) AS place,
           coalesce(val_loss < min(val_loss) OVER earlier, true) AS improves
    FROM losses WINDOW earlier AS (ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
stops AS (SELECT *, place >= 30 OR NOT bool_or(improves) OVER (ORDER BY place ROWS 4 PRECEDING) AS stop FROM marked),
run AS (SELECT *, coalesce(place <= min(place) FILTER (stop) OVER (), true) AS reached FROM stops)
SELECT epoch_no, val_loss, reached, row_number() OVER (ORDER BY NOT reached, val_loss, epoch_no) = 1 AS is_best FROM run
"""
