"""DuckDB SQL for :mod:`ordercast.queries.registry`."""

from ordercast.queries.terms_sql import trim_sql

SAVED_MODELS = rf"""
WITH named AS (
    SELECT *, concat_ws('_', regexp_replace({trim_sql("product_id")}, '[^\pL\pN_-]', '_', 'g'),
                        model_type, strftime(trained_at, '%Y%m%d_%H%M%S')) AS model_name
    FROM model_log
)
SELECT model_id, subset, model_name, count(*) OVER (PARTITION BY subset, model_name) AS n_same_name,
       octet_length(payload) AS n_bytes, sha256(payload) AS sha256
FROM named
"""

MODEL_VERSIONS = """
WITH versioned AS (
    SELECT model_id, subset, product_id, model_type, model_version IS NULL AS is_new,
           coalesce(
               model_version,
               coalesce(max(model_version) OVER model, 0)
                   + count(*) FILTER (model_version IS NULL) OVER (model ORDER BY trained_at, model_id)
           )::INTEGER AS version
    FROM model_log WINDOW model AS (PARTITION BY subset, product_id, model_type)
)
SELECT model_id, subset, product_id, model_type, version AS model_version, is_new,
       row_number() OVER (PARTITION BY subset, product_id, model_type ORDER BY version DESC, model_id DESC) = 1
           AS is_latest
FROM versioned
"""

RUN_METRICS = """
WITH stepped AS (
    SELECT *, (dense_rank() OVER (PARTITION BY run_id, subset ORDER BY product_id) - 1)::INTEGER AS step FROM model_log
)
SELECT * FROM (
    SELECT model_id, concat_ws('_', subset, model_type, unnest(['mae', 'rmse'])) AS metric, run_id, product_id, step,
           unnest([metrics.mae, metrics.rmse]) AS metric_value
    FROM stepped
) WHERE isfinite(metric_value)
"""
