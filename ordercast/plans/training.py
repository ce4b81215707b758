"""The training job: impute, split off outliers, then tune, backtest, fit and store two models per series."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.counters import observe_counts
from ordercast.functions.metrics import error_metrics
from ordercast.functions.naming import model_id, utc_now
from ordercast.functions.parsing import finite_or_null
from ordercast.models import boosted, ensemble, seasonal
from ordercast.models.packing import pack_training_series
from ordercast.operators.evaluation import MODEL_TYPES, compute_backtest_errors
from ordercast.operators.features import get_feature_settings
from ordercast.operators.folds import TRAINABLE, check_series_trainability
from ordercast.operators.imputation import impute_target
from ordercast.operators.outliers import CLEANED, OUTLIERS, SUBSETS, split_outliers
from ordercast.operators.resample import repartition_by_series
from ordercast.plans.features import read_features
from ordercast.plans.tracking import log_metrics
from ordercast.schema import DEMAND
from ordercast.session import materialize
from ordercast.settings import (
    BlendWeights,
    FeatureSettings,
    FoldSettings,
    SearchSettings,
)
from ordercast.sources.filesystem import require_disjoint_paths
from ordercast.sources.model_store import MODEL_KEY, ModelStore
from ordercast.sources.tables import overwrite_partitions, save_parquet

log = logging.getLogger(__name__)

SUBSET_SERIES = DEMAND.within("subset")

_KEYS = list(SUBSET_SERIES.keys)
_OUTPUTS = ("subsets", "results", "failures", "models", "metrics", "runs")
_EVALUATED_MODELS = (*MODEL_TYPES, "blend")
_ERROR_COLUMNS = [
    f"{model}_{metric}" for model in _EVALUATED_MODELS for metric in ("mae", "rmse")
]


def run_training_job(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    folds: FoldSettings = FoldSettings(),
    search: SearchSettings = SearchSettings(),
    weights: BlendWeights = BlendWeights(),
    feature_settings: FeatureSettings = FeatureSettings(),
    run_id: int | None = None,
) -> DataFrame:
    """Train models on both subsets for every product at ``features_path``, and return one row per series.

    ``status`` is ``trained``, ``failed`` or the reason for skipping the series. A series fails only if both of its
    models do; if one fails, the other gets the full weight. Under ``output_dir``, ``subsets``, ``results`` and
    ``failures`` (the failure reasons) are overwritten, while ``models``, ``metrics`` and ``runs`` retain all runs.
    """
    require_disjoint_paths(
        spark, [features_path], [f"{output_dir}/{name}" for name in _OUTPUTS]
    )
    run_id = time.time_ns() // 1_000_000 if run_id is None else run_id
    features = read_features(spark, features_path, feature_settings)
    feature_settings = get_feature_settings(features, feature_settings)
    subsets = save_subsets(features, f"{output_dir}/subsets")
    packed = pack_training_series(
        subsets, feature_settings.columns, folds, SUBSET_SERIES
    )
    fitted = _invalidate_unscored_models(
        materialize(_tune_and_fit(packed, folds, search))
    )
    _save_failures(fitted, f"{output_dir}/failures")
    in_sample = ensemble.score(fitted, weights, SUBSET_SERIES).groupBy(*_KEYS)
    blend_errors = in_sample.agg(
        *error_metrics(F.col("actual") - F.col("yhat"), "blend_")
    )
    errors = fitted.join(blend_errors, _KEYS).select(
        *_KEYS, *(finite_or_null(F.col(name)).alias(name) for name in _ERROR_COLUMNS)
    )
    results = _save_results(
        check_series_trainability(subsets, folds, SUBSET_SERIES),
        errors,
        f"{output_dir}/results",
    )

    run_columns = {"run_id": F.lit(run_id).cast("long"), "trained_at": utc_now()}
    model_metrics = (
        _unpivot_model_metrics(results)
        .withColumns(run_columns)
        .withColumn("model_id", model_id("run_id", *MODEL_KEY))
    )
    models = ensemble.to_model_rows(fitted, feature_settings, _KEYS)
    ModelStore(spark, f"{output_dir}/models").save(
        models.join(model_metrics, list(MODEL_KEY))
    )
    log_metrics(model_metrics, f"{output_dir}/metrics")
    overwrite_partitions(
        _summarize_run(results).withColumns(run_columns), f"{output_dir}/runs", "run_id"
    )
    return results


def save_subsets(df: DataFrame, output_dir: str) -> DataFrame:
    """Impute and split ``df``, then overwrite ``subset=cleaned`` and ``subset=outliers`` in ``output_dir``."""
    subsets = split_outliers(impute_target(df).drop("fill_method"))
    subsets, counts = observe_counts(
        subsets, **{name: F.col("subset") == name for name in SUBSETS}
    )
    stored = save_parquet(subsets, output_dir, partition_by=["subset"])
    log.info(
        "of %d rows, %d are cleaned and %d are outliers",
        counts["rows"],
        counts[CLEANED],
        counts[OUTLIERS],
    )
    return stored


def _tune_and_fit(
    packed: DataFrame, folds: FoldSettings, search: SearchSettings
) -> DataFrame:
    """Return both final models for each series with their backtest errors. All branches are co-partitioned."""

    def prepare_errors_for_join(
        model: str, errors: DataFrame, *extra_columns: str
    ) -> DataFrame:
        metric_columns = (
            F.col(metric).alias(f"{model}_{metric}") for metric in ("mae", "rmse")
        )
        return repartition_by_series(
            errors.select(*_KEYS, *extra_columns, *metric_columns), SUBSET_SERIES
        ).hint("merge")

    # Reuse the best trial's errors as the boosted model's backtest to avoid refitting its folds.
    best_trials = boosted.tune(packed, search, folds, SUBSET_SERIES).filter("is_best")
    seasonal_errors = compute_backtest_errors(
        seasonal.backtest(packed, folds, SUBSET_SERIES), _KEYS
    )
    tuned = packed.join(
        prepare_errors_for_join("boosted", best_trials, "params"), _KEYS
    ).join(prepare_errors_for_join("seasonal", seasonal_errors), _KEYS)
    return ensemble.fit(tuned, F.col("params"))


def _invalidate_unscored_models(fitted: DataFrame) -> DataFrame:
    """Mark models without a finite backtest RMSE as failed, and set every failed model and its metrics to null."""
    for model_type in MODEL_TYPES:
        error = F.coalesce(
            f"{model_type}_error",
            F.when(
                finite_or_null(F.col(f"{model_type}_rmse")).isNull(),
                "no_finite_backtest_error",
            ),
        )
        model_columns = {
            name: F.when(error.isNull(), F.col(name))
            for name in (
                f"{model_type}_model",
                f"{model_type}_mae",
                f"{model_type}_rmse",
            )
        }
        fitted = fitted.withColumns({f"{model_type}_error": error, **model_columns})
    return fitted


def _save_failures(fitted: DataFrame, path: str) -> None:
    errors = fitted.select(
        *_KEYS,
        *(F.col(f"{model_type}_error").alias(model_type) for model_type in MODEL_TYPES),
    )
    failures, counts = observe_counts(
        errors.unpivot(_KEYS, None, "model_type", "reason").dropna(subset=["reason"])
    )
    save_parquet(failures, path)
    if counts["rows"]:
        log.warning("%d models failed; the reasons are in %s", counts["rows"], path)


def _save_results(series: DataFrame, errors: DataFrame, path: str) -> DataFrame:
    status = F.col("status")
    outcome = (
        F.when(status != TRAINABLE, status)
        .when(F.isnull("blend_mae"), "failed")
        .otherwise("trained")
    )
    results = series.join(errors, _KEYS, "left").select(
        *_KEYS, "n_rows", outcome.alias("status"), *_ERROR_COLUMNS
    )
    results, counts = observe_counts(
        results, trained=status == "trained", failed=status == "failed"
    )
    stored = save_parquet(results, path)
    n_skipped = counts["rows"] - counts["trained"] - counts["failed"]
    level = logging.WARNING if counts["failed"] else logging.INFO
    log.log(
        level,
        "%d series trained, %d skipped, %d failed; see %s",
        counts["trained"],
        n_skipped,
        counts["failed"],
        path,
    )
    return stored


def _summarize_run(results: DataFrame) -> DataFrame:
    """Count series and rows by subset and status (trained, failed or the skip reason)."""
    return results.groupBy("subset", "status").agg(
        F.count("*").alias("n_series"), F.sum("n_rows").alias("n_rows")
    )


def _unpivot_model_metrics(results: DataFrame) -> DataFrame:
    model_structs = [
        F.struct(
            F.lit(model).alias("model_type"),
            F.struct(
                F.col(f"{model}_mae").alias("mae"), F.col(f"{model}_rmse").alias("rmse")
            ).alias("metrics"),
        )
        for model in _EVALUATED_MODELS
    ]
    return results.filter(F.col("status") == "trained").select(
        *_KEYS, F.inline(F.array(*model_structs))
    )
