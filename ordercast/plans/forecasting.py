"""Per-product forecasting: model training and storage, backtest reports, scoring and the end-to-end pipeline."""

import json
import logging
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.counters import observe_counts
from ordercast.models import ensemble
from ordercast.models.packing import pack_series, pack_training_series
from ordercast.operators.evaluation import (
    compute_backtest_errors,
    blend_future_forecasts,
    find_series_without_forecast,
)
from ordercast.operators.features import add_features, get_feature_settings
from ordercast.operators.outliers import CLEANED, split_outliers
from ordercast.plans.features import read_features, run_feature_job
from ordercast.schema import DEMAND
from ordercast.settings import BlendWeights, FeatureSettings
from ordercast.sources import filesystem
from ordercast.sources.by_suffix import read_table
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.model_store import ModelStore
from ordercast.sources.tables import (
    fingerprint_files,
    read_parquet,
    load_or_build,
    save_parquet,
)

log = logging.getLogger(__name__)

_STAGES = ("features", "models", "forecasts")


def run_forecast_job(
    spark: SparkSession,
    lines: str,
    holidays: str,
    folder: str,
    horizon: int = 3,
    weights: BlendWeights = BlendWeights(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Forecast from raw order lines by running the ``features``, ``models`` and ``forecasts`` stages.

    ``folder`` is tied to a single run: rerunning with the same folder reuses completed stages,
    and fails if the settings or input files have changed.
    Outlier periods are excluded from training, but their values still appear in lag features.
    """
    filesystem.require_disjoint_paths(
        spark, [lines, holidays], [f"{folder}/{stage}" for stage in _STAGES]
    )
    input_fingerprint = fingerprint_files(spark, lines, holidays)
    run_config = {
        "inputs": input_fingerprint,
        "horizon": horizon,
        **asdict(weights),
        **asdict(settings),
    }
    filesystem.claim_run_folder(spark, folder, json.dumps(run_config))
    if not filesystem.is_write_complete(spark, f"{folder}/features"):
        run_feature_job(spark, lines, holidays, f"{folder}/features", settings)
    past_only_settings = replace(settings, include_current=False)
    holidays_df = read_table(spark, holidays)
    demand_df = read_features(spark, f"{folder}/features", settings)
    inliers_df = split_outliers(
        add_features(demand_df, holidays_df, past_only_settings)
    ).filter(F.col("subset") == CLEANED)
    models_df = load_or_build(
        spark, f"{folder}/models", partial(fit_models, inliers_df, past_only_settings)
    )
    forecastable_df = demand_df.join(models_df, list(DEMAND.keys), "left_semi")
    build_forecasts = partial(
        ensemble.forecast,
        forecastable_df,
        models_df,
        holidays_df,
        past_only_settings,
        horizon,
        weights,
    )
    return load_or_build(spark, f"{folder}/forecasts", build_forecasts)


def forecast_history(
    history_df: DataFrame,
    holidays: DataFrame,
    folder: str,
    horizon: int = 3,
    weights: BlendWeights = BlendWeights(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Fit seasonal and boosted models to each series in ``history_df`` and forecast ``horizon`` periods.

    Writes ``models``, ``forecasts`` and ``without_model`` (products with no forecast) under ``folder``.
    """
    past_only_settings = replace(settings, include_current=False)
    models_df = save_parquet(
        fit_models(
            add_features(history_df, holidays, past_only_settings), past_only_settings
        ),
        f"{folder}/models",
    )
    return forecast_with_models(
        history_df, holidays, models_df, folder, horizon, weights, settings
    )


def forecast_with_models(
    history_df: DataFrame,
    holidays: DataFrame,
    models: DataFrame,
    folder: str,
    horizon: int = 3,
    weights: BlendWeights = BlendWeights(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write ``forecasts`` and ``without_model`` using stored ``models``, which must match the past-only features."""
    past_only_settings = replace(settings, include_current=False)
    join_keys = list(DEMAND.keys)
    ensemble.require_matching_features(models, past_only_settings)
    _save_missing_forecasts(
        history_df.select(*join_keys).distinct().join(models, join_keys, "left_anti"),
        f"{folder}/without_model",
    )
    forecastable_df = history_df.join(models, join_keys, "left_semi")
    forecasts_df = ensemble.forecast(
        forecastable_df, models, holidays, past_only_settings, horizon, weights
    )
    return save_parquet(forecasts_df, f"{folder}/forecasts")


def fit_models(
    features: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Fit a seasonal and a boosted model for each product with enough rows, and return the model table."""
    settings = get_feature_settings(features, settings)
    return ensemble.to_model_rows(
        ensemble.fit(pack_training_series(features, settings.columns)), settings
    )


def read_models(spark: SparkSession, path: str, subset: str = CLEANED) -> DataFrame:
    """Read the model table at ``path``. For a training job's model store, return the latest models for ``subset``."""
    if KeyedTable.exists(spark, path):
        return ModelStore(spark, path).latest().filter(F.col("subset") == subset)
    return read_parquet(spark, path)


def score_features(
    features: DataFrame,
    models: str,
    weights: BlendWeights = BlendWeights(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Score the feature rows of every product that has a model stored at ``models``, without refitting.

    Raises an error if the features and the models were built with different settings.
    """
    settings = get_feature_settings(features, settings)
    models_df = ensemble.require_matching_features(
        read_models(features.sparkSession, models), settings
    )
    series_with_models_df = ensemble.with_models(
        pack_series(features, settings.columns), models_df
    )
    return ensemble.score(
        series_with_models_df.dropna(
            how="all", subset=["seasonal_model", "boosted_model"]
        ),
        weights,
    )


def run_scoring_job(
    spark: SparkSession,
    features: str,
    models: str,
    output: str,
    weights: BlendWeights = BlendWeights(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Score a stored feature table with stored models and write the predictions to ``output``."""
    filesystem.require_disjoint_paths(spark, [features, models], [output])
    return save_parquet(
        score_features(
            read_features(spark, features, settings), models, weights, settings
        ),
        output,
    )


def save_backtest(predictions_df: DataFrame, folder: str) -> DataFrame:
    """Write out-of-fold ``predictions`` and each product's mean ``errors`` across folds under ``folder``."""
    saved_df = save_parquet(predictions_df, f"{folder}/predictions")
    save_parquet(compute_backtest_errors(saved_df, DEMAND.keys), f"{folder}/errors")
    log.info("backtest errors per product are in %s/errors", folder)
    return saved_df


def blend_logged_forecasts(
    forecast_log_df: DataFrame,
    missing_forecasts_path: str,
    weights: BlendWeights = BlendWeights(),
) -> DataFrame:
    """Blend the future rows of a forecast log.

    Series with no forecast from either model are written to ``missing_forecasts_path``.
    """
    _save_missing_forecasts(
        find_series_without_forecast(forecast_log_df), missing_forecasts_path
    )
    return blend_future_forecasts(forecast_log_df, weights)


def _save_missing_forecasts(series: DataFrame, path: str) -> None:
    series, counts = observe_counts(series)
    save_parquet(series, path)
    if counts["rows"]:
        log.warning(
            "%d series have no forecast from either model; they are listed in %s",
            counts["rows"],
            path,
        )
