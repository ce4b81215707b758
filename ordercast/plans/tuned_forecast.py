"""Forecasts from tuned models: one job tunes and saves the models, and another loads them to forecast."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.models import boosted, ensemble
from ordercast.models.packing import pack_training_series
from ordercast.operators.features import add_features
from ordercast.operators.resample import repartition_by_series
from ordercast.plans.forecasting import forecast_with_models, read_models
from ordercast.schema import DEMAND
from ordercast.settings import (
    BlendWeights,
    FeatureSettings,
    FoldSettings,
    SearchSettings,
)
from ordercast.sources.by_suffix import read_table
from ordercast.sources.filesystem import require_disjoint_paths
from ordercast.sources.tables import save_parquet

_KEYS = list(DEMAND.keys)


def run_tuning_job(
    spark: SparkSession,
    history_path: str,
    holidays_path: str,
    models_path: str,
    search: SearchSettings = SearchSettings(),
    folds: FoldSettings = FoldSettings(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Tune each product's boosted model on past-only features, then fit and save it along with a seasonal model.

    Each saved model includes the best ``params`` for its series, their ``backtest_mae`` and the feature settings.
    """
    require_disjoint_paths(spark, [history_path, holidays_path], [models_path])
    past_only_settings = replace(settings, include_current=False)
    features = add_features(
        read_table(spark, history_path),
        read_table(spark, holidays_path),
        past_only_settings,
    )
    packed = pack_training_series(features, past_only_settings.columns, folds)
    best_trials = boosted.tune(packed, search, folds).filter("is_best")
    best_params = repartition_by_series(
        best_trials.select(*_KEYS, "params", F.col("mae").alias("backtest_mae"))
    )
    fitted = ensemble.fit(
        packed.join(best_params.hint("merge"), _KEYS), F.col("params")
    )
    return save_parquet(
        ensemble.to_model_rows(fitted, past_only_settings, best_params.columns),
        models_path,
    )


def run_stored_forecast_job(
    spark: SparkSession,
    history_path: str,
    holidays_path: str,
    models_path: str,
    output_dir: str,
    horizon: int = 3,
    weights: BlendWeights = BlendWeights(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Forecast with the models at ``models_path``, without refitting, and write the results to ``output_dir``."""
    require_disjoint_paths(
        spark,
        [history_path, holidays_path, models_path],
        [f"{output_dir}/forecasts", f"{output_dir}/without_model"],
    )
    inputs = (
        read_table(spark, history_path),
        read_table(spark, holidays_path),
        read_models(spark, models_path),
    )
    return forecast_with_models(*inputs, output_dir, horizon, weights, settings)


def run_tuned_forecast_job(
    spark: SparkSession,
    history_path: str,
    holidays_path: str,
    output_dir: str,
    horizon: int = 3,
    weights: BlendWeights = BlendWeights(),
    search: SearchSettings = SearchSettings(),
    folds: FoldSettings = FoldSettings(),
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Run the tuning and forecast jobs in ``output_dir``, and return the forecasts with the tuned hyperparameters."""
    models_path = f"{output_dir}/models"
    models = run_tuning_job(
        spark, history_path, holidays_path, models_path, search, folds, settings
    )
    forecasts = run_stored_forecast_job(
        spark,
        history_path,
        holidays_path,
        models_path,
        output_dir,
        horizon,
        weights,
        settings,
    )
    forecasts_with_params = forecasts.join(
        models.select(*_KEYS, "params", "backtest_mae").distinct(), _KEYS
    )
    return forecasts_with_params.select(
        *_KEYS, "step", "ds", "params.*", "backtest_mae", "seasonal", "boosted", "yhat"
    )
