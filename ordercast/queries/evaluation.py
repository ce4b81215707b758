"""Evaluation, blending and model selection queries over logged predictions and tuning trials."""

from pyspark.sql import DataFrame, SparkSession

from ordercast.operators import evaluation, quantile_evaluation
from ordercast.plans.forecasting import blend_logged_forecasts
from ordercast.queries.catalog import table
from ordercast.session import scratch_path
from ordercast.settings import EQUAL_WEIGHTS
from ordercast.sources.tables import save_json


def blend_forecasts(spark: SparkSession, data: str) -> DataFrame:
    """Blend both models' logged forecasts into one forecast per series and future month."""
    return blend_logged_forecasts(
        table(spark, data, "model_forecasts"), scratch_path(spark, "without-forecast")
    )


def fold_errors(spark: SparkSession, data: str) -> DataFrame:
    """Compute error metrics per model and backtest fold."""
    forecast_log, history = _load_log_and_history(spark, data)
    scored = evaluation.join_actuals(
        evaluation.get_backtest_predictions(forecast_log).distinct(), history
    )
    return evaluation.compute_fold_errors(
        scored, [*evaluation.SERIES_KEY, "model_type"]
    )


def fold_mean_errors(spark: SparkSession, data: str) -> DataFrame:
    """Compare each model's mean fold errors with a naive baseline, and flag the better model."""
    return evaluation.compare_models(*_load_log_and_history(spark, data))


def blend_fit_errors(spark: SparkSession, data: str) -> DataFrame:
    """Compute the in-sample errors of the weighted blend."""
    return evaluation.compute_blend_fit_errors(*_load_log_and_history(spark, data))


def blend_backtest_errors(spark: SparkSession, data: str) -> DataFrame:
    """Compute the out-of-fold errors of an equal-weight blend."""
    forecast_log, history = _load_log_and_history(spark, data)
    blended = evaluation.add_blended_prediction(
        evaluation.pivot_model_predictions(
            evaluation.get_backtest_predictions(forecast_log), "fold"
        ),
        EQUAL_WEIGHTS,
    )
    return evaluation.compute_backtest_errors(
        evaluation.join_actuals(blended, history), evaluation.SERIES_KEY
    )


def blend_weight_search(spark: SparkSession, data: str) -> DataFrame:
    """Find the blend weight with the lowest backtest error for each series."""
    return evaluation.search_blend_weight(*_load_log_and_history(spark, data))


def best_trial(spark: SparkSession, data: str) -> DataFrame:
    """Return the best boosted model hyperparameters from each logged search."""
    return (
        evaluation.select_best_trials(table(spark, data, "tuning_trials"))
        .select("*", "params.*")
        .drop("params")
    )


def quantile_loss(spark: SparkSession, data: str) -> DataFrame:
    """Compute the loss and calibration of the logged quantile forecasts per epoch and quantile level."""
    return quantile_evaluation.compute_quantile_loss(
        _load_scored_quantiles(spark, data)
    )


def holdout_errors(spark: SparkSession, data: str) -> DataFrame:
    """Write the pooled errors of the logged median forecasts per epoch to a JSON report, and read it back."""
    errors = quantile_evaluation.compute_median_forecast_errors(
        _load_scored_quantiles(spark, data)
    )
    return save_json(errors, scratch_path(spark, "holdout-errors"))


def best_checkpoint(spark: SparkSession, data: str) -> DataFrame:
    """Identify the logged epoch that early stopping would have selected."""
    return quantile_evaluation.select_best_checkpoint(
        _load_scored_quantiles(spark, data)
    )


def _load_log_and_history(
    spark: SparkSession, data: str
) -> tuple[DataFrame, DataFrame]:
    return table(spark, data, "model_forecasts"), table(spark, data, "monthly_history")


def _load_scored_quantiles(spark: SparkSession, data: str) -> DataFrame:
    forecasts = table(spark, data, "quantile_forecasts")
    records = table(spark, data, "demand_records")
    return quantile_evaluation.join_forecasts_to_actuals(forecasts, records)
