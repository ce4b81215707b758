"""A weighted ensemble of the seasonal and boosted models: fitting, scoring, backtesting and forecasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.errors import SettingsError
from ordercast.models import boosted, seasonal
from ordercast.models.packing import rows_with_target, split_folds, unpack_series
from ordercast.operators.evaluation import MODEL_TYPES, add_blended_prediction
from ordercast.operators.features import (
    add_calendar_features,
    collect_series_tails,
    explode_horizon,
)
from ordercast.operators.resample import repartition_by_series
from ordercast.schema import DEMAND, Series
from ordercast.session import get_task_count_for_bytes
from ordercast.settings import (
    CALENDAR_FEATURES,
    EQUAL_WEIGHTS,
    BlendWeights,
    FeatureSettings,
    FoldSettings,
)
from ordercast.sources.tables import estimate_input_bytes

# Approximate upper limit on the size of stored models and series data per inference task.
MODEL_BYTES_PER_TASK = 64 * 2**20


def fit(packed_df: DataFrame, tree_params: Column | None = None) -> DataFrame:
    """Fit both models, adding ``seasonal_model`` and ``boosted_model``, or the matching ``*_error`` on failure.

    The seasonal model skips rows with a missing target. The boosted model does not, because such rows also
    invalidate its features.
    """
    rows = F.col("rows")
    results = {
        "seasonal": seasonal.attempt(rows_with_target(rows)),
        "boosted": boosted.try_fit(
            rows, boosted.params() if tree_params is None else tree_params
        ),
    }
    columns = {
        f"{model_type}_{field}": result[field]
        for model_type, result in results.items()
        for field in ("model", "error")
    }
    return packed_df.withColumns(columns)


def to_model_rows(
    fitted_df: DataFrame,
    features: FeatureSettings,
    keep_cols: Sequence[str] = DEMAND.keys,
) -> DataFrame:
    """Unpivot models for storage: one row per ``model_type``, with its ``payload`` and ``feature_settings``."""
    model_structs = [
        F.struct(
            F.lit(model_type).alias("model_type"),
            F.col(f"{model_type}_model").alias("payload"),
        )
        for model_type in MODEL_TYPES
        if f"{model_type}_model" in fitted_df.columns
    ]
    models_df = fitted_df.select(
        *keep_cols,
        F.inline(F.array(*model_structs)),
        F.lit(features.to_json()).alias("feature_settings"),
    )
    return models_df.filter(F.col("payload").isNotNull())


def require_matching_features(
    models: DataFrame, features: FeatureSettings
) -> DataFrame:
    """Return ``models`` unchanged, or raise if any boosted model was fitted with different feature settings."""
    mismatched_df = models.filter(
        (F.col("model_type") == "boosted")
        & (F.col("feature_settings") != features.to_json())
    )
    if mismatch := mismatched_df.select("feature_settings").first():
        raise SettingsError(
            f"the models were fitted on features with {mismatch[0]}, not with {features.to_json()}"
        )
    return models


def with_models(
    packed_df: DataFrame, models: DataFrame, series: Series = DEMAND
) -> DataFrame:
    """Left join stored models onto packed series. Missing models are null."""
    model_cols = [
        F.max(F.when(F.col("model_type") == model_type, F.col("payload"))).alias(
            f"{model_type}_model"
        )
        for model_type in MODEL_TYPES
    ]
    n_partitions = _join_partition_count(packed_df, models)
    pivoted_df = (
        repartition_by_series(models, series, n_partitions)
        .groupBy(*series.keys)
        .agg(*model_cols)
    )
    # Models are large and grow with the number of series, so use a sort-merge join rather than a broadcast.
    return repartition_by_series(packed_df, series, n_partitions).join(
        pivoted_df.hint("merge"), list(series.keys), "left"
    )


def score(
    fitted_df: DataFrame,
    weights: BlendWeights = BlendWeights(),
    series: Series = DEMAND,
) -> DataFrame:
    """Unpack every row with its ``seasonal`` and ``boosted`` predictions and their blend ``yhat``."""
    predictions = {
        "seasonal": seasonal.predict(F.col("seasonal_model"), F.col("rows")),
        "boosted": boosted.predict(F.col("boosted_model"), F.col("rows")),
    }
    return add_blended_prediction(
        unpack_series(fitted_df, series.keys, "rows", **predictions), weights
    )


def backtest(
    packed_df: DataFrame,
    weights: BlendWeights = EQUAL_WEIGHTS,
    folds: FoldSettings = FoldSettings(),
    series: Series = DEMAND,
) -> DataFrame:
    """Return every test row with the blended prediction of both models, fitted only on rows before its ``fold``."""
    predictions = {
        "seasonal": seasonal.fold_predictions(),
        "boosted": boosted.predict_fold(boosted.params()),
    }
    return add_blended_prediction(
        unpack_series(
            split_folds(packed_df, folds), [*series.keys, "fold"], "test", **predictions
        ),
        weights,
    )


def forecast(
    history: DataFrame,
    models: DataFrame,
    holidays: DataFrame,
    features: FeatureSettings,
    horizon: int = 3,
    weights: BlendWeights = BlendWeights(),
    series: Series = DEMAND,
) -> DataFrame:
    """Forecast the next ``horizon`` periods for each series in ``history`` using stored models.

    If a series has only one model, that model gets full weight. With neither, its rows are kept with a null ``yhat``.
    """
    history = repartition_by_series(
        history, series, _join_partition_count(history, models)
    )
    tails_df = collect_series_tails(
        history, max(features.lags, features.window), series
    )
    future_df = explode_horizon(
        tails_df, F.col("tail")[0]["day"], horizon, features.period
    )
    row_struct = F.struct(
        "step", "ds", F.array(*CALENDAR_FEATURES).cast("array<double>").alias("inputs")
    )
    packed_df = (
        add_calendar_features(future_df, holidays, features.country, "ds")
        .groupBy(*series.keys)
        .agg(
            F.sort_array(F.collect_list(row_struct)).alias("rows"),
            F.first(F.reverse("tail.value")).alias("recent"),
        )
    )
    rows = F.col("rows")
    predictions = {
        "seasonal": seasonal.predict(F.col("seasonal_model"), rows),
        "boosted": boosted.forecast(
            F.col("boosted_model"), rows, F.col("recent"), features
        ),
    }
    forecast_df = add_blended_prediction(
        unpack_series(
            with_models(packed_df, models, series), series.keys, "rows", **predictions
        ),
        weights,
    )
    return forecast_df.select(*series.keys, "step", "ds", *MODEL_TYPES, "yhat")


def _join_partition_count(series_df: DataFrame, models: DataFrame) -> int:
    """Return a common partition count for both sides of the join, so that the models are shuffled only once."""
    return get_task_count_for_bytes(
        models.sparkSession,
        max(estimate_input_bytes(series_df), estimate_input_bytes(models)),
        MODEL_BYTES_PER_TASK,
    )
