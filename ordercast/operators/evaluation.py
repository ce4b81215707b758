"""Evaluation and blending of point forecasts from per-product models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.functions.metrics import (
    TOLERANCE,
    blend_forecasts,
    error_metrics,
    repeatable_mean,
)
from ordercast.functions.parsing import finite_or_null
from ordercast.operators.grouping import Grouping
from ordercast.schema import DEMAND
from ordercast.settings import BlendWeights

SERIES_KEY = ("subset", "product_id")
MODEL_TYPES = ("seasonal", "boosted")

# The grid search evaluates boosted model weights of 0/10, 1/10, ..., 10/10.
_WEIGHT_STEPS = 10


def get_logged_predictions(log_df: DataFrame, *phases: str) -> DataFrame:
    """Return the finite predictions for the given phases from a forecast log. Duplicates are not removed."""
    valid_df = log_df.filter(
        F.col("phase").isin(*phases) & finite_or_null(F.col("yhat")).isNotNull()
    )
    return valid_df.select(*SERIES_KEY, "model_type", "phase", "fold", "ds", "yhat")


def get_backtest_predictions(log_df: DataFrame) -> DataFrame:
    """Return the finite predictions that belong to a backtest fold."""
    return (
        get_logged_predictions(log_df, "test")
        .filter(F.col("fold").isNotNull())
        .drop("phase")
    )


def get_actuals(history_df: DataFrame) -> DataFrame:
    """Return the rows of ``history_df`` with finite quantities as ``product_id``, ``ds`` and ``actual``."""
    valid_df = history_df.filter(finite_or_null(F.col("quantity")).isNotNull())
    return valid_df.select(
        "product_id", F.col("order_date").alias("ds"), F.col("quantity").alias("actual")
    )


def join_actuals(predictions_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Inner join predictions with the actuals in ``history_df`` on product and date."""
    return predictions_df.join(get_actuals(history_df), ["product_id", "ds"])


def pivot_model_predictions(predictions_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Pivot predictions into nullable ``seasonal`` and ``boosted`` columns per series, date and ``extra_keys``.

    A single aggregation both deduplicates rows and avoids a full outer join between the two models.
    """
    model_type = F.col("model_type")
    model_columns = [
        F.max(F.when(model_type == name, F.col("yhat"))).alias(name)
        for name in MODEL_TYPES
    ]
    return (
        predictions_df.filter(model_type.isin(*MODEL_TYPES))
        .groupBy(*SERIES_KEY, *extra_keys, "ds")
        .agg(*model_columns)
    )


def add_blended_prediction(
    pivoted_df: DataFrame, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Add ``yhat``, the weighted blend of ``boosted`` and ``seasonal``."""
    return pivoted_df.withColumn(
        "yhat", blend_forecasts(F.col("boosted"), F.col("seasonal"), weights)
    )


def compute_fold_errors(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the ``mae`` and ``rmse`` of ``yhat`` against ``actual``, grouped by ``keys`` and fold."""
    metrics = error_metrics(F.col("actual") - F.col("yhat"))
    return scored_df.groupBy(*keys, "fold").agg(F.count("*").alias("n_rows"), *metrics)


def compute_backtest_errors(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_folds`` and the unweighted means of per-fold ``mae`` and ``rmse``, grouped by ``keys``."""
    # Trials often tie exactly, so use a deterministic mean to keep trial selection independent of fold order.
    means = [repeatable_mean(F.col(name)).alias(name) for name in ("mae", "rmse")]
    return (
        compute_fold_errors(scored_df, keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("n_folds"), *means)
    )


def blend_future_forecasts(
    log_df: DataFrame, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Return one blended forecast per series and future date, numbered by ``step``."""
    step = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("ds"))
    blended_df = add_blended_prediction(
        pivot_model_predictions(get_logged_predictions(log_df, "future")), weights
    )
    return blended_df.select(
        *SERIES_KEY, "ds", step.alias("step"), *MODEL_TYPES, "yhat"
    )


def find_series_without_forecast(log_df: DataFrame) -> DataFrame:
    """Return the logged series for which neither model has a finite future forecast."""
    is_valid = (
        (F.col("phase") == "future")
        & F.col("model_type").isin(*MODEL_TYPES)
        & finite_or_null(F.col("yhat")).isNotNull()
    )
    return (
        log_df.groupBy(*SERIES_KEY)
        .agg(F.count_if(is_valid).alias("usable"))
        .filter("usable = 0")
        .drop("usable")
    )


def compute_blend_fit_errors(
    log_df: DataFrame, history_df: DataFrame, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Compute the in-sample error metrics of the blended forecast for each series."""
    scored_df = join_actuals(
        add_blended_prediction(
            pivot_model_predictions(get_logged_predictions(log_df, "fit")), weights
        ),
        history_df,
    )
    return scored_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("seasonal").isNotNull() & F.col("boosted").isNotNull()).alias(
            "n_both"
        ),
        *error_metrics(F.col("actual") - F.col("yhat")),
    )


def compare_models(log_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compare each model's backtest errors with a naive last-value forecast, and flag the best model per series."""
    # A fold's first scored date always has an actual, so its lag is the last observation before the fold.
    previous_actual = F.lag("actual", 1, 0.0).over(DEMAND.whole.orderBy("ds"))
    actuals_df = get_actuals(history_df).withColumn("previous", previous_actual)
    scored_df = (
        get_backtest_predictions(log_df)
        .distinct()
        .join(actuals_df, ["product_id", "ds"])
        .repartition(*SERIES_KEY)
    )
    model_key = (*SERIES_KEY, "model_type")
    naive_forecast = F.first("previous").over(
        Window.partitionBy(*model_key, "fold").orderBy("ds")
    )
    actual = F.col("actual")
    metrics_df = (
        scored_df.withColumn("no_change", naive_forecast)
        .groupBy(*model_key, "fold")
        .agg(
            *error_metrics(actual - F.col("yhat")),
            *error_metrics(actual - F.col("no_change"), "naive_"),
        )
        .groupBy(*model_key)
        .agg(
            F.count("*").alias("n_folds"),
            *(F.avg(name).alias(name) for name in ("mae", "rmse", "naive_mae")),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEY)
    metrics_df = metrics_df.withColumn(
        "tied", F.col("mae") - F.min("mae").over(series_window) <= TOLERANCE
    )
    best_model = F.min(F.when(F.col("tied"), F.col("model_type"))).over(series_window)
    return metrics_df.withColumn("is_best", F.col("model_type") == best_model).drop(
        "tied"
    )


def search_blend_weight(
    log_df: DataFrame,
    history_df: DataFrame,
    default_weights: BlendWeights = BlendWeights(),
) -> DataFrame:
    """Run a grid search for the boosted weight with the lowest backtest MAE per series.

    Ties go to the smallest weight. The result also includes the MAE of ``default_weights``.
    """
    scored_df = join_actuals(
        pivot_model_predictions(get_backtest_predictions(log_df), "fold").dropna(
            subset=list(MODEL_TYPES)
        ),
        history_df,
    )
    weight_grid = [step / _WEIGHT_STEPS for step in range(_WEIGHT_STEPS + 1)]
    candidates = {
        f"mae_{step}": BlendWeights(weight, 1 - weight)
        for step, weight in enumerate(weight_grid)
    }
    errors = {
        name: F.abs(
            F.col("actual")
            - blend_forecasts(F.col("boosted"), F.col("seasonal"), weights)
        )
        for name, weights in (candidates | {"default_mae": default_weights}).items()
    }
    # Evaluate all eleven weights as columns of the same aggregation to avoid multiplying the row count.
    losses_df = (
        scored_df.groupBy(*SERIES_KEY, "fold")
        .agg(
            F.count("*").alias("n_pairs"),
            *(F.avg(error).alias(name) for name, error in errors.items()),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("n_pairs").alias("n_pairs"),
            *(F.avg(name).alias(name) for name in errors),
        )
    )
    results = [
        F.struct(
            F.lit(weights.boosted).alias("boosted_weight"),
            F.col(name).alias("best_mae"),
        )
        for name, weights in candidates.items()
    ]
    best_result = F.get(
        F.filter(
            F.array(*results),
            lambda result: result["best_mae"] - F.least(*candidates) <= TOLERANCE,
        ),
        0,
    )
    return losses_df.withColumn("best", best_result).select(
        *SERIES_KEY, "n_pairs", "best.*", "default_mae"
    )


def select_best_trials(trials_df: DataFrame) -> DataFrame:
    """Select the trial with the lowest mean fold MAE in each logged search, breaking ties by lowest ``trial_id``.

    ``trial_id``, ``loss`` and ``params`` are null if no trial in the search has a finite fold MAE.
    """
    finite_maes = F.filter("fold_maes", lambda mae: finite_or_null(mae).isNotNull())
    loss = F.try_divide(
        F.aggregate(finite_maes, F.lit(0.0), lambda acc, mae: acc + mae),
        F.array_size(finite_maes),
    )
    grouping = Grouping.measure(trials_df, ["run_id", *SERIES_KEY])
    losses_df = trials_df.select(
        *grouping.keys, "trial_id", "params", loss.alias("loss")
    )
    has_min_loss = F.col("loss") - F.col("lowest") <= TOLERANCE
    return (
        grouping.attach(losses_df, lowest=F.min("loss"))
        .groupBy(*grouping.keys)
        .agg(
            F.count("*").alias("n_trials"),
            F.count("loss").alias("n_scored"),
            F.min(F.when(has_min_loss, F.struct("trial_id", "loss", "params"))).alias(
                "winner"
            ),
        )
        .select(*grouping.keys, "n_trials", "n_scored", "winner.*")
    )
