"""Queries for per-product model training, backtesting and inference."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.functions.parsing import finite_or_null
from ordercast.models import boosted, ensemble, seasonal, trend
from ordercast.models.packing import pack_training_series, unpack_series
from ordercast.operators.evaluation import select_best_trials
from ordercast.operators.outliers import CLEANED
from ordercast.plans import forecasting, retraining
from ordercast.plans.outcomes import train_without_imputation
from ordercast.plans.training import run_training_job
from ordercast.plans.tuned_forecast import run_tuned_forecast_job
from ordercast.queries.catalog import table, table_path
from ordercast.queries.features import build_history_features, store_history_features
from ordercast.schema import DEMAND
from ordercast.session import materialize, scratch_path
from ordercast.settings import FeatureSettings
from ordercast.sources.tables import save_parquet

_HISTORY_COLUMN_MAPPING = {"ds": "order_date", "actual": "quantity"}


def trend_fit(spark: SparkSession, data: str) -> DataFrame:
    """Fit a linear trend to each product's monthly demand to identify growth or decline."""
    return trend.fit_trends(_load_history(spark, data))


def trend_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Return per-fold backtest errors for each product's linear trend model."""
    return trend.backtest_trends(_load_history(spark, data))


def seasonal_fit(spark: SparkSession, data: str) -> DataFrame:
    """Fit and save a piecewise linear trend with yearly seasonality per product, and return both components."""
    training_series = pack_training_series(_load_history(spark, data))
    fitted = _store_models(
        training_series.withColumn("seasonal_model", seasonal.fit(F.col("rows")))
    )
    components = seasonal.decompose(fitted).withColumnsRenamed(_HISTORY_COLUMN_MAPPING)
    return components.select(
        "product_id",
        "order_date",
        "quantity",
        "n_changepoints",
        "trend",
        "seasonal",
        "yhat",
    )


def seasonal_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Return out-of-fold predictions from the seasonal model."""
    predictions = seasonal.backtest(pack_training_series(_load_history(spark, data)))
    return forecasting.save_backtest(predictions, scratch_path(spark, "backtest"))


def boosted_fit(spark: SparkSession, data: str) -> DataFrame:
    """Fit and save boosted trees per product, and return their in-sample predictions."""
    rows_col = F.col("rows")
    fitted = _store_models(
        _build_training_series(spark, data).withColumn(
            "boosted_model", boosted.fit(rows_col, boosted.params())
        )
    )
    predictions = unpack_series(
        fitted,
        DEMAND.keys,
        "rows",
        yhat=boosted.predict(F.col("boosted_model"), rows_col),
    )
    return predictions.withColumnsRenamed(_HISTORY_COLUMN_MAPPING)


def tune_boosted(spark: SparkSession, data: str) -> DataFrame:
    """Return the backtest MAE of 20 hyperparameter trials per product and flag the best trial."""
    return boosted.tune(_build_training_series(spark, data)).select(
        "product_id", "trial_no", "params.*", "mae", "is_best"
    )


def boosted_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Return out-of-fold predictions from boosted trees using each product's best logged hyperparameters."""
    best_trials = select_best_trials(
        table(spark, data, "tuning_trials").filter(F.col("subset") == CLEANED)
    )
    series_with_params = boosted.with_logged_settings(
        _build_training_series(spark, data), best_trials
    )
    predictions = boosted.backtest(series_with_params, ["product_id", "trial_id"])
    predictions = predictions.select(
        "product_id", "fold", "ds", "trial_id", "actual", "yhat"
    )
    return forecasting.save_backtest(predictions, scratch_path(spark, "backtest"))


def ensemble_backtest(spark: SparkSession, data: str) -> DataFrame:
    """Return out-of-fold predictions from the seasonal and boosted models, along with their mean."""
    return forecasting.save_backtest(
        ensemble.backtest(_build_training_series(spark, data)),
        scratch_path(spark, "backtest"),
    )


def ensemble_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Return a blended three-month forecast for each product."""
    holidays = table(spark, data, "public_holidays")
    return forecasting.forecast_history(
        _load_history(spark, data), holidays, scratch_path(spark, "forecast")
    )


def tuned_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Forecast three months from saved models, with boosted trees tuned per product on leakage-free features."""
    history_path = table_path(data, "monthly_history")
    holidays_path = table_path(data, "public_holidays")
    return run_tuned_forecast_job(
        spark, history_path, holidays_path, scratch_path(spark, "forecast")
    )


def orders_to_forecast(spark: SparkSession, data: str) -> DataFrame:
    """Build a three-month forecast per product from the raw order lines."""
    lines_path = table_path(data, "po_lines")
    holidays_path = table_path(data, "public_holidays")
    return forecasting.run_forecast_job(
        spark, lines_path, holidays_path, scratch_path(spark, "forecast")
    )


def train_all_series(spark: SparkSession, data: str) -> DataFrame:
    """Run the full training job and return each series' status and error metrics for both models and their blend."""
    return run_training_job(
        spark, store_history_features(spark, data), scratch_path(spark, "training")
    )


def training_outcomes(spark: SparkSession, data: str) -> DataFrame:
    """Train without imputation and report each product's model statuses, failure reasons and resulting blend."""
    return train_without_imputation(
        build_history_features(spark, data), scratch_path(spark, "training")
    )


def score_saved_models(spark: SparkSession, data: str) -> DataFrame:
    """Fit and save models with each product's last three months held out, then reload them to score all months."""
    recency_rank = F.row_number().over(DEMAND.whole.orderBy(F.desc("order_date")))
    features = materialize(
        build_history_features(spark, data)
        .dropna(subset=["quantity"])
        .withColumn("is_new", recency_rank <= 3)
    )
    models_path = scratch_path(spark, "models")
    save_parquet(forecasting.fit_models(features.filter(~F.col("is_new"))), models_path)
    predictions = (
        forecasting.score_features(features, models_path)
        .withColumnsRenamed(_HISTORY_COLUMN_MAPPING)
        .drop("quantity")
    )
    return features.select("product_id", "order_date", "quantity", "is_new").join(
        predictions, ["product_id", "order_date"]
    )


def retrain_changed_series(spark: SparkSession, data: str) -> DataFrame:
    """Register models trained without the latest month, retrain only the series it changed, and forecast next month."""
    history = _load_history(spark, data).filter(
        finite_or_null(F.col("quantity")).isNotNull()
    )
    latest_month = F.lit(history.agg(F.max("order_date")).first()[0]).cast("date")
    registry_path = scratch_path(spark, "model-registry")
    retraining.retrain_changed(
        history.filter(F.col("order_date") < latest_month), registry_path, run_no=1
    )
    return retraining.forecast_next_month(
        retraining.retrain_changed(history, registry_path, run_no=2)
    )


def _load_history(spark: SparkSession, data: str) -> DataFrame:
    return table(spark, data, "monthly_history")


def _build_training_series(spark: SparkSession, data: str) -> DataFrame:
    return pack_training_series(
        build_history_features(spark, data), FeatureSettings().columns
    )


def _store_models(fitted: DataFrame) -> DataFrame:
    fitted = materialize(fitted)
    save_parquet(
        ensemble.to_model_rows(fitted, FeatureSettings()),
        scratch_path(fitted.sparkSession, "models"),
    )
    return fitted
