"""Incremental retraining of products whose history has changed since their latest registered model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.naming import model_id, utc_now
from ordercast.functions.periods import end_of_period
from ordercast.models import seasonal
from ordercast.models.packing import pack_training_series
from ordercast.session import materialize
from ordercast.sources.model_store import ModelRegistry


def retrain_changed(
    history: DataFrame, registry_path: str, run_no: int
) -> ModelRegistry:
    """Fit and register a seasonal model for each product whose training data changed since its latest model.

    Every model records a fingerprint of its training rows. This detects corrected and deleted months as
    well as new ones, and makes reruns idempotent.
    """
    packed = pack_training_series(history).withColumn("fingerprint", F.xxhash64("rows"))
    registry = ModelRegistry.open_or_create(
        registry_path, like=_fit_seasonal_models(packed, run_no)
    )
    if registry.table.is_written():
        latest_fingerprints = registry.latest().select("product_id", "fingerprint")
        packed = packed.join(
            latest_fingerprints, latest_fingerprints.columns, "left_anti"
        )
    registry.register(
        materialize(_fit_seasonal_models(packed, run_no)).dropna(subset=["payload"])
    )
    return registry


def forecast_next_month(registry: ModelRegistry) -> DataFrame:
    """Return each product's latest model with its forecast ``yhat`` for the month ``ds`` after its training data."""
    models = registry.latest().withColumn(
        "ds", end_of_period(F.col("last_date"), "month", ahead=1)
    )
    yhat = seasonal.predict(F.col("payload"), F.array(F.struct("ds")))[0]
    return models.select(
        "product_id",
        "model_version",
        "run_no",
        "n_rows",
        "last_date",
        "ds",
        yhat.alias("yhat"),
    )


def _fit_seasonal_models(packed: DataFrame, run_no: int) -> DataFrame:
    return packed.withColumn("run_no", F.lit(run_no)).select(
        model_id("product_id", "run_no", "fingerprint").alias("model_id"),
        F.lit("all").alias("subset"),
        "product_id",
        F.lit("seasonal").alias("model_type"),
        utc_now().alias("trained_at"),
        "run_no",
        "fingerprint",
        F.size("rows").cast("long").alias("n_rows"),
        F.array_max("rows.ds").alias("last_date"),
        seasonal.fit(F.col("rows")).alias("payload"),
    )
