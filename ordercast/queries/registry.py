"""Queries that store, version and track the models in ``model_log``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.plans.tracking import log_metrics
from ordercast.queries.catalog import table
from ordercast.session import scratch_path
from ordercast.sources.model_store import MODEL_KEY, ModelRegistry, ModelStore


def save_models(spark: SparkSession, data: str) -> DataFrame:
    """Save each model under a sanitised, timestamped name and list the stored models."""
    store = ModelStore(spark, scratch_path(spark, "model-store"))
    store.save(table(spark, data, "model_log"))
    return store.inventory()


def register_model_versions(spark: SparkSession, data: str) -> DataFrame:
    """Assign each unregistered model the next version for its key and return all registry entries."""
    models = table(spark, data, "model_log")
    registry = ModelRegistry.open_or_create(
        scratch_path(spark, "model-registry"), like=models
    )
    registry.adopt(models.filter(F.col("model_version").isNotNull()))
    registry.register(models.filter(F.col("model_version").isNull()))
    return registry.read().select(
        "model_id", *MODEL_KEY, "model_version", "is_new", "is_latest"
    )


def run_metrics(spark: SparkSession, data: str) -> DataFrame:
    """Log the error metrics for all runs and return them in long format."""
    return log_metrics(table(spark, data, "model_log"), scratch_path(spark, "metrics"))
