"""Experiment tracking: error metrics for all runs in one long-format table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.parsing import finite_or_null
from ordercast.operators.encoding import index_distinct_values
from ordercast.operators.grouping import Grouping
from ordercast.sources.tables import (
    empty_table,
    read_if_present,
    overwrite_partitions,
    save_parquet,
)


def unpivot_metrics(models: DataFrame) -> DataFrame:
    """Unpivot ``metrics`` to one row per model and finite metric, with names like ``cleaned_boosted_mae``.

    ``step`` is the product's index within its run and subset, which experiment trackers use as the x-axis.
    """
    steps = index_distinct_values(
        models, "product_id", "run_id", "subset"
    ).withColumnRenamed("position", "step")
    models_with_step = Grouping.measure(
        models, ["run_id", "subset", "product_id"]
    ).join(models, steps)
    id_columns = ["model_id", "run_id", "subset", "product_id", "model_type", "step"]
    unpivoted = models_with_step.select(*id_columns, "metrics.*").unpivot(
        id_columns, None, "field", "metric_value"
    )
    metric_name = F.concat_ws("_", "subset", "model_type", "field").alias("metric")
    finite_metrics = unpivoted.filter(finite_or_null(F.col("metric_value")).isNotNull())
    return finite_metrics.select(
        "model_id", metric_name, "run_id", "product_id", "step", "metric_value"
    )


def log_metrics(models: DataFrame, path: str) -> DataFrame:
    """Write model metrics partitioned by run and return the full table. Logging a run again overwrites it."""
    spark = models.sparkSession
    metrics = unpivot_metrics(models)
    overwrite_partitions(metrics, path, "run_id")
    first_finite_metric = F.coalesce(
        *(
            finite_or_null(F.col("metrics")[name])
            for name in models.schema["metrics"].dataType.names
        )
    )
    runs_without_metrics = (
        models.groupBy("run_id")
        .agg(F.count(first_finite_metric).alias("measured"))
        .filter("measured = 0")
    )
    for run in runs_without_metrics.toLocalIterator():
        save_parquet(
            empty_table(spark, metrics.drop("run_id").schema),
            f"{path}/run_id={run['run_id']}",
        )
    return read_if_present(spark, path, metrics.schema)
