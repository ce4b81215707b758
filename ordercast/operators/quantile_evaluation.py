"""Per-epoch evaluation of a global model's logged quantile forecasts."""

from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.metrics import (
    MEDIAN_INDEX,
    QUANTILE_LEVELS,
    error_metrics,
    pinball_loss,
    repeatable_mean,
)
from ordercast.functions.parsing import finite_or_null, non_negative
from ordercast.models.early_stopping import best_epoch, epochs_run
from ordercast.session import materialize
from ordercast.settings import NetworkSettings

_LEVEL_COLUMNS = [f"level_{number}" for number in range(1, len(QUANTILE_LEVELS) + 1)]


def join_forecasts_to_actuals(
    forecasts_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    """Join complete, deduplicated forecasts to each day's ``actual``, with one column per quantile level.

    Days with no record, or with a missing or negative quantity, are treated as zero demand.
    """
    level_cols = [
        F.get("quantiles", index).alias(name)
        for index, name in enumerate(_LEVEL_COLUMNS)
    ]
    valid_df = forecasts_df.filter(F.size("quantiles") == len(level_cols)).select(
        "product_id", "epoch_no", "ds", *level_cols
    )
    valid_df = valid_df.filter(
        reduce(
            and_, (finite_or_null(F.col(name)).isNotNull() for name in _LEVEL_COLUMNS)
        )
    ).distinct()
    actuals_df = records_df.select(
        "product_id", F.col("order_date").alias("ds"), "quantity"
    )
    joined_df = valid_df.join(actuals_df, ["product_id", "ds"], "left")
    return joined_df.withColumn("actual", non_negative(F.col("quantity"))).drop(
        "quantity"
    )


def compute_quantile_loss(scored_df: DataFrame) -> DataFrame:
    """Compute mean pinball loss and coverage (share of actuals at or below the forecast) per epoch and level."""
    actual = F.col("actual")
    level_metrics = [
        F.struct(
            F.lit(level_no).alias("level_no"),
            F.lit(level).alias("quantile_level"),
            F.count("*").alias("n_rows"),
            F.avg(pinball_loss(actual - F.col(name), level)).alias("pinball_loss"),
            F.avg((actual <= F.col(name)).cast("int")).alias("share_covered"),
        )
        for level_no, (name, level) in enumerate(
            zip(_LEVEL_COLUMNS, QUANTILE_LEVELS), start=1
        )
    ]
    return (
        scored_df.groupBy("epoch_no")
        .agg(F.array(*level_metrics).alias("levels"))
        .select("epoch_no", F.inline("levels"))
    )


def compute_median_forecast_errors(scored_df: DataFrame) -> DataFrame:
    """Compute the median forecast's error metrics per epoch, pooled over all products and days."""
    return scored_df.groupBy("epoch_no").agg(
        F.count_distinct("product_id").alias("n_products"),
        F.count("*").alias("n_rows"),
        *error_metrics(F.col("actual") - F.col(_LEVEL_COLUMNS[MEDIAN_INDEX])),
    )


def select_best_checkpoint(
    scored_df: DataFrame, settings: NetworkSettings = NetworkSettings()
) -> DataFrame:
    """Return each epoch's ``val_loss``, with the flags ``reached`` (run under early stopping) and ``is_best``."""
    losses = (
        pinball_loss(F.col("actual") - F.col(name), level)
        for name, level in zip(_LEVEL_COLUMNS, QUANTILE_LEVELS)
    )
    val_loss = repeatable_mean(F.col("loss")) / len(QUANTILE_LEVELS)
    losses_df = scored_df.select("epoch_no", reduce(add, losses).alias("loss"))
    epochs_df = materialize(
        losses_df.groupBy("epoch_no").agg(val_loss.alias("val_loss"))
    )
    # Training never exceeds max_epochs, so only that many rows need to be collected to the driver.
    epoch_rows = epochs_df.orderBy("epoch_no").limit(settings.max_epochs).collect()
    epoch_numbers = [row["epoch_no"] for row in epoch_rows]
    loss_curve = [row["val_loss"] for row in epoch_rows]
    n_epochs = epochs_run(loss_curve, settings)
    best_epoch_no = (
        epoch_numbers[best_epoch(loss_curve[:n_epochs])] if n_epochs else None
    )
    return epochs_df.withColumns(
        {
            "reached": F.col("epoch_no").isin(epoch_numbers[:n_epochs]),
            "is_best": F.col("epoch_no") == best_epoch_no,
        }
    )
