"""Streaming jobs that monitor feed health and forecast accuracy.

Each job stores its tables and checkpoint in ``folder``. See :func:`runtime.start` for ``interval``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.functions.parsing import finite_or_null
from ordercast.functions.periods import end_of_period
from ordercast.operators.evaluation import get_logged_predictions, join_actuals
from ordercast.schema import PLACEHOLDERS
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.tables import parse_schema
from ordercast.streaming.runtime import StreamJob, deduplicate_stream, start

FEED_SCHEMA = "sku string, received_at timestamp_ntz, event_time timestamp_ntz, volume double, units_sold double"
HISTORY_SCHEMA = "product_id string, order_date date, quantity double"
FORECAST_SCHEMA = "product_id string, subset string, model_type string, phase string, fold int, ds date, yhat double"

_ERROR_KEY = ["subset", "model_type", "ds"]
_ERROR_SCHEMA = (
    "subset string, model_type string, ds date, n_rows bigint, mae double, rmse double, "
    "absolute_sum double, squared_sum double, batch_id bigint"
)


def monitor_feed_health(
    feed: DataFrame,
    folder: str,
    late_after: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamJob:
    """Maintain ``health``: counts of null event times, invalid targets and late events per SKU and arrival week."""
    has_event_time = F.col("event_time").isNotNull()
    target = finite_or_null(F.col("units_sold"))
    health = feed.groupBy(
        F.coalesce("sku", F.lit(PLACEHOLDERS["product_id"])).alias("sku"),
        end_of_period(F.col("received_at").cast("date"), "week").alias("week_end"),
    ).agg(
        F.count_if(has_event_time).alias("n_rows"),
        F.count_if(~has_event_time).alias("dropped_time"),
        F.count_if(has_event_time & target.isNull()).alias("n_missing"),
        F.count_if(has_event_time & (target < 0)).alias("negatives"),
        F.count_if(
            F.col("received_at") - F.col("event_time") > F.lit(late_after)
        ).alias("n_late"),
        F.max("event_time").alias("last_event_time"),
    )
    table = KeyedTable.open_or_create(
        feed.sparkSession, f"{folder}/health", health.schema, ["sku", "week_end"]
    )
    query = start(
        health,
        lambda batch, _: table.upsert(batch, unique=True),
        folder,
        interval,
        mode="update",
    )
    return StreamJob(query, table.read)


def track_forecast_errors(
    forecasts: DataFrame, history: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain ``errors`` per subset, model type and month. Predictions and actuals may arrive in either order.

    Stream-stream joins only support append mode, so each batch adds its matched pairs to stored running sums.
    Each row records the last batch ID applied, which prevents double counting when a batch is replayed.
    """
    table = KeyedTable.open_or_create(
        forecasts.sparkSession,
        f"{folder}/errors",
        parse_schema(_ERROR_SCHEMA),
        _ERROR_KEY,
    )
    error = F.col("actual") - F.col("yhat")
    n_rows = F.col("n_rows")
    sums = {
        "n_rows": F.count("*"),
        "absolute_sum": F.sum(F.abs(error)),
        "squared_sum": F.sum(error * error),
    }
    metrics = {
        "mae": F.col("absolute_sum") / n_rows,
        "rmse": F.sqrt(F.col("squared_sum") / n_rows),
    }

    def accumulate_errors(batch: DataFrame, batch_id: int) -> None:
        stored = table.read().select(
            *_ERROR_KEY, F.struct(*sums, "batch_id").alias("stored")
        )
        errors = (
            batch.groupBy(*_ERROR_KEY)
            .agg(*(value.alias(name) for name, value in sums.items()))
            .join(stored, _ERROR_KEY, "left")
            .filter(F.isnull("stored") | (F.col("stored.batch_id") < batch_id))
            .withColumns(
                {
                    name: F.col(name) + F.coalesce(f"stored.{name}", F.lit(0))
                    for name in sums
                }
            )
            .withColumns({**metrics, "batch_id": F.lit(batch_id)})
        )
        table.upsert(errors, unique=True)

    predictions = deduplicate_stream(
        get_logged_predictions(forecasts, "test", "future"),
        [*_ERROR_KEY, "product_id", "phase"],
    )
    query = start(
        join_actuals(predictions, history), accumulate_errors, folder, interval
    )
    return StreamJob(
        query, lambda: table.read().select(*_ERROR_KEY, "n_rows", *metrics)
    )
