"""Refresh the global model's forecasts as demand records are added and corrected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.models.global_model import GlobalModel
from ordercast.operators.panel import DailyPanel
from ordercast.plans.records import apply_updates
from ordercast.schema import RECORD_KEY
from ordercast.session import cached
from ordercast.sources.keyed_table import KeyedTable
from ordercast.streaming.runtime import StreamJob, start


def refresh_forecasts(
    updates: DataFrame,
    table: KeyedTable,
    model: GlobalModel,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Apply corrections to a demand table, and recompute the stored ``forecasts`` of the affected products.

    The first run forecasts every product; ``refreshed`` flags forecasts recomputed since then. Updates with a
    missing key go to ``rejected``. Forecasts always use the current state of the table, so out-of-order
    updates and replayed batches do not change the result.
    """
    spark = updates.sparkSession
    path = f"{folder}/forecasts"

    def upsert_forecasts(records: DataFrame, refreshed: bool) -> None:
        forecasts = model.forecast(DailyPanel.of(records)).withColumn(
            "refreshed", F.lit(refreshed)
        )
        KeyedTable.open_or_create(
            spark, path, forecasts.schema, ["product_id", "step"]
        ).upsert(forecasts, unique=True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            apply_updates(table, batch, f"{folder}/rejected/batch_id={batch_id}")
            updated_ids = (
                batch.dropna(subset=list(RECORD_KEY)).select("product_id").distinct()
            )
            with cached(
                table.read(table.near(updated_ids)).join(
                    updated_ids, "product_id", "left_semi"
                )
            ) as records:
                upsert_forecasts(records, refreshed=True)

    if not (
        KeyedTable.exists(spark, path) and KeyedTable.open(spark, path).is_written()
    ):
        upsert_forecasts(table.read(), refreshed=False)
    return StreamJob(
        start(updates, process_batch, folder, interval),
        KeyedTable.open(spark, path).read,
    )
