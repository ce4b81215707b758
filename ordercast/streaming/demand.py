"""Streaming jobs for demand records and their corrections.

Each job stores its tables and checkpoint in ``folder``. See :func:`runtime.start` for ``interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.operators.grouping import Grouping
from ordercast.operators.outliers import (
    MIN_ROWS_FOR_FENCES,
    compute_group_fences,
    select_outliers,
)
from ordercast.operators.recent_history import (
    summaries_to_records,
    select_model_inputs,
    summarize_history,
)
from ordercast.plans.records import apply_updates
from ordercast.session import cached
from ordercast.settings import WindowSettings
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.tables import empty_table, parse_schema
from ordercast.streaming.runtime import StreamJob, start

RECORD_SCHEMA = "order_date date, product_id string, order_number string, supplier string, quantity double"
UPDATE_SCHEMA = (
    f"update_id bigint, batch_no int, changed_at timestamp_ntz, {RECORD_SCHEMA}"
)

_ALERT_SCHEMA = (
    "update_id bigint, product_id string, order_date date, quantity double, "
    "lower_fence double, upper_fence double, side string"
)


def upsert_records(
    updates: DataFrame, table: KeyedTable, folder: str, interval: str | None = None
) -> StreamJob:
    """Upsert corrections into a demand table, and write those with a missing key to ``rejected``.

    The table orders changes by their change timestamp, so the query is stateless.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            apply_updates(table, batch, f"{folder}/rejected/batch_id={batch_id}")

    return StreamJob(start(updates, upsert_batch, folder, interval), table.read)


def alert_on_outliers(
    updates: DataFrame, history: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append to ``alerts`` each update whose quantity is outside its product's outlier fences.

    The fences are computed from ``history`` and saved on the first run, so updates and restarts never change them.
    """
    spark, key = updates.sparkSession, ["product_id"]
    schema = compute_group_fences(
        history, Grouping(tuple(key), hot=()), "quantity", MIN_ROWS_FOR_FENCES
    ).schema
    fences = KeyedTable.open_or_create(
        spark, f"{folder}/fences", schema, key, insert_only=True, bucket_by="product_id"
    )
    if not fences.is_written():
        fences.insert(
            compute_group_fences(
                history, Grouping.measure(history, key), "quantity", MIN_ROWS_FOR_FENCES
            )
        )
    alerts = KeyedTable.open_or_create(
        spark,
        f"{folder}/alerts",
        parse_schema(_ALERT_SCHEMA),
        ["update_id"],
        insert_only=True,
        bucket_by="update_id",
    )

    def write_alerts(batch: DataFrame, _: int) -> None:
        with cached(batch):
            outliers = select_outliers(
                batch,
                fences.read(fences.near(batch)),
                Grouping.measure(batch, key),
                "quantity",
            )
            alerts.insert(outliers.distinct(), among=alerts.near(outliers))

    candidates = updates.select("update_id", "product_id", "order_date", "quantity")
    return StreamJob(start(candidates, write_alerts, folder, interval), alerts.read)


def maintain_recent_history(
    records: DataFrame,
    folder: str,
    window: WindowSettings = WindowSettings(),
    interval: str | None = None,
) -> StreamJob:
    """Maintain each product's most recent days of demand in ``products``. Records may arrive out of order.

    The only state is one stored row per product, so it does not grow with the product's history.
    """
    spark = records.sparkSession
    schema = summarize_history(empty_table(spark, records.schema), window).schema
    table = KeyedTable.open_or_create(
        spark, f"{folder}/products", schema, ["product_id"], bucket_by="product_id"
    )

    def merge_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            products = batch.select("product_id").distinct()
            existing = table.read(table.near(batch)).join(
                products, "product_id", "left_semi"
            )
            table.upsert(
                summarize_history(
                    summaries_to_records(existing).unionByName(batch), window
                ),
                unique=True,
            )

    demand = records.select("product_id", "order_date", "supplier", "quantity")
    demand = demand.filter(
        F.col("product_id").isNotNull() & F.col("order_date").isNotNull()
    )
    return StreamJob(
        start(demand, merge_batch, folder, interval),
        lambda: select_model_inputs(table.read(), window),
    )
