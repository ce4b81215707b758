"""Queries that run a streaming job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from ordercast.models.global_model import GlobalModel
from ordercast.operators.panel import DailyPanel
from ordercast.plans.records import store_records
from ordercast.queries.catalog import table, table_path
from ordercast.session import scratch_path
from ordercast.sources.feature_store import FeatureTable
from ordercast.sources.order_files import UPLOAD_SCHEMA
from ordercast.streaming import demand, forecasts, monitoring, orders
from ordercast.streaming.runtime import backlog_bytes, read_stream

_SCHEMAS = {
    "po_files": UPLOAD_SCHEMA,
    "po_export": orders.EXPORT_SCHEMA,
    "po_lines": orders.ORDER_LINE_SCHEMA,
    "demand_records": demand.RECORD_SCHEMA,
    "demand_updates": demand.UPDATE_SCHEMA,
    "demand_feed": monitoring.FEED_SCHEMA,
    "model_forecasts": monitoring.FORECAST_SCHEMA,
    "monthly_history": monitoring.HISTORY_SCHEMA,
}


def stream_order_files(spark: SparkSession, data: str) -> DataFrame:
    """Ingest each distinct uploaded file once and return a load summary per file name."""
    return orders.ingest_order_files(
        _read_table_stream(spark, data, "po_files"), _new_stream_path(spark)
    ).finish()


def stream_scrub_orders(spark: SparkSession, data: str) -> DataFrame:
    """Clean and cast the order export, flagging rows with a missing or invalid date."""
    return orders.scrub_orders(
        _read_table_stream(spark, data, "po_export"), _new_stream_path(spark)
    ).finish()


def stream_daily_demand(spark: SparkSession, data: str) -> DataFrame:
    """Incrementally update daily demand per product, handling late and duplicate order lines."""
    backlog = backlog_bytes(spark, table_path(data, "po_lines"))
    return orders.maintain_daily_demand(
        _read_table_stream(spark, data, "po_lines"),
        _new_stream_path(spark),
        backlog=backlog,
    ).finish()


def stream_monthly_features(spark: SparkSession, data: str) -> DataFrame:
    """Incrementally update the monthly feature table from the stream of order lines."""
    holidays_df = table(spark, data, "public_holidays")
    backlog = backlog_bytes(spark, table_path(data, "po_lines"))
    return orders.maintain_features(
        _read_table_stream(spark, data, "po_lines"),
        holidays_df,
        _new_stream_path(spark),
        backlog=backlog,
    ).finish()


def stream_upsert_records(spark: SparkSession, data: str) -> DataFrame:
    """Upsert a stream of corrections into the demand table. Out-of-order updates never overwrite newer ones."""
    output_dir = _new_stream_path(spark)
    records_table = store_records(
        table(spark, data, "demand_records"), FeatureTable(output_dir), unique=True
    )
    return demand.upsert_records(
        _read_table_stream(spark, data, "demand_updates"), records_table, output_dir
    ).finish()


def stream_outlier_alerts(spark: SparkSession, data: str) -> DataFrame:
    """Emit one alert for each update outside its product's historical IQR fences."""
    history_df = table(spark, data, "demand_records")
    return demand.alert_on_outliers(
        _read_table_stream(spark, data, "demand_updates"),
        history_df,
        _new_stream_path(spark),
    ).finish()


def stream_latest_history(spark: SparkSession, data: str) -> DataFrame:
    """Return each product's latest 30 days of demand as input for the global model."""
    return demand.maintain_recent_history(
        _read_table_stream(spark, data, "demand_records"), _new_stream_path(spark)
    ).finish()


def stream_feed_health(spark: SparkSession, data: str) -> DataFrame:
    """Count the feed's invalid timestamps, invalid targets and late events per item and week."""
    return monitoring.monitor_feed_health(
        _read_table_stream(spark, data, "demand_feed"), _new_stream_path(spark)
    ).finish()


def stream_forecast_errors(spark: SparkSession, data: str) -> DataFrame:
    """Compute forecast errors per model and month from separate streams of predictions and actuals."""
    predictions_df = _read_table_stream(spark, data, "model_forecasts")
    actuals_df = _read_table_stream(spark, data, "monthly_history")
    return monitoring.track_forecast_errors(
        predictions_df, actuals_df, _new_stream_path(spark)
    ).finish()


def stream_forecast_refresh(spark: SparkSession, data: str) -> DataFrame:
    """Refresh each product's 14-day forecast as corrections arrive, using a single saved model."""
    output_dir = _new_stream_path(spark)
    records_table = store_records(
        table(spark, data, "demand_records"),
        FeatureTable(output_dir),
        True,
        bucket_by="product_id",
    )
    model = GlobalModel.train(
        DailyPanel.of(records_table.read()), f"{output_dir}/model"
    )
    forecasts_df = forecasts.refresh_forecasts(
        _read_table_stream(spark, data, "demand_updates"),
        records_table,
        model,
        output_dir,
    ).finish()
    history_columns = ["history_length", "history_quantity", "refreshed"]
    return forecasts_df.select(
        "product_id", "step", "ds", *history_columns, "yhat", "quantiles"
    )


def _read_table_stream(spark: SparkSession, data: str, table_name: str) -> DataFrame:
    return read_stream(spark, table_path(data, table_name), _SCHEMAS[table_name])


def _new_stream_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")
