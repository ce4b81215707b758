"""Queries that build feature tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators.features import add_features
from ordercast.plans.features import build_features, read_features, run_feature_job
from ordercast.plans.incremental_features import IncrementalFeatures
from ordercast.queries.catalog import table, table_path
from ordercast.session import scratch_path
from ordercast.settings import FeatureSettings
from ordercast.sources.tables import save_parquet
from ordercast.sources.warehouse import build_warehouse_order_lines


def monthly_features(spark: SparkSession, data: str) -> DataFrame:
    """Return zero-filled monthly demand per product, with calendar, holiday, lag and rolling features."""
    return _build_order_line_features(spark, data, FeatureSettings(period="month"))


def weekly_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the weekly feature table for short-term order planning."""
    return _build_order_line_features(spark, data, FeatureSettings(period="week"))


def daily_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the daily feature table with a seven-day lookback. The daily grain captures every holiday."""
    return _build_order_line_features(
        spark, data, FeatureSettings(period="day", lags=7, window=7)
    )


def warehouse_monthly_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the monthly feature table from orders in the normalised warehouse tables."""
    lines = build_warehouse_order_lines(
        *(
            table(spark, data, name)
            for name in ("lineitem", "orders", "part", "supplier")
        )
    )
    return build_features(
        lines, table(spark, data, "public_holidays"), scratch_path(spark, "features")
    )


def incremental_monthly_features(spark: SparkSession, data: str) -> DataFrame:
    """Incrementally merge the order lines entered in the latest month into features built from earlier months.

    ``refreshed`` flags the products whose features the merge recomputed.
    """
    lines = table(spark, data, "po_lines")
    entry_month = F.trunc("entered_on", "month")
    latest_month = F.lit(lines.agg(F.max(entry_month)).first()[0]).cast("date")
    is_new = F.coalesce(entry_month == latest_month, F.lit(False))
    tables = IncrementalFeatures.open_or_create(
        scratch_path(spark, "features"), table(spark, data, "public_holidays")
    )
    tables.merge_lines(lines.filter(~is_new))
    refreshed_products = tables.merge_lines(lines.filter(is_new)).withColumn(
        "refreshed", F.lit(True)
    )
    return (
        tables.features.read()
        .join(refreshed_products, "product_id", "left")
        .fillna({"refreshed": False})
    )


def feature_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Write and read back the eight features and the target for each row of the monthly history."""
    return read_features(spark, store_history_features(spark, data))


def past_only_features(spark: SparkSession, data: str) -> DataFrame:
    """Build monthly history features that exclude the current row's target to avoid target leakage."""
    return build_history_features(spark, data, FeatureSettings(include_current=False))


def build_history_features(
    spark: SparkSession, data: str, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Build features from ``monthly_history`` without filling gaps."""
    return add_features(
        table(spark, data, "monthly_history"),
        table(spark, data, "public_holidays"),
        settings,
    )


def store_history_features(spark: SparkSession, data: str) -> str:
    """Write the output of :func:`build_history_features` to Parquet and return the path."""
    path = scratch_path(spark, "features")
    save_parquet(build_history_features(spark, data), path)
    return path


def _build_order_line_features(
    spark: SparkSession, data: str, settings: FeatureSettings
) -> DataFrame:
    lines_path = table_path(data, "po_lines")
    holidays_path = table_path(data, "public_holidays")
    return run_feature_job(
        spark, lines_path, holidays_path, scratch_path(spark, "features"), settings
    )
