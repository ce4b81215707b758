"""Queries that clean, aggregate and profile order lines."""

from pyspark.sql import DataFrame, SparkSession

from ordercast.operators import cleaning, estimates, resample
from ordercast.operators.outliers import find_line_outliers
from ordercast.queries.catalog import table


def scrub_order_text(spark: SparkSession, data: str) -> DataFrame:
    """Trim whitespace, drop empty rows and convert null tokens to nulls in the text export."""
    return cleaning.normalize_export(table(spark, data, "po_export"))


def clean_order_lines(spark: SparkSession, data: str) -> DataFrame:
    """Parse order lines and drop unparseable, incomplete and duplicate rows."""
    return cleaning.clean_order_lines(table(spark, data, "po_lines"))


def cleaning_losses(spark: SparkSession, data: str) -> DataFrame:
    """Count the order lines dropped at each cleaning stage, per product."""
    return cleaning.count_dropped_lines(table(spark, data, "po_lines"))


def union_order_sources(spark: SparkSession, data: str) -> DataFrame:
    """Union the order lines, text export and stored demand records."""
    return cleaning.union_sources(
        {
            name: table(spark, data, name)
            for name in ("po_lines", "po_export", "demand_records")
        }
    )


def daily_demand(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate cleaned order lines by product and day."""
    return resample.aggregate_daily_demand(clean_order_lines(spark, data))


def resample_demand(spark: SparkSession, data: str) -> DataFrame:
    """Resample each product's demand to zero-filled weekly, monthly, quarterly and yearly series."""
    series = resample.resample_grains(
        clean_order_lines(spark, data), ["week", "month", "quarter", "year"]
    )
    return series.withColumnRenamed("order_date", "period_end")


def order_line_outliers(spark: SparkSession, data: str) -> DataFrame:
    """Return order lines whose quantity is outside their product's exact IQR fences."""
    return find_line_outliers(
        _load_typed_lines(spark, data).select(
            "product_id", "order_number", "order_date", "quantity"
        )
    )


def approx_item_counts(spark: SparkSession, data: str) -> DataFrame:
    """Return approximate distinct counts of products and orders per supplier and year."""
    return estimates.estimate_supplier_item_counts(_load_typed_lines(spark, data))


def approx_iqr_fences(spark: SparkSession, data: str) -> DataFrame:
    """Return approximate quartiles and IQR fences of order line quantities per product."""
    return estimates.estimate_quantity_fences(_load_typed_lines(spark, data))


def approx_audit_profile(spark: SparkSession, data: str) -> DataFrame:
    """Profile the order data as a single row of approximate summary statistics."""
    return estimates.estimate_order_profile(_load_typed_lines(spark, data))


def _load_typed_lines(spark: SparkSession, data: str) -> DataFrame:
    return cleaning.parse_order_lines(table(spark, data, "po_lines"))
