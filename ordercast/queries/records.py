"""Queries on daily records and the keyed demand table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.plans import records
from ordercast.queries.catalog import table, table_path
from ordercast.session import scratch_path
from ordercast.sources.feature_store import FeatureTable
from ordercast.sources.tables import save_csv


def daily_records(spark: SparkSession, data: str) -> DataFrame:
    """Parse the text export, fill missing calendar days, and return the records read back from the saved CSV."""
    return records.run_daily_records_job(
        spark, table_path(data, "po_export"), scratch_path(spark, "daily-records")
    )


def store_demand_records(spark: SparkSession, data: str) -> DataFrame:
    """Store the demand records, upsert all updates and return the resulting table."""
    feature_table = FeatureTable(scratch_path(spark, "feature-store"))
    updates_path = table_path(data, "demand_updates")
    stored_records = records.run_store_job(
        spark,
        table_path(data, "demand_records"),
        feature_table,
        updates_path,
        unique=True,
    )
    return stored_records.drop("changed_at")


def feature_version_changes(spark: SparkSession, data: str) -> DataFrame:
    """Publish the corrected demand table as version 2 alongside version 1, and return the differences."""
    root = scratch_path(spark, "feature-store")
    original_table = FeatureTable(root, version=1)
    corrected_table = FeatureTable(root, version=2)
    records.store_records(
        table(spark, data, "demand_records"), original_table, unique=True
    )
    records.publish_corrected_version(
        table(spark, data, "demand_updates"), original_table, corrected_table
    )
    return records.version_changes(spark, original_table, corrected_table)


def load_with_fallback(spark: SparkSession, data: str) -> DataFrame:
    """Summarise demand for an existing and a missing table version, to compare the table with its CSV fallback."""
    feature_table = store_demand_table(spark, data)
    fallback_path = f"{feature_table.root}/demand_records.csv"
    save_csv(table(spark, data, "demand_records"), fallback_path)

    def summarize_version(version: int) -> DataFrame:
        demand, source = records.load_demand(
            spark, FeatureTable(feature_table.root, version=version), fallback_path
        )
        group_columns = (
            F.lit(version).alias("requested_version"),
            "product_id",
            F.lit(source).alias("loaded_from"),
        )
        return demand.groupBy(*group_columns).agg(
            F.count("*").alias("n_rows"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.count_distinct("supplier").alias("n_suppliers"),
            F.sum("quantity").alias("quantity"),
        )

    return reduce(
        DataFrame.unionByName,
        map(summarize_version, (feature_table.version, feature_table.version + 1)),
    )


def store_demand_table(spark: SparkSession, data: str) -> FeatureTable:
    """Store ``demand_records`` unchanged and return the resulting :class:`FeatureTable`."""
    feature_table = FeatureTable(scratch_path(spark, "feature-store"))
    feature_table.store(table(spark, data, "demand_records"), unique=True)
    return feature_table
