"""Helpers for locating and reading tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordercast.sources.tables import read_parquet


def table_path(data: str, name: str) -> str:
    """Return the Parquet file or directory path for the table ``name``."""
    return f"{data.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data: str, name: str) -> DataFrame:
    """Read the table ``name`` from the ``data`` directory."""
    return read_parquet(spark, table_path(data, name))
