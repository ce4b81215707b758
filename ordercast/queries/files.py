"""Queries over the uploaded order files in ``po_files``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.plans.features import run_workbook_feature_job
from ordercast.plans.intake import run_landing_job, run_order_file_job
from ordercast.queries.catalog import table_path
from ordercast.schema import ORDER_HEADERS, RECORD_COLUMNS
from ordercast.session import scratch_path
from ordercast.sources.feature_store import FeatureTable
from ordercast.sources.order_files import OrderFiles, read_uploads


def land_raw_files(spark: SparkSession, data: str) -> DataFrame:
    """Write the earliest upload of each file name to the landing zone and list the landed files."""
    return run_landing_job(
        spark, table_path(data, "po_files"), scratch_path(spark, "raw-area")
    )


def validate_order_files(spark: SparkSession, data: str) -> DataFrame:
    """Return the validation status of each upload, including the reason for any rejection."""
    files = OrderFiles.scan(_load_uploads(spark, data), with_lines=False).files
    return files.select("file_id", "file_format", "status", "missing_columns", "n_rows")


def scan_workbooks(spark: SparkSession, data: str) -> DataFrame:
    """Read order lines from all valid workbooks, with typed dates and quantities."""
    files = OrderFiles.scan(_load_uploads(spark, data), only="xlsx").set_aside_refused(
        scratch_path(spark, "workbooks")
    )
    return files.typed_lines.select("file_id", "row_no", *ORDER_HEADERS.values())


def scan_csv_files(spark: SparkSession, data: str) -> DataFrame:
    """Read records from all valid CSV files as raw strings, mapping columns by each file's header."""
    files = OrderFiles.scan(_load_uploads(spark, data), only="csv").set_aside_refused(
        scratch_path(spark, "csv-files")
    )
    return files.lines.select(
        "file_id",
        *(F.col(name).alias(header.lower()) for header, name in ORDER_HEADERS.items()),
    )


def order_files_to_feature_table(spark: SparkSession, data: str) -> DataFrame:
    """Load all valid uploads into a demand table and return each record with its source file ID."""
    output_dir = scratch_path(spark, "order-files")
    stored_records = run_order_file_job(
        spark,
        table_path(data, "po_files"),
        FeatureTable(output_dir),
        f"{output_dir}/intake",
    )
    return stored_records.select(*RECORD_COLUMNS, "file_id")


def workbook_monthly_features(spark: SparkSession, data: str) -> DataFrame:
    """Build the monthly feature table from the uploaded workbooks."""
    output_dir = scratch_path(spark, "workbook-features")
    workbooks_path = table_path(data, "po_files")
    holidays_path = table_path(data, "public_holidays")
    return run_workbook_feature_job(
        spark,
        workbooks_path,
        holidays_path,
        f"{output_dir}/features",
        f"{output_dir}/intake",
    )


def _load_uploads(spark: SparkSession, data: str) -> DataFrame:
    return read_uploads(spark, table_path(data, "po_files"))
