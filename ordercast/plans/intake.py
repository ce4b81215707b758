"""Jobs that land uploaded order files in the raw zone and load them into the demand table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.operators.cleaning import fill_missing_dates, normalize_text
from ordercast.schema import RECORD_COLUMNS
from ordercast.sources.feature_store import FeatureTable
from ordercast.sources.filesystem import require_disjoint_paths
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.order_files import OrderFiles, read_uploads
from ordercast.sources.tables import save_parquet

# When deduplicating by product and day, keep the last line of the latest upload.
_LINE_PRECEDENCE = ("uploaded_at", "file_id", "row_no")


def run_landing_job(
    spark: SparkSession, source: str | DataFrame, raw_path: str
) -> DataFrame:
    """Land the earliest upload of each new file name without parsing its contents.

    The raw zone is a table keyed by file name. This avoids millions of small files and ensures an uploaded name
    is never used as a path. Returns all landed files, with ``n_skipped`` counting the other uploads of each name.
    """
    require_disjoint_paths(spark, [source], [raw_path])
    uploads = read_uploads(spark, source)
    raw_table = KeyedTable.open_or_create(
        spark, raw_path, uploads.schema, ["file_name"], insert_only=True
    )
    # Select the earliest uploads from metadata columns only, to avoid aggregating file contents.
    earliest = uploads.groupBy("file_name").agg(
        F.min_by("file_id", F.struct("uploaded_at", "file_id")).alias("file_id")
    )
    raw_table.insert(uploads.join(earliest.select("file_id"), "file_id", "left_semi"))

    landed = raw_table.read()
    skipped_counts = (
        uploads.join(landed.select("file_id"), "file_id", "left_anti")
        .groupBy("file_name")
        .count()
    )
    size_and_checksum = F.octet_length("content").cast("long").alias("n_bytes"), F.sha2(
        "content", 256
    ).alias("sha256")
    manifest = landed.select("file_name", "file_id", *size_and_checksum).join(
        skipped_counts, "file_name", "left"
    )
    return manifest.withColumn("n_skipped", F.coalesce("count", F.lit(0))).drop("count")


def run_order_file_job(
    spark: SparkSession,
    source: str | DataFrame,
    demand_table: FeatureTable,
    intake_dir: str,
) -> DataFrame:
    """Clean the lines of all valid uploads, fill missing dates and upsert the records by day and product.

    Rejected files and the gap-filled records are written under ``intake_dir``.
    """
    require_disjoint_paths(
        spark,
        [source],
        [
            demand_table.path,
            *(f"{intake_dir}/{name}" for name in ("rows", "refused", "records")),
        ],
    )
    files = OrderFiles.scan(read_uploads(spark, source)).set_aside_refused(intake_dir)
    lines = normalize_text(files.typed_lines.select(*RECORD_COLUMNS, *_LINE_PRECEDENCE))
    demand_table.store(
        save_parquet(fill_missing_dates(lines), f"{intake_dir}/records"),
        _LINE_PRECEDENCE,
    )
    return demand_table.read(spark)
