"""Streaming jobs for order data: uploaded files, text exports and order lines.

Each job stores its tables and checkpoint in ``folder``. See :func:`runtime.start` for ``interval`` and ``backlog``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.operators.cleaning import is_complete, validate_export, parse_order_lines
from ordercast.operators.resample import aggregate_by_period
from ordercast.plans.incremental_features import IncrementalFeatures
from ordercast.schema import column_named
from ordercast.session import cached
from ordercast.settings import FeatureSettings
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.order_files import OrderFiles
from ordercast.sources.tables import empty_table
from ordercast.streaming.runtime import BatchLog, StreamJob, deduplicate_stream, start

ORDER_LINE_SCHEMA = (
    "ponumber string, orderdate double, skuname string, suppliername string, noofpitems string, "
    "entered_on date, pack string"
)
EXPORT_SCHEMA = "ponumber string, orderdate string, skuname string, suppliername string, noofpitems string, remark string"


def ingest_order_files(
    uploads: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Load each distinct file once into ``lines`` and ``loaded``, and record rejected files in ``refused``.

    Files are deduplicated by name and content hash. The output summarizes the loaded files by name.
    """
    spark = uploads.sparkSession
    empty_scan = OrderFiles.scan(empty_table(spark, uploads.schema))
    lines = BatchLog(spark, f"{folder}/lines", empty_scan.typed_lines.schema)
    loaded = BatchLog(spark, f"{folder}/loaded", empty_scan.files.schema)
    rejected = BatchLog(spark, f"{folder}/refused", empty_scan.files.schema)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(OrderFiles.scan(batch).rows) as rows:
            scan = OrderFiles(rows)
            lines.append(scan.typed_lines, batch_id)
            loaded.append(scan.files.filter(F.col("status") == "ok"), batch_id)
            rejected.append(scan.refused, batch_id)

    def summarize_files() -> DataFrame:
        files = (
            loaded.read()
            .groupBy("file_name")
            .agg(F.count("*").alias("n_versions"), F.sum("n_rows").alias("n_rows"))
        )
        totals = (
            lines.read().groupBy("file_name").agg(F.sum("quantity").alias("quantity"))
        )
        return files.join(totals, "file_name", "left").fillna({"quantity": 0.0})

    deduplicated = deduplicate_stream(
        uploads.withColumn("digest", F.sha2("content", 256)), ["file_name", "digest"]
    )
    return StreamJob(
        start(deduplicated, ingest_batch, folder, interval), summarize_files
    )


def scrub_orders(
    export: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append cleaned rows with a valid date to ``records`` and the rest to ``quarantine``. Output their union."""
    validated = validate_export(export)
    records = BatchLog(export.sparkSession, f"{folder}/records", validated.schema)
    quarantine = BatchLog(export.sparkSession, f"{folder}/quarantine", validated.schema)

    def route(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            records.append(batch.filter(F.col("status") == "accepted"), batch_id)
            quarantine.append(batch.filter(F.col("status") != "accepted"), batch_id)

    return StreamJob(
        start(validated, route, folder, interval),
        lambda: records.read().unionByName(quarantine.read()),
    )


def maintain_daily_demand(
    lines: DataFrame, folder: str, interval: str | None = None, backlog: int = 0
) -> StreamJob:
    """Maintain ``totals``: the total quantity and count of cleaned, deduplicated lines per product and day."""
    totals = aggregate_by_period(
        _clean_and_deduplicate_lines(lines), "day", F.count("*").alias("n_lines")
    )
    table = KeyedTable.open_or_create(
        lines.sparkSession,
        f"{folder}/totals",
        totals.schema,
        ["product_id", "order_date"],
    )
    query = start(
        totals,
        lambda batch, _: table.upsert(batch, unique=True),
        folder,
        interval,
        "update",
        backlog,
    )
    return StreamJob(query, table.read)


def maintain_features(
    lines: DataFrame,
    holidays: DataFrame,
    folder: str,
    settings: FeatureSettings = FeatureSettings(),
    interval: str | None = None,
    backlog: int = 0,
) -> StreamJob:
    """Maintain ``features``, recomputing them after each batch for the products whose totals changed."""
    tables = IncrementalFeatures.open_or_create(folder, holidays, settings)
    totals = aggregate_by_period(_clean_and_deduplicate_lines(lines), settings.period)
    query = start(
        totals,
        lambda batch, _: tables.merge_totals(batch),
        folder,
        interval,
        "update",
        backlog,
    )
    return StreamJob(query, tables.features.read)


def _clean_and_deduplicate_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the product, date and quantity of each distinct clean line. State is one 32-byte digest per line."""
    # Adding 0.0 normalizes -0.0, and the length prefixes make column boundaries unambiguous in the hash input.
    lines = parse_order_lines(raw_lines).withColumn("quantity", F.col("quantity") + 0.0)
    columns = [column_named(name).cast("string") for name in lines.columns]
    digest = F.unhex(
        F.sha2(F.concat_ws(" ", *map(F.octet_length, columns), *columns), 256)
    )
    hashed = lines.filter(is_complete(lines)).select(
        digest.alias("digest"), "product_id", "order_date", "quantity"
    )
    return deduplicate_stream(hashed, ["digest"])
