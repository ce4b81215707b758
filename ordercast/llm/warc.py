"""Read and write WARC archives as seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id to its
bundle, frame and offset within the frame. Tasks write bundles directly, using file names unique to each attempt.
Readers rely on the index, which Spark commits, so orphaned files from failed or retried tasks are never read.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercast.errors import MissingInputError, UnsafeOutputError
from ordercast.llm.batches import map_batches, utf8_bytes
from ordercast.llm.seekable import SeekableReader, SeekableWriter
from ordercast.llm.tables import stored, with_group_totals
from ordercast.llm.warc_records import (
    RECORD_SCHEMA,
    Page,
    Record,
    format_record,
    parse_record,
)
from ordercast.session import task_count
from ordercast.sources import filesystem

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)

# Consecutive frames per input split, so that multiple tasks can scan a large bundle in parallel.
_FRAMES_PER_READ = 16
_INDEX_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive write options. Larger frames compress better; smaller ones make single-record lookups cheaper."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 0


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    captured: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive, and return its index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as
    a response record and the rest as revisit records. Pages with a null id, and all rows tied for the highest id,
    are always responses. Duplicate rows produce duplicate records.

    A null ``html`` becomes an empty payload, and payloads larger than a frame are not split. Spaces, control and
    non-ASCII characters in a URL are percent-encoded, and an empty URL is read back as null. Other columns are
    ignored. Empty input produces an archive with no bundles.
    """
    spark = pages.sparkSession
    if filesystem.list_directory(spark, archive_dir):
        raise UnsafeOutputError(f"{archive_dir} is not empty")
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        utf8_bytes("html").alias("payload"),
    )
    payloads = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    records = payloads.join(
        _find_revisits(payloads, settings.min_revisit_bytes),
        ["page_id", "content"],
        "left",
    )
    write_fn = partial(
        _write_bundles,
        location=_bundle_location(spark, archive_dir),
        captured=f"{captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        settings=settings,
    )
    map_batches(records.select(*Page._fields), write_fn, _INDEX_SCHEMA).write.parquet(
        f"{archive_dir}/index"
    )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, and in-frame ``offset`` and ``length``."""
    if not filesystem.is_write_complete(spark, f"{archive_dir}/index"):
        raise MissingInputError(f"{archive_dir} holds no finished archive")
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all records from the bundles, with the columns of :class:`~ordercast.llm.warc_records.Record`."""
    first_frame = F.col("frame") - F.col("frame") % _FRAMES_PER_READ
    splits = (
        read_index(spark, archive_dir)
        .select("bundle", first_frame.alias("first_frame"))
        .distinct()
    )
    scan_fn = partial(_scan_frames, location=_bundle_location(spark, archive_dir))
    return map_batches(splits.repartition(task_count(spark)), scan_fn, RECORD_SCHEMA)


def fetch_records(record_ids: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``record_ids``, reading only the required frames, once each."""
    spark = record_ids.sparkSession
    positions = (
        read_index(spark, archive_dir)
        .join(record_ids, "record_id", "left_semi")
        .select("bundle", "frame", "offset")
    )
    by_frame = positions.repartition(
        task_count(spark), "bundle", "frame"
    ).sortWithinPartitions(*positions.columns)
    return map_batches(
        by_frame,
        partial(_fetch_from_bundles, location=_bundle_location(spark, archive_dir)),
        RECORD_SCHEMA,
    )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate another page's payload, comparing digests to avoid shuffling the payloads."""
    eligible = payloads.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = stored(eligible.select("page_id", "url", "content"), "payload-digests")
    duplicates = with_group_totals(
        digests,
        "content",
        spread_by="page_id",
        having=F.col("pages") > 1,
        pages=(F.sum, F.lit(1)),
        original=(
            F.max,
            F.struct(
                F.col("page_id").alias("original_id"),
                F.col("url").alias("original_url"),
            ),
        ),
    )
    revisits = duplicates.select("page_id", "content", "original.*").filter(
        F.col("page_id") != F.col("original_id")
    )
    return stored(revisits.distinct(), "revisits")


def _bundle_location(spark: SparkSession, archive_dir: str) -> str:
    return filesystem.to_arrow_uri(spark, f"{archive_dir}/bundles")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _write_bundles(
    batches, location: str, captured: str, settings: ArchiveSettings
) -> Iterator[list]:
    fs, bundle_dir = FileSystem.from_uri(location)
    task_context = TaskContext.get()
    pages = map(Page._make, _iter_rows(batches))
    for bundle_idx, first_page in enumerate(pages):
        bundle = f"{task_context.partitionId():06}-{task_context.taskAttemptId()}-{bundle_idx}.warc.zst"
        fs.create_dir(bundle_dir)
        with fs.open_output_stream(f"{bundle_dir}/{bundle}", compression=None) as sink:
            writer, index_rows = (
                SeekableWriter(sink, settings.frame_bytes, settings.level),
                [],
            )
            for page in chain([first_page], pages):
                if len(index_rows) == _INDEX_BATCH_ROWS:
                    yield list(zip(*index_rows))
                    index_rows = []
                record_id, record = format_record(page, captured)
                index_rows.append(
                    (
                        record_id,
                        page.page_id,
                        bundle,
                        *writer.append(record),
                        len(record),
                    )
                )
                if sink.tell() >= settings.bundle_bytes:
                    break
            writer.finish()
        yield list(zip(*index_rows))


def _scan_frames(batches, location: str) -> Iterator[list]:
    fs, bundle_dir = FileSystem.from_uri(location)
    for bundle, first_frame in _iter_rows(batches):
        with fs.open_input_file(f"{bundle_dir}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_idx in range(
                first_frame, min(first_frame + _FRAMES_PER_READ, len(reader))
            ):
                yield list(zip(*_iter_frame_records(reader.frame(frame_idx))))


def _iter_frame_records(frame: bytes) -> Iterator[Record]:
    offset = 0
    while offset < len(frame):
        record, offset = parse_record(frame, offset)
        yield record


def _fetch_from_bundles(batches, location: str) -> Iterator[list]:
    fs, bundle_dir = FileSystem.from_uri(location)
    for bundle, bundle_rows in groupby(_iter_rows(batches), itemgetter(0)):
        with fs.open_input_file(f"{bundle_dir}/{bundle}") as source:
            reader = SeekableReader(source)
            for frame_idx, frame_rows in groupby(bundle_rows, itemgetter(1)):
                frame = reader.frame(frame_idx)
                yield list(
                    zip(
                        *(parse_record(frame, offset)[0] for _, _, offset in frame_rows)
                    )
                )
