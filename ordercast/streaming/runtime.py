"""Shared streaming utilities: file sources, deduplication, idempotent appends and query startup."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from ordercast.session import default_settings, task_count, get_task_count_for_bytes
from ordercast.sources import filesystem
from ordercast.sources.tables import load, read_if_present, save_parquet

# Process a backlog in micro-batches of this size to bound each batch's shuffle and state update.
DEFAULT_BATCH_BYTES = 32 * 2**30

# Each task aggregates its partition of a batch in memory, using about 40x the compressed file size.
BACKLOG_BYTES_PER_TASK = 12 * 2**20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Rows may arrive arbitrarily late, so state is never evicted. Store it in RocksDB instead of on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state store partition allocates its own off-heap write buffer.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class StreamJob:
    """A started streaming job. ``read`` returns its stored output as of the latest completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table partitioned by batch ID. A replayed batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch to its partition and return the written rows."""
        return save_parquet(
            df.select(*self.schema.names), f"{self.path}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_if_present(self.spark, self.path, self.schema)


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from the directory or single file at ``path``, using an explicit ``schema``."""
    if filesystem.is_file(spark, path):
        # The file source only accepts a directory or a glob, so express a single file as a glob.
        parent_dir, _, filename = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", path).rpartition(
            "/"
        )
        path = f"{parent_dir or '.'}/{{{filename}}}"
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    return load(
        spark.readStream.format("parquet").schema(schema).options(**limit), path
    )


def backlog_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the data at ``path``, or 0 if the path does not exist."""
    return (
        filesystem.size_in_bytes(spark, path) if filesystem.exists(spark, path) else 0
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate on ``keys`` (default: all columns), keeping the first row however late a duplicate arrives.

    Spark's streaming deduplication shuffles every row, so a heavily duplicated key would skew one task.
    To avoid this, each Arrow batch is deduplicated map-side before the shuffle.
    """
    keys = list(keys or stream_df.columns)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(batch.num_rows))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        keys
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_dir: str,
    interval: str | None,
    mode: str = "append",
    backlog: int = 0,
) -> StreamingQuery:
    """Call ``handle`` on each batch, with progress kept in ``folder/_checkpoint``.

    With an ``interval`` such as ``"1 minute"`` the query keeps running. Without, it ends once it has
    worked off what has arrived. ``handle`` must give the same outcome when a batch is replayed.
    Spark divides a query's state once, at its first start. A large ``backlog``, in bytes, gets more partitions.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    default_tasks = task_count(spark)
    backlog_tasks = get_task_count_for_bytes(spark, backlog, BACKLOG_BYTES_PER_TASK)
    # A query copies the session config when it starts.
    with default_settings(
        spark, _STATE_DEFAULTS | {_SHUFFLE_PARTITIONS_KEY: str(default_tasks)}
    ):
        configured = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            str(backlog_tasks) if backlog_tasks > default_tasks else configured,
        )
        try:
            return writer.option(
                "checkpointLocation", f"{output_dir}/_checkpoint"
            ).start()
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, configured)
