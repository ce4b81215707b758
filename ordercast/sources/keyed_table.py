"""A merge-on-read Parquet table that supports upserts by primary key.

Each write adds one segment, a Parquet directory that becomes visible only once Spark commits it. An interrupted
write therefore leaves the table unchanged, and upsert cost scales with the batch size, not the table size.
Readers merge the later delta segments into the base segment with a join.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ordercast.errors import MissingInputError, SchemaError
from ordercast.operators.changes import get_latest_per_key
from ordercast.schema import require_columns
from ordercast.session import task_count
from ordercast.sources import filesystem
from ordercast.sources.tables import empty_table, save_parquet

# Maximum number of delta segments that readers join. Exceeding it triggers compaction.
MAX_CHANGE_FOLDERS = 8

# Deltas up to this size are joined to the base. Above it, one shuffle of both is cheaper than the joins.
SMALL_CHANGE_BYTES = 16 * 2**20

_METADATA_FILE = "_table.json"
_BUCKET_COLUMN = "key_bucket"
_SEGMENT_PATTERN = re.compile(r"writes-(\d+)-(\d+)")


class _Segment(NamedTuple):
    """A directory containing the merged result of writes ``first`` through ``last``."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A persisted table with one row per ``keys``. Supports a single writer and concurrent readers.

    Rows with the same key are deduplicated by keeping the highest ``precedence`` values (nulls lowest), with
    ties going to the latest write. An ``insert_only`` table never updates rows and is read without a join.
    Keys must not be null. Setting ``bucket_by`` to a key column hash-partitions the table on that column,
    so a small batch can use :meth:`near` to read only the buckets it touches.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    precedence: list[str]
    partition_by: list[str]
    insert_only: bool
    bucket_by: str | None = None
    buckets: int = 1

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether a keyed table exists at ``path``."""
        return not filesystem.is_file(spark, path) and filesystem.exists(
            spark, f"{path}/{_METADATA_FILE}"
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the table at ``path``, raising ``MissingInputError`` if it does not exist."""
        if not cls.exists(spark, path):
            raise MissingInputError(f"no table at {path}")
        metadata = json.loads(filesystem.read_text(spark, f"{path}/{_METADATA_FILE}"))
        return cls(spark, path, StructType.fromJson(metadata.pop("schema")), **metadata)

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        insert_only: bool = False,
        bucket_by: str | None = None,
    ) -> "KeyedTable":
        """Open the table at ``path`` or create an empty one. An existing table must match the schema and layout."""
        layout = {
            "keys": list(keys),
            "precedence": list(precedence),
            "partition_by": list(partition_by),
            "insert_only": insert_only,
        }
        bucket_spec = (
            {"bucket_by": bucket_by, "buckets": task_count(spark)} if bucket_by else {}
        )
        metadata_json = json.dumps(
            {"schema": schema.toNullable().jsonValue(), **layout, **bucket_spec}
        )
        filesystem.write_text_if_absent(
            spark, f"{path}/{_METADATA_FILE}", metadata_json
        )
        table = cls.open(spark, path)
        same_layout = all(
            getattr(table, name) == value for name, value in layout.items()
        )
        if not same_layout or table.schema.simpleString() != schema.simpleString():
            raise SchemaError(
                f"{path} already holds {table.schema.simpleString()} keyed on {table.keys}"
            )
        return table

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live())

    def read(self, among: Column | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to keys matching ``among``. Later writes do not affect it."""
        return self._overlay(self._live(), among)

    def near(self, df: DataFrame) -> Column | None:
        """Return an ``among`` predicate for the buckets ``df`` touches, or None if there are no buckets to prune."""
        if not self.bucket_by or not self.is_written():
            return None
        return F.col(_BUCKET_COLUMN).isin(
            [row[0] for row in df.select(self._bucket()).distinct().collect()]
        )

    def upsert(self, df: DataFrame, unique: bool = False) -> DataFrame:
        """Upsert ``df``, replacing existing rows of lower or equal precedence, and return the written rows.

        Set ``unique`` if the keys are already unique, such as after an aggregation, to skip the deduplication shuffle.
        """
        if self.insert_only:
            raise ValueError(f"{self.path} never replaces a row")
        df = self._conform(df)
        return self._add(
            df if unique else get_latest_per_key(df, self.keys, self.precedence)
        )

    def insert(
        self, df: DataFrame, among: Column | None = None, sort_by: Sequence[str] = ()
    ) -> DataFrame:
        """Insert rows whose key is not yet in the table and return the written rows. Keys in ``df`` must be unique.

        ``among`` narrows the scan for existing keys. It must match every stored row whose key appears in ``df``.
        """
        df = self._conform(df)
        active_segments = self._live()
        if active_segments:
            df = df.join(self._stack(active_segments, among), self.keys, "left_anti")
        return self._add(df.sortWithinPartitions(*sort_by) if sort_by else df)

    def compact(self) -> None:
        """Compact the table into a single segment so that reads are a plain scan."""
        active_segments = self._live()
        if len(active_segments) > 1:
            self._merge(active_segments)

    def superseded(self) -> list[str]:
        """Return the paths of obsolete segments. They are never deleted here, as existing readers may still use them."""
        active_segments = self._live()
        latest_write_id = active_segments[-1].last if active_segments else -1
        return [
            self._location(segment)
            for segment in self._folders()
            if segment not in active_segments and segment.last < latest_write_id
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        return require_columns(df, self.schema.names, f"rows for {self.path}").to(
            self.schema
        )

    def _add(self, df: DataFrame) -> DataFrame:
        written_df = self._write(df)
        base_segment, *delta_segments = self._live()
        if len(delta_segments) > MAX_CHANGE_FOLDERS:
            # Rewrite the base segment only when the deltas exceed a quarter of its size.
            needs_full_compaction = 4 * sum(
                map(self._size, delta_segments)
            ) > self._size(base_segment)
            self._merge(
                [base_segment, *delta_segments]
                if needs_full_compaction
                else delta_segments
            )
        return written_df

    def _overlay(
        self, segments: list[_Segment], among: Column | None = None
    ) -> DataFrame:
        if self.insert_only or len(segments) < 2:
            return self._stack(segments, among).to(self.schema)
        if self.precedence and sum(map(self._size, segments[1:])) > SMALL_CHANGE_BYTES:
            return get_latest_per_key(
                self._stack(segments, among), self.keys, [*self.precedence, "_write"]
            ).to(self.schema)
        base_df = self._stack(segments[:1], among)
        delta_df = self._stack(segments[1:], among)
        changed_keys_df = delta_df.select(*self.keys)
        if self.precedence:
            delta_df = delta_df.unionByName(
                base_df.join(changed_keys_df, self.keys, "left_semi")
            )
        if self.precedence or len(segments) > 2:
            delta_df = get_latest_per_key(
                delta_df, self.keys, [*self.precedence, "_write"]
            )
        return (
            base_df.join(changed_keys_df, self.keys, "left_anti")
            .unionByName(delta_df)
            .to(self.schema)
        )

    def _stack(self, segments: list[_Segment], among: Column | None) -> DataFrame:
        bucket_fields = (
            [StructField(_BUCKET_COLUMN, IntegerType())] if self.bucket_by else []
        )
        schema = StructType([*self.schema, *bucket_fields])
        reader = self.spark.read.schema(schema)
        segment_dfs = [
            reader.parquet(self._location(segment)).withColumn(
                "_write", F.lit(segment.last)
            )
            for segment in segments
        ]
        df = (
            reduce(DataFrame.unionByName, segment_dfs)
            if segment_dfs
            else empty_table(self.spark, schema)
        )
        return df if among is None else df.filter(among)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.bucket_by), F.lit(self.buckets))

    def _merge(self, segments: list[_Segment]) -> None:
        self._write(self._overlay(segments), first=segments[0].first)

    def _write(self, df: DataFrame, first: int | None = None) -> DataFrame:
        write_id = max((segment.last for segment in self._folders()), default=-1) + 1
        segment = _Segment(write_id if first is None else first, write_id)
        partition_by = self.partition_by
        if self.bucket_by:
            # Bucketing uses Spark's partitioning hash, so each bucket is written by one task as a single file.
            df = df.repartition(self.buckets, self.bucket_by).withColumn(
                _BUCKET_COLUMN, self._bucket()
            )
            partition_by = [*partition_by, _BUCKET_COLUMN]
        return save_parquet(
            df, self._location(segment), partition_by, mode="errorifexists"
        ).drop(_BUCKET_COLUMN)

    def _live(self) -> list[_Segment]:
        """Return the committed segments not superseded by compaction, oldest first."""
        active_segments = []
        for segment in sorted(self._folders(), key=lambda s: s.last, reverse=True):
            is_superseded = (
                bool(active_segments) and segment.last >= active_segments[0].first
            )
            if not is_superseded and filesystem.is_write_complete(
                self.spark, self._location(segment)
            ):
                active_segments.insert(0, segment)
        return active_segments

    def _folders(self) -> list[_Segment]:
        matches = map(
            _SEGMENT_PATTERN.fullmatch, filesystem.list_directory(self.spark, self.path)
        )
        return [_Segment(int(match[1]), int(match[2])) for match in matches if match]

    def _location(self, segment: _Segment) -> str:
        return f"{self.path}/writes-{segment.first:06d}-{segment.last:06d}"

    def _size(self, segment: _Segment) -> int:
        return filesystem.size_in_bytes(self.spark, self._location(segment))
