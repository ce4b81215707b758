"""Helpers for running vectorized Python over a text column in size-bounded batches."""

import ctypes
import pickle
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ordercast.llm.hashing import unique_counts
from ordercast.schema import column_named
from ordercast.sources.tables import parse_schema

# Maximum size of the Arrow batches sent to Python workers, unless already configured on the session.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# Kernels process smaller chunks so that their temporary arrays fit in the CPU cache.
_CHUNK_BYTES = 256 << 10


class _PickleByValue:
    """Wrapper that pickles an object together with its code, which a plain broadcast does not do."""

    def __init__(self, value):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def utf8_bytes(name: str) -> Column:
    """Return a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(column_named(name).cast("string"), F.lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def chunk_texts(
    texts: Iterable[bytes], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Group texts into chunks of about ``chunk_bytes`` bytes without splitting any text."""
    chunk, remaining_bytes = [], chunk_bytes
    for text in texts:
        chunk.append(text)
        remaining_bytes -= len(text) + 1
        if remaining_bytes <= 0:
            yield chunk
            chunk, remaining_bytes = [], chunk_bytes
    if chunk:
        yield chunk


def with_kernel_columns(
    docs: DataFrame,
    texts: Column,
    kernel: Callable[[list[bytes]], Sequence],
    output_ddl: str,
    chunk_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` to ``docs``.

    ``kernel`` takes a list of texts and returns one array of the same length per output column.
    """
    limit_batch_size(docs.sparkSession)
    schema = parse_schema(output_ddl)
    broadcast_kernel = share(docs.sparkSession, kernel)
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_unused_memory()
        for batch in batches:
            for chunk in chunk_texts(batch.to_pylist(), chunk_bytes):
                yield _to_record_batch(
                    broadcast_kernel.value(chunk), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter and projection that uses it.
    result_col = unique_column_name(docs, "result")
    result_df = docs.withColumn(result_col, apply_kernel.asNondeterministic()(texts))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def filter_by_derived_columns(
    docs: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    condition: Column,
) -> DataFrame:
    """Filter ``docs`` on columns that ``transform`` derives from ``input_cols``, preserving the original columns."""
    packed_df = docs.select(*input_cols, F.struct("*").alias("whole_row"))
    return transform(packed_df).where(condition).select("whole_row.*")


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    output_ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to each partition and return a DataFrame with the schema ``output_ddl``.

    ``kernel`` consumes the partition's Arrow batches and yields sequences with one array per output column.
    """
    limit_batch_size(df.sparkSession)
    schema = parse_schema(output_ddl)
    arrow_schema = to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(arrays, arrow_schema) for arrays in kernel(batches)
        ),
        schema,
    )


def count_hashes(
    docs: DataFrame, texts: Column, hash_fn: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Count the ``occurrences`` of each ``hash`` across all texts, with partial aggregation before the shuffle."""
    broadcast_hash_fn = share(docs.sparkSession, hash_fn)

    def count_per_batch(batches):
        for batch in batches:
            if chunk_hashes := [
                broadcast_hash_fn.value(chunk)
                for chunk in chunk_texts(batch.column(0).to_pylist())
            ]:
                hashes, occurrences = unique_counts(np.concatenate(chunk_hashes))
                yield hashes.view(np.int64), occurrences

    partial_counts_df = map_batches(
        docs.select(texts.alias("text")), count_per_batch, "hash long, occurrences long"
    )
    return partial_counts_df.groupBy("hash").agg(
        F.sum("occurrences").alias("occurrences")
    )


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless already set, so long texts do not exhaust Python worker memory."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def _release_unused_memory() -> None:
    """Return memory freed by earlier tasks to the OS. Allocators in reused Python workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _to_record_batch(arrays: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [
            pa.array(array, field.type)
            for array, field in zip(arrays, schema, strict=True)
        ],
        schema,
    )
