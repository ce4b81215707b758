"""Spark session defaults and shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of each expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ordercast").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ordercast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ordercast/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` so that multiple plan branches can read it without recomputation."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist ``table`` for the duration of the context. Partitions on a lost executor are recomputed."""
    try:
        yield table.persist()
    finally:
        table.unpersist()


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def sent_once(spark: SparkSession, function: Callable) -> Iterator[Callable]:
    """Broadcast ``function`` and yield a lightweight wrapper, so each worker deserializes it once across jobs."""
    broadcast_fn = spark.sparkContext.broadcast(_PickleByValue(function))
    try:
        yield lambda *args: broadcast_fn.value(*args)
    finally:
        broadcast_fn.unpersist()


class _PickleByValue:
    """Pickles ``function`` by value. A plain broadcast pickles by reference, and executors may lack the package."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self.function),)


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for compute-heavy work on small inputs.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into very few tasks.
    """
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def get_task_count_for_bytes(
    spark: SparkSession, total_bytes: int, max_bytes_per_task: int
) -> int:
    """Return :func:`task_count`, doubled until each task's share is at most ``max_bytes_per_task``.

    Doubling gives inputs of similar size the same count, so they can be co-partitioned.
    """
    num_tasks = task_count(spark)
    while num_tasks * max_bytes_per_task < total_bytes:
        num_tasks *= 2
    return num_tasks
