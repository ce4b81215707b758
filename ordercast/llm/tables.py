"""Helpers for materializing intermediate tables and salting joins on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercast.session import default_settings, scratch_path, task_count

# Id tables with up to this many rows are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

# Delete shuffle files once a table is materialized, rather than waiting for garbage collection to free the disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the shared scratch directory and read it back, so that it survives executor loss."""
    path = scratch_path(df.sparkSession, name)
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_ids(ids: DataFrame) -> DataFrame:
    """Materialize distinct ids and, if there are few enough, broadcast them to avoid shuffling a wide table in a join."""
    ids = stored(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def with_group_totals(
    df: DataFrame,
    key: str,
    spread_by: str,
    having: Column | None = None,
    **totals: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add the per-``key`` aggregates in ``totals`` to each row, keeping only groups that satisfy ``having``.

    Each aggregate pairs ``F.min``, ``F.max`` or ``F.sum`` with its input column. To avoid skew, rows are salted by
    ``spread_by``: only a key's partial aggregates are merged in a single task, and the result is joined on key and salt.
    """
    salted = _with_salt(df, spread_by)
    aggregates = salted.groupBy(key, "_salt").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in totals.items())
    )
    key_window = Window.partitionBy(key)
    aggregates = aggregates.withColumns(
        {name: agg_fn(name).over(key_window) for name, (agg_fn, _) in totals.items()}
    )
    return salted.join(
        aggregates if having is None else aggregates.filter(having), [key, "_salt"]
    ).drop("_salt")


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Run a salted inner or left join, replicating ``lookup_df`` (about one row per ``key``) for each salt in use."""
    salted = _with_salt(df, spread_by)
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(task_count(df.sparkSession)))
    )
