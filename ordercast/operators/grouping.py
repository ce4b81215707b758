"""Skew-aware window operations and joins, for groups that may be too large for one task.

A window partitioned by a key sends all rows of that key to one task. That is the cheapest plan for
small groups, but the slowest when a hot key holds a large share of the table. :class:`Grouping`
counts rows per key and then picks the plan; the results are the same either way.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercast.counters import observe_counts
from ordercast.session import materialize, task_count

# A group is hot if its size exceeds both the average rows per task and _SMALL_GROUP_ROWS, below which
# splitting is not worthwhile. This session config overrides that rule with a fixed row threshold.
MAX_GROUP_ROWS = "spark.ordercast.maxGroupRows"
_SMALL_GROUP_ROWS = 20_000

# Long ranges are exploded in chunks of this many values.
_RANGE_CHUNK_SIZE = 100_000


@dataclass(frozen=True)
class Grouping:
    """Grouping ``keys`` and the key hashes of the ``hot`` groups, which are too large for one task."""

    keys: tuple[str, ...]
    hot: tuple[int, ...]

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> "Grouping":
        """Detect hot groups in one pass over the key columns. If given, each row counts as ``weight`` rows.

        The result is also valid for any table with no more rows per group, such as an aggregate of ``df``.
        """
        if not keys:
            return cls((), ())
        fixed_limit = df.sparkSession.conf.get(MAX_GROUP_ROWS, None)
        n_tasks = task_count(df.sparkSession)
        weighted_df = df.select(
            _key_hash(keys).alias("group"),
            (F.col(weight) if weight else F.lit(1)).alias("n"),
        )
        hashes_df, counts = observe_counts(weighted_df, weight=F.col("n"))
        sizes_df = hashes_df.groupBy("group").agg(F.sum("n").alias("count"))
        large_groups_df = sizes_df.filter(
            F.col("count") > int(fixed_limit or _SMALL_GROUP_ROWS)
        )
        # At most n_tasks groups can exceed the average rows per task.
        hot_groups = (
            large_groups_df.orderBy(F.desc("count"), "group").limit(n_tasks).collect()
        )
        if hot_groups and not fixed_limit:
            avg_rows_per_task = counts["rows"] / n_tasks
            hot_groups = [
                group for group in hot_groups if group["count"] > avg_rows_per_task
            ]
        return cls(tuple(keys), tuple(group["group"] for group in hot_groups))

    @property
    def splits(self) -> bool:
        """Whether any group must be split across tasks. Always true without keys, as all rows form one group."""
        return bool(self.hot) or not self.keys

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by key unless a group must be split, so later per-group operations share one shuffle."""
        return (
            df
            if self.splits
            else df.repartition(task_count(df.sparkSession), *self.keys)
        )

    def positions(
        self, df: DataFrame, order: Sequence[str], weight: str | None = None
    ) -> DataFrame:
        """Compute each row's position in its group. ``order`` must be unique within a group.

        Adds ``rows_before``, ``group_rows``, and the ``previous`` and ``first`` values of ``order[0]``.
        If ``weight`` is given, each row counts as that many rows.
        """
        row_weight = F.col(weight) if weight else F.lit(1)
        if not self.splits:
            return df.withColumns(_position_columns(self.keys, order, row_weight))

        # Range partitioning splits the sorted rows into evenly sized blocks regardless of skew.
        # Its bounds are sampled, so materialize the blocks to keep both downstream branches consistent.
        n_tasks = task_count(df.sparkSession)
        ranges_df = df.repartitionByRange(n_tasks, *self.keys, *order)
        blocks_df = materialize(ranges_df.withColumn("_block", F.spark_partition_id()))
        partitioned_df = blocks_df.repartitionById(n_tasks, "_block")
        local_positions_df = partitioned_df.withColumns(
            _position_columns((*self.keys, "_block"), order, row_weight)
        )
        # Only a block's first and last groups can span blocks, so this broadcasts at most two rows per block.
        offsets_df = F.broadcast(
            self._carried_into_blocks(blocks_df, order[0], row_weight)
        )
        return local_positions_df.join(
            offsets_df, [*self.keys, "_block"], "left"
        ).select(
            *df.columns,
            (F.col("rows_before") + F.coalesce("carried.rows_before", F.lit(0))).alias(
                "rows_before"
            ),
            F.coalesce("carried.group_rows", "group_rows").alias("group_rows"),
            F.coalesce("previous", "carried.previous").alias("previous"),
            F.coalesce("carried.first", "first").alias("first"),
        )

    def attach(self, df: DataFrame, **aggregates: Column) -> DataFrame:
        """Add the named group-level aggregates to every row. Keys must not be null."""
        if not self.hot:
            group_window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {name: value.over(group_window) for name, value in aggregates.items()}
            )
        summary_df = df.groupBy(*self.keys).agg(
            *(value.alias(name) for name, value in aggregates.items())
        )
        return self.join(df, summary_df).select(*df.columns, *aggregates)

    def join(
        self, df: DataFrame, summary_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``df`` to ``summary_df`` (at most one row per group), salting any hot keys."""
        if not self.hot:
            return df.join(summary_df, list(self.keys), how)
        # Salt by input partition ID, which distributes even identical rows and is stable across task retries.
        n_salts = F.when(
            _key_hash(self.keys).isin(*self.hot), task_count(df.sparkSession)
        ).otherwise(1)
        salted_df = df.withColumn("_salt", F.spark_partition_id() % n_salts)
        replicated_df = summary_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def _carried_into_blocks(
        self, blocks_df: DataFrame, value: str, row_weight: Column
    ) -> DataFrame:
        """Compute per-block row offsets, group sizes and boundary values for groups that span multiple blocks.

        These windows process one row per group and block, regardless of the group's size.
        """
        group_window = Window.partitionBy(*self.keys)
        ordered_window = group_window.orderBy("_block")
        block_stats_df = blocks_df.groupBy(*self.keys, "_block").agg(
            F.sum(row_weight).alias("_rows"),
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
        )
        offsets = F.struct(
            (F.sum("_rows").over(ordered_window) - F.col("_rows")).alias("rows_before"),
            F.sum("_rows").over(group_window).alias("group_rows"),
            F.lag("_high").over(ordered_window).alias("previous"),
            F.min("_low").over(group_window).alias("first"),
        )
        multi_block_df = block_stats_df.withColumn("carried", offsets).filter(
            F.col("carried.group_rows") > F.col("_rows")
        )
        return multi_block_df.select(*self.keys, "_block", "carried")


def explode_range(
    df: DataFrame, start: Column, stop: Column, name: str, spread: bool
) -> DataFrame:
    """Explode each row to one per integer from ``start`` (inclusive) to ``stop`` (exclusive), in column ``name``.

    With ``spread``, the chunks of a long range are shuffled first, so no single task explodes the whole range.
    """
    chunks_df = df.filter(start < stop).withColumn(
        "_from", F.explode(F.sequence(start, stop - 1, F.lit(_RANGE_CHUNK_SIZE)))
    )
    if spread:
        chunks_df = chunks_df.repartition(
            task_count(df.sparkSession), *chunks_df.columns
        )
    chunk_values = F.sequence(
        "_from", F.least(F.col("_from") + _RANGE_CHUNK_SIZE, stop) - 1
    )
    return chunks_df.withColumn(name, F.explode(chunk_values)).drop("_from")


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys)


def _position_columns(
    keys: Sequence[str], order: Sequence[str], row_weight: Column
) -> dict[str, Column]:
    ordered_window = Window.partitionBy(*keys).orderBy(*order)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "rows_before": F.sum(row_weight).over(cumulative_window) - row_weight,
        "group_rows": F.sum(row_weight).over(full_window),
        "previous": F.lag(order[0]).over(ordered_window),
        "first": F.first(order[0]).over(full_window),
    }
