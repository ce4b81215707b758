"""Tests for exact grouped operations, with and without data skew."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercast.operators import grouping as grouping_module
from ordercast.operators.changes import get_latest_per_key
from ordercast.operators.grouping import Grouping, explode_range
from tests.support import assert_rows, get_physical_plan, make_df


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 900,000 rows, two thirds of which have key 0."""
    return spark.range(0, 900_000, 1, 16).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id") % 5000 + 1).otherwise(0)
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def get_max_partition_fraction(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_positions_accumulates_weights_across_blocks(spark, either_plan):
    df = make_df(
        spark,
        [(key, n, 2) for key in "ab" for n in range(30)],
        "key string, n int, weight bigint",
    )
    ranked_df = Grouping.measure(df, ["key"]).positions(df, ["n"], "weight")
    assert_rows(
        ranked_df,
        [
            (key, n, 2, 2 * n, 60, n - 1 if n else None, 0)
            for key in "ab"
            for n in range(30)
        ],
    )


def test_hot_key_plans_are_deterministic_after_shuffle_output_loss(spark, hot_groups):
    df = spark.range(0, 3000, 1, 5).withColumn("key", F.col("id") % 3)
    grouping = Grouping.measure(df, ["key"])
    result = grouping.attach(grouping.positions(df, ["id"]), last=F.max("id")).select(
        "id", "rows_before", "last"
    )
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(2):
        assert_rows(result, [(n, n // 3, 2997 + n % 3) for n in range(3000)])
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_only_skewed_keys_are_flagged_as_hot(skewed):
    assert len(Grouping.measure(skewed, ["key"]).hot) == 1
    assert Grouping.measure(skewed.filter("key > 0"), ["key"]).hot == ()
    uniform_df = skewed.withColumn("key", F.col("id") % 30)
    assert Grouping.measure(uniform_df, ["key"]).hot == ()


def test_hot_key_ranking_is_distributed_across_partitions(skewed, fixed_partitions):
    ranked_df = (
        Grouping.measure(skewed, ["key"])
        .positions(skewed, ["id"])
        .filter("rows_before >= 0")
    )
    assert get_max_partition_fraction(ranked_df) < 0.2
    assert ranked_df.filter("key = 0").agg(
        F.max("rows_before"), F.count_distinct("rows_before")
    ).first() == (599_999, 600_000)


def test_skew_join_distributes_duplicate_rows_across_partitions(
    skewed, fixed_partitions
):
    duplicates_df = skewed.select("key")
    joined_df = Grouping.measure(duplicates_df, ["key"]).join(
        duplicates_df,
        duplicates_df.groupBy("key").agg(F.count("*").alias("n")).hint("merge"),
    )
    assert joined_df.count() == 900_000
    assert get_max_partition_fraction(joined_df) < 0.45


def test_explode_range_distributes_large_range_across_partitions(spark):
    ranges = make_df(
        spark, [(5, 2_000_005), (3, 3), (None, 4)], "start bigint, stop bigint"
    )
    exploded_df = explode_range(ranges, F.col("start"), F.col("stop"), "n", spread=True)
    assert exploded_df.agg(
        F.count("*"), F.min("n"), F.max("n"), F.avg("n")
    ).first() == (2_000_000, 5, 2_000_004, 1_000_004.5)
    assert get_max_partition_fraction(exploded_df) < 0.45


def test_latest_per_key_applies_window_group_limit_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_physical_plan(
        get_latest_per_key(skewed, ["key"], ["id"])
    )


def test_detects_all_hot_keys_regardless_of_count(spark, monkeypatch):
    monkeypatch.setattr(grouping_module, "task_count", lambda spark: 2000)
    group_sizes = spark.range(3000).withColumn(
        "rows", F.when(F.col("id") < 1500, 1_000_000).otherwise(30_000)
    )
    assert len(Grouping.measure(group_sizes, ["id"], weight="rows").hot) == 1500
