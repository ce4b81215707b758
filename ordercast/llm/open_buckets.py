"""Exact final stage of near-duplicate detection: find edges in LSH buckets that span multiple connected components.

These buckets usually come from boilerplate shared by unrelated documents and can be very large. Overlap bounds prune
most candidates without losing any edges. The rest are compared on their full shingle sets, in tiles of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercast.llm.hashing import run_offsets
from ordercast.llm.tables import look_up, stored, with_group_totals
from ordercast.session import task_count

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 200_000


def find_remaining_edges(
    members: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges (``id``, ``other``) between components that connect all similar ``members`` of each bucket.

    ``members`` has columns ``bucket``, ``id`` and ``component_id``; ``shingles_df`` has ``id`` and ``shingles``.
    """
    grouped_members = _filter_multi_component_groups(members, "bucket").groupBy(
        "id", "component_id"
    )
    docs_df = stored(
        grouped_members.agg(F.collect_list("bucket").alias("buckets")), "open-documents"
    )
    if docs_df.isEmpty():
        return docs_df.select("id", F.col("id").alias("other"))
    eligible_df = stored(
        docs_df.join(_filter_by_overlap_bound(docs_df, shingles_df, threshold), "id"),
        "slack",
    )
    exploded_df = eligible_df.withColumn("bucket", F.explode("buckets")).drop("buckets")
    max_slack_df = with_group_totals(
        exploded_df, "bucket", spread_by="id", most_slack=(F.max, "slack")
    )
    candidates_df = stored(
        max_slack_df.filter(F.col("slack") + F.col("most_slack") >= 0), "candidates"
    )

    tile_keys = ["bucket", "probe_block", "block"]
    tiles_df = (
        _explode_tiles(candidates_df)
        .join(shingles_df, "id")
        .select("component_id", "shingles", "bucket", F.inline("tiles"))
    )
    grouped_tiles = tiles_df.repartition(
        task_count(shingles_df.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return stored(
        grouped_tiles.applyInArrow(
            lambda tile: _compare_tile(tile, threshold), "id long, other long"
        ),
        "late-links",
    )


def _filter_multi_component_groups(df: DataFrame, key: str) -> DataFrame:
    aggregations = {
        "lowest": (F.min, "component_id"),
        "highest": (F.max, "component_id"),
    }
    filtered_df = with_group_totals(
        df,
        key,
        spread_by="id",
        having=F.col("lowest") != F.col("highest"),
        **aggregations,
    )
    return filtered_df.drop(*aggregations)


def _filter_by_overlap_bound(
    docs_df: DataFrame, shingles_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the documents that could still match another component, with their ``size`` and ``slack``.

    Overlap across components is bounded by ``shared``, the number of a document's shingles found in several components.
    A similarity of t therefore requires ``shared >= t * size`` for both documents. The sum of their slacks must also
    be non-negative, where slack is ``(1 - t) * shared - 2 * t * (size - shared)``.
    """
    repartitioned_df = docs_df.repartition(task_count(shingles_df.sparkSession), "id")
    joined_df = repartitioned_df.join(shingles_df, "id").withColumn(
        "size", F.size("shingles")
    )
    exploded_df = joined_df.select(
        "id", "component_id", "size", F.explode("shingles").alias("shingle")
    )
    shared_counts_df = (
        _filter_multi_component_groups(exploded_df, "shingle")
        .groupBy("id", "size")
        .agg(F.count("*").alias("shared"))
    )
    shared = F.col("shared")
    size = F.col("size").cast("long")
    numerator, denominator = threshold.as_integer_ratio()
    slack = (denominator - numerator) * shared - 2 * numerator * (size - shared)
    eligible_df = shared_counts_df.filter(shared * denominator >= size * numerator)
    return eligible_df.groupBy("id").agg(
        F.sum("size").alias("size"), F.max(slack).alias("slack")
    )


def _explode_tiles(candidates_df: DataFrame) -> DataFrame:
    """Assign each bucket's documents to tiles so that every (probe, document) pair falls in exactly one tile.

    Each missing edge has an endpoint outside the bucket's largest component and an endpoint with non-negative slack.
    Using the smaller of these two sets as the probe side keeps the cost linear for a large cluster with few outliers.
    """
    has_slack = F.col("slack") >= 0
    component_stats_df = candidates_df.groupBy("bucket", "component_id").agg(
        F.sum("size").alias("weight"),
        F.sum(F.when(has_slack, F.col("size")).otherwise(0)).alias("roomy_weight"),
    )
    bucket_stats_df = component_stats_df.groupBy("bucket").agg(
        F.sum("weight").alias("weight"),
        F.sum("roomy_weight").alias("roomy_weight"),
        (F.sum("weight") - F.max("weight")).alias("outside_weight"),
        F.max(F.struct("weight", "component_id"))["component_id"].alias("largest"),
    )
    joined_df = look_up(
        candidates_df,
        bucket_stats_df.filter(F.col("outside_weight") > 0),
        "bucket",
        spread_by="id",
    )

    def assign_blocks(weight: Column) -> tuple[Column, Column]:
        num_blocks = F.ceil(weight / TILE_SHINGLES)
        return F.pmod(F.xxhash64("id"), num_blocks), F.sequence(
            F.lit(0).cast("long"), num_blocks - 1
        )

    def build_tile_struct(probe_block: Column, block: Column, is_probe: bool) -> Column:
        return F.struct(
            probe_block.alias("probe_block"),
            block.alias("block"),
            F.lit(is_probe).alias("probes"),
        )

    doc_probe_block, probe_blocks = assign_blocks(
        F.greatest(F.least("roomy_weight", "outside_weight"), F.lit(1))
    )
    doc_target_block, target_blocks = assign_blocks(F.col("weight"))
    target_tiles = F.transform(
        probe_blocks,
        lambda probe_block: build_tile_struct(probe_block, doc_target_block, False),
    )
    probe_tiles = F.transform(
        target_blocks, lambda block: build_tile_struct(doc_probe_block, block, True)
    )
    is_outside_largest = F.col("component_id") != F.col("largest")
    is_probe = F.when(
        F.col("roomy_weight") < F.col("outside_weight"), has_slack
    ).otherwise(is_outside_largest)
    tiles = F.when(is_probe, F.concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    return joined_df.select("id", "component_id", "bucket", tiles.alias("tiles"))


def _compare_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Compare each probe with the tile's other shingle sets and return edges between the components to merge."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    encoded = pc.list_flatten(tile["shingles"]).combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    offsets = run_offsets(sizes)
    component_ids = tile["component_id"].to_numpy()
    merged_ids = component_ids.copy()
    in_probe = np.zeros(len(encoded.dictionary), dtype=np.int32)
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        if (merged_ids == merged_ids[probe]).all():
            break
        probe_codes = codes[offsets[probe] : offsets[probe + 1]]
        in_probe[probe_codes] = 1
        overlaps = np.add.reduceat(
            in_probe[codes], offsets[:-1], dtype=np.int32
        ).astype(np.int64)
        in_probe[probe_codes] = 0
        matched_ids = merged_ids[
            overlaps * threshold.denominator
            >= (sizes + sizes[probe] - overlaps) * threshold.numerator
        ]
        merged_ids[np.isin(merged_ids, matched_ids)] = matched_ids.min()
    edges = np.unique(
        np.stack([component_ids, merged_ids])[:, component_ids != merged_ids], axis=1
    )
    return pa.table(list(edges), ["id", "other"])
