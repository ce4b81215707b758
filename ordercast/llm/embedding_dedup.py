"""Near-duplicate embedding detection by collision counting.

Vectors are sorted along many random projections. Two vectors collide when one falls in a window centred on the
other, and pairs with enough collisions are verified by exact cosine similarity.

A window contains a fixed fraction of all points, so counting over the whole table would be quadratic. Vectors are
therefore first routed to cells of bounded mean size, and oversized cells are split into tiles. Exact duplicates and
dense clusters (:mod:`.crowds`) are counted as groups. Pairs are never shuffled: each task emits only each vector's
edge count and minimum reachable id.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.errors import SettingsError
from ordercast.llm.batches import map_batches
from ordercast.llm.components import connected_components, local_connected_components
from ordercast.llm.crowds import NO_CLUSTER, Crowds
from ordercast.llm.projections import CollisionCounter, Router
from ordercast.llm.tables import look_up, stored, with_group_totals
from ordercast.schema import column_named
from ordercast.session import task_count

# Only this many of the largest cells are searched for clusters. The rest are compared by tile, with the same result.
_MAX_CLUSTER_SEARCH_CELLS = 1000

_TILE_KEYS = ("cell", "low_block", "high_block")


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings for near-duplicate embedding detection.

    A pair exactly at ``min_cosine`` is found with probability ``recall``, regardless of table size. Cells contain
    at most ``cell_size`` vectors on average.
    """

    min_cosine: float = 0.9
    recall: float = 0.9999
    projections: int = 64
    cell_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.min_cosine <= 1
            and 0 < self.recall < 1
            and 0 < self.cell_size <= 8192
        ):
            raise SettingsError(
                "min_cosine and recall must lie between 0 and 1, and cell_size between 1 and 8,192"
            )

    @property
    def block_size(self) -> int:
        """The number of vectors above which a cell is split into blocks."""
        return 2 * self.cell_size

    def router(self, n_vectors: int) -> Router:
        """Build a router for ``n_vectors`` vectors, using half of the false-negative budget."""
        return Router.calibrated(
            self.min_cosine,
            (1 - self.recall) / 2,
            ceil(n_vectors / self.cell_size),
            self.seed,
        )

    def counter(self) -> CollisionCounter:
        """Build a collision counter, using the other half of the false-negative budget."""
        return CollisionCounter.calibrated(
            self.min_cosine, (1 - self.recall) / 2, self.projections, self.seed
        )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: EmbeddingSettings = EmbeddingSettings(),
    vector_col: str = "embedding",
    id_col: str = "vec_id",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the minimum reachable id) and ``kept`` for each row.

    Cosine similarity is computed in double precision, and no pair below the threshold matches. A vector that is null,
    empty or zero, or has a null or non-finite element, matches nothing, and vectors of different dimensions never
    match. A row with a null id matches nothing, is kept, and has no component. Rows with the same id are treated as
    a single vector, the minimum among them. Other columns are ignored.
    """
    element_type = (
        "float"
        if vectors.schema[vector_col].dataType.simpleString() == "array<float>"
        else "double"
    )
    df = vectors.select(
        column_named(id_col).cast("long").alias("id"),
        column_named(vector_col).cast(f"array<{element_type}>").alias("vector"),
    )
    valid = _with_duplicate_counts(df)
    edges = _find_edges(
        valid.filter(F.col("id") == F.col("original")).drop("original"), settings
    )

    degrees = edges.groupBy("id").agg(F.sum("links").alias("links"))
    components = degrees.join(
        connected_components(edges.select("id", "other")), "id", "left"
    )
    vector_stats = look_up(
        valid.drop("vector"),
        components.withColumnRenamed("id", "original"),
        "original",
        "id",
        how="left",
    )
    component_id = F.coalesce("component_id", "original", "id")
    return df.join(vector_stats, "id", "left").select(
        F.col("id").alias("vec_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _with_duplicate_counts(df: DataFrame) -> DataFrame:
    """Return valid vectors with the size (``copies``) and minimum id (``original``) of their exact-duplicate group."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    valid = df.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    unique_by_id = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    hashed = unique_by_id.withColumn(
        "content", F.struct(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    )
    with_counts = with_group_totals(
        hashed,
        "content",
        spread_by="id",
        original=(F.min, "id"),
        copies=(F.sum, F.lit(1)),
    )
    return stored(with_counts.drop("content"), "vectors")


def _find_edges(unique_vectors: DataFrame, settings: EmbeddingSettings) -> DataFrame:
    """Return rows with an ``id``, a partial edge count (``links``) and a reachable id (``other``)."""
    route = partial(_route_to_cells, router=settings.router(unique_vectors.count()))
    cells = stored(
        map_batches(unique_vectors, route, "id long, layout long, cell long"), "cells"
    )
    cluster_members = _find_cluster_members(unique_vectors, cells, settings)
    cluster_edges = with_group_totals(
        cluster_members,
        "crowd",
        spread_by="id",
        other=(F.min, "id"),
        size=(F.sum, "copies"),
    )

    with_blocks = unique_vectors.join(
        _assign_blocks(cells, cluster_members, settings.block_size), "id"
    )
    tiles = (
        _explode_tiles(with_blocks)
        .repartition(task_count(unique_vectors.sparkSession), *_TILE_KEYS)
        .groupBy(*_TILE_KEYS)
    )
    counter = settings.counter()
    schema = "id long, other long, links long"
    tile_edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile.sort_by("id"), counter, settings.min_cosine),
        schema,
    )
    return stored(
        tile_edges.union(
            cluster_edges.select("id", "other", F.col("size") - F.col("copies"))
        ),
        "vector-links",
    )


def _find_cluster_members(
    unique_vectors: DataFrame, cells: DataFrame, settings: EmbeddingSettings
) -> DataFrame:
    """Return the members of each dense cluster (``crowd``), sampling one candidate centre per oversized cell."""
    sizes = cells.groupBy("cell").agg(
        F.count("*").alias("size"), F.min_by("id", F.xxhash64("id", "cell")).alias("id")
    )
    oversized_cells = sizes.filter(F.col("size") > settings.block_size).orderBy(
        F.desc("size"), "cell"
    )
    sample_ids = [row["id"] for row in oversized_cells.take(_MAX_CLUSTER_SEARCH_CELLS)]
    samples = (
        unique_vectors.filter(F.col("id").isin(sample_ids)).toArrow().sort_by("id")
    )
    clusters = Crowds.around(
        (
            vector
            for _, unit_vectors in _group_by_dimension([samples])
            for vector in unit_vectors
        ),
        settings.min_cosine,
    )

    def assign_clusters(batches) -> Iterator[tuple]:
        for rows, unit_vectors in _group_by_dimension(batches):
            yield rows["id"], rows["copies"], clusters.of(unit_vectors)

    assigned = map_batches(
        unique_vectors if sample_ids else unique_vectors.limit(0),
        assign_clusters,
        "id long, copies long, crowd long",
    )
    return stored(assigned.filter(F.col("crowd") != NO_CLUSTER), "crowds")


def _assign_blocks(
    cells: DataFrame, cluster_members: DataFrame, block_size: int
) -> DataFrame:
    """Return each vector's cluster (``crowd``) and, per layout, its cell, block and number of blocks to compare with.

    The largest cluster in a cell is assigned the last blocks, which need not be compared with each other.
    """
    cluster_id = F.col("crowd")
    dominant_size = F.coalesce("core.count", F.lit(0))
    members = cells.join(cluster_members.select("id", "crowd"), "id", "left")
    dominant_cluster = F.max(
        F.when(cluster_id.isNotNull(), F.struct("count", "crowd"))
    ).alias("core")
    sizes = (
        members.groupBy("cell", "crowd")
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("size"), dominant_cluster)
    )

    id_hash = F.xxhash64("id")
    in_dominant = cluster_id == F.col("core.crowd")
    n_other_blocks = F.ceil((F.col("size") - dominant_size) / block_size)
    n_dominant_blocks = F.ceil(dominant_size / block_size)
    block = F.when(
        in_dominant, n_other_blocks + F.pmod(id_hash, n_dominant_blocks)
    ).otherwise(F.pmod(id_hash, n_other_blocks))
    n_paired_blocks = n_other_blocks + F.when(in_dominant, 0).otherwise(
        n_dominant_blocks
    )
    assignment = F.struct(
        "layout", "cell", block.alias("block"), n_paired_blocks.alias("partners")
    )
    with_sizes = look_up(members, sizes, "cell", spread_by="id")
    return with_sizes.groupBy("id", "crowd").agg(
        F.array_sort(F.collect_list(assignment)).alias("places")
    )


def _explode_tiles(with_blocks: DataFrame) -> DataFrame:
    """Explode each vector into one row per tile that it belongs to."""
    per_cell = with_blocks.select("*", F.inline("places")).filter(F.col("partners") > 0)
    paired = per_cell.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    return paired.fillna({"crowd": NO_CLUSTER}).select(
        *("id", "copies", "vector", "crowd", "cell", "block"),
        F.slice(F.col("places")["cell"], 1, F.col("layout").cast("int")).alias(
            "earlier_cells"
        ),
        F.least("block", "partner").alias("low_block"),
        F.greatest("block", "partner").alias("high_block"),
    )


def _route_to_cells(batches, router: Router) -> Iterator[tuple]:
    for rows, unit_vectors in _group_by_dimension(batches):
        layouts = np.tile(np.arange(router.layouts), len(rows))
        yield np.repeat(rows["id"].to_numpy(), router.layouts), layouts, router.cells(
            unit_vectors
        ).ravel()


def _compare_tile(
    tile: pa.Table, counter: CollisionCounter, min_cosine: float
) -> pa.Table:
    """Return the neighbour count and minimum reachable id of each vector with a match in this tile."""
    ids, copies, cluster_ids, blocks = (
        tile[name].to_numpy() for name in ("id", "copies", "crowd", "block")
    )
    vectors = _rescale_vectors(tile["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)

    pairs = counter.candidates(
        vectors[left] / norms[left, None], vectors[right] / norms[right, None]
    )
    if low_block == high_block:
        pairs = np.triu(pairs, 1)
    rows = pairs.any(axis=1)
    columns = pairs.any(axis=0)
    left = left[rows]
    right = right[columns]
    pairs = pairs[np.ix_(rows, columns)]
    # Count each pair once: in its cluster, or else in the first layout where both vectors share a cell.
    pairs &= (cluster_ids[left, None] != cluster_ids[right]) | (
        cluster_ids[right] == NO_CLUSTER
    )
    for cells in _to_matrix(tile["earlier_cells"]).T:
        pairs &= cells[left, None] != cells[right]
    pairs &= (
        vectors[left] @ vectors[right].T / (norms[left, None] * norms[right])
        >= min_cosine
    )

    rows, columns = np.nonzero(pairs)
    src, dst = left[rows], right[columns]
    degrees = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    components, (non_roots, roots) = np.arange(len(ids)), local_connected_components(
        src, dst
    )
    components[non_roots] = roots
    return pa.table(
        {"id": ids, "other": ids[components], "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)


def _group_by_dimension(batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Group each batch by vector dimension, yielding the rows and their L2-normalised vectors."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"])
        for dimension in pc.unique(dimensions):
            rows = batch.filter(pc.equal(dimensions, dimension))
            vectors = _rescale_vectors(rows["vector"])
            yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_matrix(list_array) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _rescale_vectors(list_array) -> np.ndarray:
    """Cast vectors to float64 and scale each by a power of two, preserving cosines while keeping squares finite."""
    vectors = _to_matrix(list_array).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
