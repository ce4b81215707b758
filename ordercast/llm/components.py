"""Connected components of an edge list, labelled by their minimum id."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.batches import map_batches
from ordercast.llm.tables import stored, with_group_totals

# Number of Arrow batches of edges that a task path-compresses at a time.
_BATCHES_PER_GROUP = 50


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` (minimum reachable id) of each non-root ``id``, given (``id``, ``other``) edges.

    Alternates small-star and large-star steps until the graph is a star forest (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014), which takes a logarithmic number of steps in practice. Edges to a high-degree root
    are never concentrated in one task, and each step is materialised, so losing an executor costs at most one step.
    """
    edges = _small_star(input_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.groupBy("id").agg(F.min("other").alias("component_id"))


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory edge list and the root (minimum reachable id) of each."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _small_star(edges: DataFrame) -> DataFrame:
    """Partition edges by their larger endpoint and reduce each partition's edges to stars."""
    oriented = edges.select(
        F.greatest("id", "other").alias("id"), F.least("id", "other").alias("other")
    )
    partitioned = (
        oriented.filter(F.col("id") != F.col("other"))
        .repartition("id")
        .sortWithinPartitions("id")
    )
    return stored(
        map_batches(partitioned, _local_stars, "id long, other long"), "links"
    )


def _local_stars(batches) -> Iterator[tuple]:
    for group in batched(batches, _BATCHES_PER_GROUP):
        yield local_connected_components(
            *(column.to_numpy() for column in pa.Table.from_batches(group).columns)
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.toDF("other", "id"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_totals(
        _symmetrize_edges(edges), "id", spread_by="other", lowest=(F.min, "other")
    )
    return with_min.filter(F.col("other") > F.col("id")).select(
        F.least("id", "lowest").alias("id"), "other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("id")
        .agg(F.min("other").alias("lowest"), F.max("other").alias("highest"))
    )
    return nodes.filter(F.col("lowest") < F.least("id", "highest")).count() == 0
