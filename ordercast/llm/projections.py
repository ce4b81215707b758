"""Random 1-D projections of unit vectors for LSH collision counting and bucketing.

Collision counting follows Huang et al., "Query-Aware Locality-Sensitive Hashing" (2015). Both steps are calibrated
for a pair exactly at the cosine similarity threshold; more similar pairs have a lower false negative rate.
"""

from dataclasses import dataclass
from itertools import accumulate
from math import ceil, comb, erf, log, log2, sqrt

import numpy as np

from ordercast.llm.hashing import GOLDEN_GAMMA, mix64

# Half-width of the window around a query, in standard deviations of the projected distance at the threshold.
_WINDOW_DEVIATIONS = 1.8
_MIN_WINDOW_WIDTH = 1e-6

_MAX_BITS_PER_CHOICE = 8
_SIMULATED_PAIRS = 20_000


@dataclass(frozen=True)
class CollisionCounter:
    """Selects candidate pairs that are within ``reach`` of each other on at least ``needed`` of the ``projections``."""

    projections: int
    reach: float
    needed: int
    seed: int

    @classmethod
    def calibrated(
        cls, cosine: float, miss_rate: float, projections: int, seed: int
    ) -> "CollisionCounter":
        """Choose the highest collision threshold whose false negative rate at ``cosine`` is at most ``miss_rate``."""
        p_collision = erf(_WINDOW_DEVIATIONS / sqrt(2))
        pmf = (
            comb(projections, n)
            * p_collision**n
            * (1 - p_collision) ** (projections - n)
            for n in range(projections)
        )
        min_collisions = sum(cdf <= miss_rate for cdf in accumulate(pmf))
        return cls(
            projections,
            max(_WINDOW_DEVIATIONS * sqrt(2 - 2 * cosine), _MIN_WINDOW_WIDTH),
            min_collisions,
            seed,
        )

    def candidates(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return a query-by-point mask of candidate pairs. Requires unit vectors and fewer than 65,536 ``points``."""
        directions = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.projections, queries.shape[1])
        )
        collisions = np.zeros(
            (len(queries), len(points)), dtype=np.min_scalar_type(self.projections)
        )
        ranks = np.empty(len(points), dtype=np.uint16)
        for centres, values in zip(directions @ queries.T, directions @ points.T):
            order = np.argsort(values)
            ranks[order] = np.arange(len(points))
            start, end = np.searchsorted(
                values[order], [centres - self.reach, centres + self.reach]
            ).astype(np.uint16)
            # Unsigned subtraction wraps around, so one comparison checks both window bounds.
            collisions += (ranks - start[:, None] < (end - start)[:, None]).view(
                np.uint8
            )
        return collisions >= self.needed


@dataclass(frozen=True)
class Router:
    """Partitions the unit sphere into LSH buckets so that tasks can count collisions in parallel.

    There are ``layouts`` independent hash tables. In each, a bucket id combines ``choices`` hash values, each the
    argmax of ``options`` random projections.
    """

    layouts: int
    choices: int
    options: int
    seed: int

    @classmethod
    def calibrated(
        cls, cosine: float, miss_rate: float, min_buckets: int, seed: int
    ) -> "Router":
        """Build a router with at least ``min_buckets`` buckets and enough tables to meet ``miss_rate`` at ``cosine``."""
        bits = ceil(log2(max(min_buckets, 1)))
        if not bits:
            return cls(1, 0, 1, seed)
        num_hashes = ceil(bits / _MAX_BITS_PER_CHOICE)
        num_projections = 2 ** ceil(bits / num_hashes)
        # In any dimension, a pair's random projections are normally distributed with correlation equal to the cosine.
        base, noise = np.random.default_rng(seed).standard_normal(
            (2, _SIMULATED_PAIRS, num_projections), dtype=np.float32
        )
        num_collisions = np.sum(
            base.argmax(axis=1)
            == (cosine * base + sqrt(1 - cosine**2) * noise).argmax(axis=1)
        )
        p_same_bucket = (num_collisions / (_SIMULATED_PAIRS + 1)) ** num_hashes
        return cls(
            ceil(log(miss_rate) / log(1 - p_same_bucket)),
            num_hashes,
            num_projections,
            seed,
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row per vector with its bucket id in each table. Different dimensions never share a bucket."""
        num_vectors, dimensions = vectors.shape
        buckets = np.empty((num_vectors, self.layouts), dtype=np.uint64)
        for table_idx in range(self.layouts):
            rng = np.random.default_rng([self.seed, table_idx + 1])
            bucket_ids = mix64(
                np.full(num_vectors, dimensions << 32 | table_idx, dtype=np.uint64)
            )
            for _ in range(self.choices):
                max_indices = (
                    vectors @ rng.standard_normal((dimensions, self.options))
                ).argmax(axis=1)
                bucket_ids = mix64(
                    bucket_ids * GOLDEN_GAMMA + max_indices.view(np.uint64)
                )
            buckets[:, table_idx] = bucket_ids
        return buckets.view(np.int64)
