"""Dense clusters: large groups of vectors so close to one centre that every pair is a near duplicate.

Two vectors that are each within half the threshold angle of a centre are within that angle of each other. Their
edges can therefore be counted without pairwise comparison, avoiding quadratic cost on large near-duplicate groups.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from math import sqrt

import numpy as np

NO_CLUSTER = -1

# Prevents rounding error from admitting a pair right at the threshold.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Dense clusters, defined by unit-length ``centres`` and the minimum cosine similarity for membership."""

    centres: list[np.ndarray]
    min_cosine: float

    @classmethod
    def around(cls, samples: Iterable[np.ndarray], min_pair_cosine: float) -> "Crowds":
        """Greedily select centres from unit-length ``samples``, skipping those already in a cluster."""
        clusters = cls([], sqrt((1 + min_pair_cosine) / 2) + _MARGIN)
        for sample in samples:
            if clusters.of(sample[None])[0] == NO_CLUSTER:
                clusters.centres.append(sample)
        return clusters

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first cluster containing each unit vector, or :data:`NO_CLUSTER`."""
        indices = [
            index
            for index, centre in enumerate(self.centres)
            if len(centre) == vectors.shape[1]
        ]
        if not indices:
            return np.full(len(vectors), NO_CLUSTER)
        is_member = (
            vectors @ np.array([self.centres[index] for index in indices]).T
            >= self.min_cosine
        )
        return np.where(
            is_member.any(axis=1),
            np.take(indices, is_member.argmax(axis=1)),
            NO_CLUSTER,
        )
