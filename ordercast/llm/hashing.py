"""64-bit hash and ragged array utilities for vectorised processing within a task."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


class SortedHashes:
    """Distinct hashes in ascending order, indexed by their leading bits for constant-time lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        bits = min(max(len(sorted_hashes).bit_length() + 2, 14), 22)
        self._shift = np.uint64(64 - bits)
        self._guarded = np.append(sorted_hashes, np.uint64(2**64 - 1))
        self._directory = np.searchsorted(
            sorted_hashes, np.arange(2**bits, dtype=np.uint64) << self._shift
        ).astype("i4")

    def __len__(self) -> int:
        return len(self._guarded) - 1

    @property
    def hashes(self) -> np.ndarray:
        """The sorted hashes, excluding the sentinel."""
        return self._guarded[:-1]

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``queries`` that are present, and their positions in :attr:`hashes`."""
        slots = self._directory.take((queries >> self._shift).view(np.int64)).astype(
            np.int64
        )
        slot_hashes = self._guarded.take(slots)
        pending = np.flatnonzero(slot_hashes < queries)
        while len(pending):
            slots[pending] += 1
            slot_hashes[pending] = self._guarded[slots[pending]]
            pending = pending[slot_hashes[pending] < queries[pending]]
        matches = np.flatnonzero((slot_hashes == queries) & (slots < len(self)))
        return matches, slots[matches]


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the run index and the position within that run for each element of consecutive runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return run_indices, np.arange(len(run_indices)) - run_offsets(lengths)[run_indices]


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``, returning 0 for empty runs. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.float64)
    return sums


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def to_list_array(lengths: np.ndarray, values) -> pa.ListArray:
    """Convert consecutive runs of ``values`` to an Arrow list array."""
    return pa.ListArray.from_arrays(run_offsets(lengths).astype(np.int32), values)
