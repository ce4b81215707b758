"""Conversions between Arrow list columns and NumPy, without a Python object per value."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths(list_array: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return list_array.value_lengths().to_numpy(zero_copy_only=False)


def to_arrays(list_array: pa.Array) -> list[np.ndarray]:
    """Convert each list to a NumPy array. Null values become NaN."""
    return np.split(
        list_array.flatten().to_numpy(zero_copy_only=False),
        np.cumsum(lengths(list_array)),
    )[:-1]


def to_matrix(
    list_array: pa.Array, width: int, align_right: bool = False
) -> np.ndarray:
    """Build a matrix with one row per list, padded to ``width`` with NaN."""
    columns = np.arange(width)[::-1] if align_right else np.arange(width)
    matrix = np.full((len(list_array), width), np.nan)
    matrix[columns < lengths(list_array)[:, None]] = list_array.flatten().to_numpy(
        zero_copy_only=False
    )
    return matrix


def to_lists(arrays: Sequence[np.ndarray | None]) -> pa.Array:
    """Convert each array to an Arrow list of doubles. ``None`` becomes a null list."""
    return pa.array(arrays, pa.list_(pa.float64()))
