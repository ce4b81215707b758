"""Gradient-boosted trees with squared-error loss (Friedman, 2001), batched over the series in a Spark task.

MLlib fits one model per job, which does not scale to millions of per-product models. A single series is also
too short to benefit from NumPy vectorization, so each task grows trees for all its series together and splits
equal-sized nodes in one batch. Residuals use fixed-point values with a per-series unit. This makes their sums
exact, so a model does not depend on the other series in the task.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# A model is an array of nodes. ``value`` is the threshold for a split node and the output for a leaf.
_NODE_DTYPE = np.dtype(
    [
        ("root", "?"),
        ("feature", "<i2"),
        ("value", "<f8"),
        ("left", "<i4"),
        ("right", "<i4"),
    ]
)
_LEAF = -1

# Number of fixed-point units in a series' largest absolute deviation from its mean.
_FIXED_POINT_SCALE = 2.0**30

# L2 regularization: shrink each leaf value as if the leaf had this many extra rows with zero residual.
_SHRINKAGE_ROWS = 1.0

# Minimum column count at which row-wise operations are worth the extra call overhead.
_WIDE_MATRIX_THRESHOLD = 256


def fit_models(
    inputs: Sequence[np.ndarray], targets: Sequence[np.ndarray], settings: np.ndarray
) -> list[bytes | None]:
    """Fit and serialize one model per series.

    ``settings`` has one row of (tree count, learning rate, max depth, min leaf size) per series.
    The model is ``None`` if the series' settings are invalid or its targets are missing or overflow.
    Missing feature values are treated as lower than all other values, both here and in :func:`predict`.
    """
    booster = _Booster(inputs, targets, settings)
    model_sizes = np.zeros(len(targets), int)
    batches = []
    for nodes, series in booster.trees():
        # Remap child pointers to node indices within each series' own model.
        counts = np.bincount(series, minlength=len(model_sizes))
        local_idx = np.empty(len(nodes), np.int32)
        local_idx[np.argsort(series, kind="stable")] = np.arange(len(nodes)) + (
            model_sizes - _starts(counts)
        ).repeat(counts)
        for child in ("left", "right"):
            nodes[child] = np.where(
                nodes["feature"] == _LEAF, 0, local_idx[nodes[child]]
            )
        batches.append((nodes, series, local_idx))
        model_sizes += counts

    all_nodes = np.empty(model_sizes.sum(), _NODE_DTYPE)
    starts = _starts(model_sizes)
    while batches:
        nodes, series, local_idx = batches.pop()
        all_nodes.put(starts[series] + local_idx, nodes)
    models = np.split(all_nodes, starts[1:])
    return [
        model.tobytes() if is_valid else None
        for model, is_valid in zip(models, booster.usable)
    ]


def predict(model: bytes, inputs: np.ndarray) -> np.ndarray:
    """Traverse all trees of a model for all ``inputs`` at once, and sum the leaf values for each row."""
    nodes = np.frombuffer(model, _NODE_DTYPE)
    roots = np.flatnonzero(nodes["root"])
    outputs = _traverse_trees(
        nodes,
        np.tile(roots, len(inputs)),
        inputs,
        np.arange(len(inputs)).repeat(len(roots)),
    )
    return outputs.reshape(len(inputs), len(roots)).sum(axis=1)


def fit_and_predict(
    inputs: Sequence[np.ndarray],
    targets: Sequence[np.ndarray],
    settings: np.ndarray,
    test_inputs: Sequence[np.ndarray],
) -> list[np.ndarray | None]:
    """Fit the same models as :func:`fit_models` and predict ``test_inputs``, discarding each tree after use."""
    booster = _Booster(inputs, targets, settings)
    counts = np.array([len(rows) for rows in test_inputs])
    # Sort by descending tree count, so the rows evaluated in each boosting round always form a prefix.
    order = np.argsort(-booster.n_trees, kind="stable")
    x = np.concatenate([test_inputs[series] for series in order])
    series_ids = order.repeat(counts[order])
    n_trees, outputs = booster.n_trees[series_ids], []
    for tree_idx, (nodes, _) in enumerate(booster.trees()):
        rows, root_by_series = (
            np.flatnonzero(tree_idx <= n_trees),
            np.cumsum(tree_idx <= booster.n_trees) - 1,
        )
        outputs.append(
            _traverse_trees(nodes, root_by_series[series_ids[rows]], x, rows)
        )

    # Sum in the same order as predict to get identical floating-point rounding.
    sums = np.empty(len(x))
    for last_tree in np.unique(n_trees):
        rows = np.flatnonzero(n_trees == last_tree)
        sums[rows] = np.column_stack(
            [output[rows] for output in outputs[: last_tree + 1]]
        ).sum(axis=1)
    predictions = dict(zip(order, np.split(sums, _starts(counts[order])[1:])))
    return [
        predictions[series] if is_valid else None
        for series, is_valid in enumerate(booster.usable)
    ]


def _traverse_trees(
    nodes: np.ndarray, node_ids: np.ndarray, inputs: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the leaf value for each of the ``rows`` of ``inputs``, starting from its node in ``node_ids``."""
    feature, value, left, right = (
        nodes[name] for name in ("feature", "value", "left", "right")
    )
    active = np.flatnonzero(feature[node_ids] != _LEAF)
    while len(active):
        current = node_ids[active]
        goes_right = (
            inputs.take(rows[active] * inputs.shape[1] + feature[current])
            > value[current]
        )
        node_ids[active] = current = np.where(
            goes_right, right[current], left[current]
        ).astype(int)
        active = active.compress(feature[current] != _LEAF)
    return value[node_ids]


class _Splits(NamedTuple):
    """The best split for each node in a batch.

    ``rows`` holds each node's rows sorted by its split feature. ``helps`` indexes the nodes with positive net gain.
    """

    helps: np.ndarray
    feature: np.ndarray
    n_left: np.ndarray
    rows: np.ndarray


class _Booster:
    """Boosting state for a batch of series: their concatenated rows and current residuals."""

    def __init__(
        self,
        inputs: Sequence[np.ndarray],
        targets: Sequence[np.ndarray],
        settings: np.ndarray,
    ) -> None:
        n_trees, self.rate, self.max_depth, self.min_leaf = np.array(
            settings.T, float, order="C"
        )
        self.sizes = np.array([len(target) for target in targets])
        self.starts, series_ids = _starts(self.sizes), np.repeat(
            np.arange(len(targets)), self.sizes
        )
        self.x = np.nan_to_num(
            np.concatenate(inputs), copy=False, nan=np.finfo(float).min
        )
        self.row_bits = int(self.sizes.max()).bit_length()
        self.features, self.keys = self._sort_keys(series_ids)

        y, starts = np.concatenate(targets), self.starts
        with np.errstate(all="ignore"):
            # Average the differences from the first value so the mean of a constant series is exact.
            self.mean = (
                y[starts]
                + np.bincount(series_ids, y - y[starts][series_ids]) / self.sizes
            )
            deviation = y - self.mean[series_ids]
            self.unit = (
                np.maximum.reduceat(np.abs(deviation), starts) / _FIXED_POINT_SCALE
            )
            self.usable = (
                np.isfinite(self.unit) & (settings > 0).all(axis=1) & (self.rate <= 1)
            )
            self.n_trees = np.where(self.usable & (self.unit > 0), n_trees, 0).astype(
                int
            )
            self.residual = np.rint(deviation / self.unit[series_ids])

    def trees(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each boosting round's nodes and their series indices, with one tree per series still training."""
        # The first tree of every model is a single leaf that holds the mean.
        base_nodes = _allocate_leaf_nodes(len(self.sizes), n_roots=len(self.sizes))
        base_nodes["value"] = self.mean
        yield base_nodes, np.arange(len(self.sizes))
        for tree_idx in range(self.n_trees.max()):
            yield self._grow(tree_idx < self.n_trees)

    def _sort_keys(self, series_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate split features and a sort key for each row and candidate feature.

        A key packs the value's rank into the high bits and the row's index within its series into the low bits.
        Split ties go to the first feature, so a feature is skipped if an earlier one provides all of its splits.
        """
        series_start = self.starts[series_ids]
        features = []
        keys = []
        feature_orderings = []
        local_idx = np.arange(len(series_ids)) - series_start
        same_series = local_idx[1:] > 0

        def has_new_splits(
            column: np.ndarray, order: np.ndarray, is_increasing: np.ndarray
        ) -> bool:
            values = column[order]
            return (
                same_series
                & np.where(
                    is_increasing, values[1:] < values[:-1], values[1:] != values[:-1]
                )
            ).any()

        for feature, column in enumerate(self.x.T):
            if all(has_new_splits(column, *ordering) for ordering in feature_orderings):
                order = np.lexsort((column, series_ids))
                is_increasing = column[order[:-1]] < column[order[1:]]
                rank = np.concatenate([[0], np.cumsum(is_increasing)])
                key = np.empty(
                    len(series_ids), np.min_scalar_type(4**self.row_bits - 1)
                )
                key[order] = (rank - rank[series_start]) << self.row_bits | local_idx[
                    order
                ]
                features.append(feature)
                keys.append(key)
                feature_orderings.append((order, is_increasing))
        return np.array(features), np.column_stack(keys)

    def _grow(self, active_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit one tree to the residuals of each series in ``active_mask``, then subtract its predictions from them."""
        active_series = np.flatnonzero(active_mask)
        # Each node is a contiguous slice of ``samples``. Splitting sorts the slice, so both children are contiguous too.
        samples = np.flatnonzero(active_mask.repeat(self.sizes))
        n_nodes = len(active_series)
        series, start, size, depth = np.empty((4, 2 * len(samples)), int)
        series[:n_nodes], size[:n_nodes], depth[:n_nodes] = (
            active_series,
            self.sizes[active_series],
            0,
        )
        start[:n_nodes] = _starts(size[:n_nodes])
        pending_sizes = np.zeros(len(series), np.min_scalar_type(self.sizes.max()))
        splits = []
        pending_sizes[:n_nodes] = size[:n_nodes] * (
            size[:n_nodes] >= 2 * self.min_leaf[active_series]
        )

        # Children are smaller than their parents, so processing by descending size visits each size once.
        while (n_rows := int(pending_sizes[:n_nodes].max())) > 1:
            node_ids = np.flatnonzero(pending_sizes[:n_nodes] == n_rows)
            pending_sizes[node_ids] = 0
            positions = np.arange(n_rows)[:, None] + start[node_ids]
            accepted, feature, n_left, samples[positions] = self._best_cuts(
                samples.take(positions), series[node_ids]
            )
            node_ids = node_ids[accepted]
            n_left = n_left[accepted]
            node_series = series[node_ids]
            child_depth = depth[node_ids] + 1
            split_pos = start[node_ids] + n_left
            splits.append(
                (
                    node_ids,
                    feature[accepted],
                    samples[split_pos - 1],
                    samples[split_pos],
                )
            )
            min_split_size = np.where(
                child_depth < self.max_depth[node_series],
                2 * self.min_leaf[node_series],
                np.inf,
            )
            for side, (node_starts, node_sizes) in enumerate(
                [(start[node_ids], n_left), (split_pos, n_rows - n_left)]
            ):
                children = slice(n_nodes + side, n_nodes + 2 * len(node_ids), 2)
                series[children], start[children], size[children], depth[children] = (
                    node_series,
                    node_starts,
                    node_sizes,
                    child_depth,
                )
                pending_sizes[children] = node_sizes * (node_sizes >= min_split_size)
            n_nodes += 2 * len(node_ids)

        nodes = _allocate_leaf_nodes(n_nodes, len(active_series))
        if splits:
            parents, feature, *boundary_rows = map(np.concatenate, zip(*splits))
            lower, upper = (
                self.x.take(rows * self.x.shape[1] + feature) for rows in boundary_rows
            )
            midpoint = lower / 2 + upper / 2
            left = np.arange(len(active_series), n_nodes, 2)
            threshold = np.where(
                (lower <= midpoint) & (midpoint < upper), midpoint, lower
            )
            for name, values in zip(
                ("feature", "value", "left", "right"),
                (feature, threshold, left, left + 1),
            ):
                nodes[name][parents] = values

        leaves = np.flatnonzero(nodes["feature"] == _LEAF)
        leaf_by_start = np.full(len(samples), -1, np.int32)
        leaf_by_start[start[leaves]] = leaves
        node_starts = np.flatnonzero(leaf_by_start >= 0)
        leaves = leaf_by_start[node_starts].astype(int)
        residual = self.residual.take(samples)
        node_series = series[leaves]
        node_sizes = size[leaves]
        step = np.trunc(
            self.rate[node_series]
            * np.add.reduceat(residual, node_starts)
            / (node_sizes + _SHRINKAGE_ROWS)
        )
        self.residual[samples] = residual - step.repeat(node_sizes)
        nodes["value"][leaves] += step * self.unit[node_series]
        return nodes, series[:n_nodes].astype(np.int32)

    def _best_cuts(self, rows: np.ndarray, series: np.ndarray) -> _Splits:
        """Find the best splits for equal-sized nodes by evaluating all candidates at once. ``rows`` has one column per node."""
        # Arrays use a (row, feature, node) layout, so every operation runs on long contiguous blocks of memory.
        (n_rows, n_nodes), index_mask, min_leaf = (
            rows.shape,
            2**self.row_bits - 1,
            self.min_leaf[series],
        )
        keys = _sort_columns(self.keys.take(rows, axis=0).swapaxes(1, 2))
        series_start = self.starts[series]
        min_child_size = max(int(min_leaf.min()), 1)
        candidates = slice(min_child_size - 1, n_rows - min_child_size)
        sorted_rows = (keys[: candidates.stop] & index_mask).astype(int)
        sorted_rows += series_start
        left_sums = _cumsum_columns(self.residual.take(sorted_rows))[candidates]
        total = self.residual.take(rows).sum(axis=0)

        # Split gain grows with the deviation of the left residual sum from its proportional share of the total.
        n_left = np.arange(min_child_size, n_rows - min_child_size + 1)[:, None]
        left_weight = n_left + _SHRINKAGE_ROWS
        right_weight = n_rows - n_left + _SHRINKAGE_ROWS
        left_sums -= np.rint(total * left_weight / (left_weight + right_weight))[
            :, None
        ]
        deviation = np.abs(left_sums, out=left_sums)
        deviation *= (keys[candidates] | index_mask) < keys[1:][candidates]
        gain = deviation.max(axis=1) ** 2 * (1 / left_weight + 1 / right_weight)
        gain *= np.minimum(n_left, n_rows - n_left, dtype=float) >= min_leaf

        best_split = gain.argmax(axis=0)
        node_idx = np.arange(n_nodes)
        feature = deviation[best_split, :, node_idx].argmax(axis=1)
        split_rows = (
            keys.reshape(n_rows, -1).take(feature * n_nodes + node_idx, axis=1)
            & index_mask
        ).astype(int) + series_start
        # Two leaves incur more regularization than one, so the gain must exceed that extra penalty.
        penalty = total**2 * (
            1 / (n_rows + _SHRINKAGE_ROWS) - 1 / (n_rows + 2 * _SHRINKAGE_ROWS)
        )
        return _Splits(
            np.flatnonzero(gain[best_split, node_idx] > penalty),
            self.features[feature],
            best_split + min_child_size,
            split_rows,
        )


def _sort_columns(keys: np.ndarray) -> np.ndarray:
    """Sort along the first axis, using a vectorized bitonic sorting network (Batcher, 1968) for wide arrays."""
    if (width := keys[0].size) < _WIDE_MATRIX_THRESHOLD:
        return np.sort(np.ascontiguousarray(keys), axis=0)
    n_stages = (len(keys) - 1).bit_length()
    source, target = np.empty((2, 2**n_stages, *keys.shape[1:]), keys.dtype)
    source[: len(keys)], source[len(keys) :] = keys, np.iinfo(keys.dtype).max
    for stage in range(n_stages):
        for log_stride in range(stage, -1, -1):
            source_pairs = source.reshape(-1, 2, 1 << log_stride, width)
            target_pairs = target.reshape(-1, 2, 1 << log_stride, width)
            lower = source_pairs[:, 0]
            upper = source_pairs[:, 1, :: -1 if log_stride == stage else 1]
            np.minimum(lower, upper, out=target_pairs[:, 0])
            np.maximum(lower, upper, out=target_pairs[:, 1])
            source, target = target, source
    return source[: len(keys)]


def _cumsum_columns(values: np.ndarray) -> np.ndarray:
    """Compute cumulative sums along the first axis in place. Row-wise addition is much faster for wide arrays."""
    if values[0].size < _WIDE_MATRIX_THRESHOLD:
        return np.cumsum(values, axis=0, out=values)
    for previous_row, row in pairwise(values):
        row += previous_row
    return values


def _allocate_leaf_nodes(n_nodes: int, n_roots: int) -> np.ndarray:
    nodes = np.zeros(n_nodes, _NODE_DTYPE)
    nodes["feature"] = _LEAF
    nodes["root"][:n_roots] = True
    return nodes


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes
