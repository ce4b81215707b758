"""Sparse logistic regression with FTRL-proximal (McMahan et al., "Ad Click Prediction", 2013).

Each task trains on a shard of bounded size and approximates its loss for each feature with the quadratic
``z * w + curvature * w^2 / 2``. Spark sums these across shards, and the sum is minimised under an L1 penalty.
The model is sparse, but a signal too weak in any single shard can still accumulate into a non-zero weight.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.batches import chunk_texts
from ordercast.llm.hashing import SortedHashes, unique_counts
from ordercast.llm.tables import stored

# Pseudo-count that smooths a feature's mean label towards the overall mean, limiting the effect of small samples.
_PRIOR_TEXTS = 4

# The log-odds ratio at which a feature learns at ``alpha``, and the fraction of ``alpha`` for an uninformative feature.
_FULL_CONTRAST, _LEAST_RATE = 2.2, 0.002


class FeatureBags(NamedTuple):
    """Hashed features for a batch of texts, stored as a text index and a 64-bit hash per occurrence.

    If ``lengths`` is set, a feature's value is its count divided by the text's length. Otherwise it is 1 if present.
    """

    texts: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray | None = None

    def matrix(
        self, vocabulary: SortedHashes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features in ``vocabulary`` as sparse COO rows, columns and values, ordered by row."""
        matches, columns = vocabulary.find(self.hashes)
        flat_indices, counts = unique_counts(
            self.texts[matches] * len(vocabulary) + columns
        )
        rows, columns = np.divmod(flat_indices, max(len(vocabulary), 1))
        return (
            rows,
            columns,
            np.ones(len(rows)) if self.lengths is None else counts / self.lengths[rows],
        )


Featurizer = Callable[[list[bytes]], FeatureBags]


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` is the penalty per epoch. Each shard ignores features that occur in only one of its texts.
    ``max_weights`` caps the model size: if more weights are non-zero, those with the weakest signal are pruned.

    With ``rates_by_contrast``, a feature's ``alpha`` scales with its squared log-odds ratio (Wang and Manning,
    "Baselines and Bigrams", 2012). This stops the many uninformative words in a text from fitting its label before
    the few discriminative ones are learned. With ``non_negative``, features can only contribute towards label 1.
    Use the two together: small weights of opposite signs no longer cancel once shards are summed.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    passes: int = 8
    shard_bytes: int = 4 << 20
    max_weights: int = 1 << 20
    rates_by_contrast: bool = False
    non_negative: bool = False


@dataclass(frozen=True)
class LinearModel:
    """A sparse linear model that stores the non-zero weights of hashed features."""

    featurizer: Featurizer
    features: SortedHashes
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        rows, columns, values = self.featurizer(texts).matrix(self.features)
        return _sigmoid(
            self.bias
            + np.bincount(rows, values * self.weights[columns], minlength=len(texts))
        )


def fit_linear_model(
    examples: DataFrame, featurizer: Featurizer, settings: FtrlSettings
) -> LinearModel:
    """Fit a model on a binary ``text`` column and a ``label`` in [0, 1], deduplicating texts and averaging labels.

    The result is independent of row order and partitioning. With no examples, the model predicts 0.5.
    """
    deduplicated = stored(
        examples.groupBy("text").agg(F.round(F.avg("label"), 9).alias("label")),
        "examples",
    )
    n_shards = ceil(
        (deduplicated.agg(F.sum(F.length("text") + 1)).first()[0] or 1)
        / settings.shard_bytes
    )
    hashed = deduplicated.withColumn("turn", F.xxhash64("text"))
    sharded = hashed.withColumn(
        "shard", F.pmod("turn", F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    shard_stats = sharded.groupBy("shard").applyInArrow(
        lambda shard: _fit_shard(shard.sort_by("turn"), featurizer, settings),
        "feature long, z decimal(28, 9), curvature decimal(28, 9)",
    )
    totals = shard_stats.groupBy("feature").agg(
        *(F.sum(name).cast("double").alias(name) for name in ("z", "curvature"))
    )

    # Noise grows with the square root of the shard count, so scale the penalty to match.
    penalty = settings.l1 * settings.passes * n_shards**0.5
    is_bias = F.col("feature").isNull()
    signal = -F.col("z") if settings.non_negative else F.abs("z")
    ranked = totals.filter(is_bias | (signal > penalty)).orderBy(
        ~is_bias, -signal, "feature"
    )
    selected = ranked.limit(settings.max_weights + 1).toArrow()
    z = selected["z"].to_numpy()
    curvature = selected["curvature"].to_numpy()
    hashes = selected["feature"][1:].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    bias = float(-z[0] / curvature[0]) if len(selected) else 0.0
    return LinearModel(
        featurizer,
        SortedHashes(hashes[order]),
        _solve_weights(z, curvature, penalty)[1:][order],
        bias,
    )


def _fit_shard(
    shard: pa.Table, featurizer: Featurizer, settings: FtrlSettings
) -> pa.Table:
    features, examples = _build_sparse_examples(shard["text"].to_pylist(), featurizer)
    z = np.zeros(len(features) + 1)
    grad_sq_sums = np.zeros(len(features) + 1)
    labels = shard["label"].to_numpy()
    alphas = np.full(len(z), float(settings.alpha))
    if settings.rates_by_contrast:
        log_odds_ratios = _log_odds_ratios(
            [columns[:-1] for columns, _ in examples], labels
        )
        alphas[:-1] *= (log_odds_ratios / _FULL_CONTRAST) ** 2 + _LEAST_RATE

    def compute_curvature(grad_norm: np.ndarray, alpha: np.ndarray) -> np.ndarray:
        return (settings.beta + grad_norm) / alpha + settings.l2

    for epoch in range(1, settings.passes + 1):
        for (columns, values), label in zip(examples, labels):
            active_z, active_sq_sums, alpha = (
                z[columns],
                grad_sq_sums[columns],
                alphas[columns],
            )
            grad_norm = np.sqrt(active_sq_sums)
            weights = _solve_weights(
                active_z, compute_curvature(grad_norm, alpha), settings.l1 * epoch
            )
            if settings.non_negative:
                np.maximum(weights, 0, out=weights)
            weights[-1] = -active_z[-1] / compute_curvature(grad_norm[-1], alpha[-1])
            gradient = (_sigmoid(weights @ values) - label) * values
            active_sq_sums += gradient * gradient
            z[columns] = (
                active_z
                + gradient
                - (np.sqrt(active_sq_sums) - grad_norm) / alpha * weights
            )
            grad_sq_sums[columns] = active_sq_sums

    hashes = pa.concat_arrays(
        [pa.array(features.hashes.view(np.int64)), pa.nulls(1, pa.int64())]
    )
    # Use decimals so that the sums do not depend on the order in which shards are aggregated.
    coefficients = [
        pa.array(terms).cast(pa.decimal128(28, 9))
        for terms in (z, compute_curvature(np.sqrt(grad_sq_sums), alphas))
    ]
    return pa.table([hashes, *coefficients], ["feature", "z", "curvature"])


def _build_sparse_examples(
    texts: list[bytes], featurizer: Featurizer
) -> tuple[SortedHashes, list[tuple]]:
    """Return the features found in more than one text, and each text's columns and values with the bias last."""
    bags = [(featurizer(chunk), len(chunk)) for chunk in chunk_texts(texts)]
    doc_hashes = []
    for bag, _ in bags:
        chunk_vocabulary = SortedHashes(unique_counts(bag.hashes)[0])
        doc_hashes.append(chunk_vocabulary.hashes[bag.matrix(chunk_vocabulary)[1]])
    hashes, doc_freqs = unique_counts(np.concatenate(doc_hashes))
    features = SortedHashes(hashes[doc_freqs > 1])
    examples = []
    for bag, n_texts in bags:
        rows, columns, values = bag.matrix(features)
        row_splits = np.searchsorted(rows, np.arange(1, n_texts))
        for row_columns, row_values in zip(
            np.split(columns, row_splits), np.split(values, row_splits)
        ):
            examples.append(
                (np.append(row_columns, len(features)), np.append(row_values, 1.0))
            )
    return features, examples


def _log_odds_ratios(
    columns_per_text: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Return, per feature, the log-odds of label 1 among texts containing it minus the log-odds among all texts."""
    columns = np.concatenate(columns_per_text)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    positives = np.bincount(
        columns, np.repeat(labels, list(map(len, columns_per_text)))
    )
    means = (positives + _PRIOR_TEXTS * prior) / (np.bincount(columns) + _PRIOR_TEXTS)
    return np.log(means / (1 - means) * (1 - prior) / prior)


def _solve_weights(z: np.ndarray, curvature: np.ndarray, penalty: float) -> np.ndarray:
    return (np.clip(z, -penalty, penalty) - z) / curvature


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
