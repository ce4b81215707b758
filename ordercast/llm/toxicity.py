"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.batches import with_kernel_columns, utf8_bytes
from ordercast.llm.ftrl import FeatureBags, FtrlSettings, LinearModel, fit_linear_model
from ordercast.llm.hashing import GOLDEN_GAMMA, mix64
from ordercast.llm.words import ALPHANUMERIC, TokenizedTexts

# Weights are non-negative, so padding a toxic text with benign words cannot lower its score.
DEFAULT_FTRL_SETTINGS = FtrlSettings(l1=0.5, rates_by_contrast=True, non_negative=True)

_MAX_SKIPPED_WORDS = 2

# Word prefixes of these byte lengths act as stems, so inflected forms of a toxic word share features.
_STEM_BYTES = (4, 5, 6, 7)


def word_grams(texts: list[bytes]) -> FeatureBags:
    """Extract unigrams, stems, bigrams and skip-grams with up to two skipped words.

    Features are binary rather than frequency-based, so toxic terms are not diluted in long texts.
    """
    words = TokenizedTexts(texts, ALPHANUMERIC)
    features = [(slice(None), words.hashes), *map(words.stems, _STEM_BYTES)]
    for skip in range(_MAX_SKIPPED_WORDS + 1):
        pair_starts = np.flatnonzero(words.followed_by(skip + 1))
        pair_hashes = (
            words.hashes[pair_starts] * GOLDEN_GAMMA
            + words.hashes[pair_starts + skip + 1]
        )
        features.append((pair_starts, mix64(pair_hashes + np.uint64(skip > 0))))
    text_indices = words.owners()
    return FeatureBags(
        np.concatenate([text_indices[positions] for positions, _ in features]),
        np.concatenate([hashes for _, hashes in features]),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    settings: FtrlSettings = DEFAULT_FTRL_SETTINGS,
) -> LinearModel:
    """Train a classifier on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` labels are sampled by id hash. Null ids and labels are dropped, conflicting labels are
    averaged, and texts are deduplicated. With no training examples, every score is 0.5.
    """
    mean_labels = (
        labels.select("doc_id", F.col("toxic").cast("double"))
        .na.drop()
        .groupBy("doc_id")
        .agg(F.avg("toxic"))
    )
    sample = (
        mean_labels.toDF("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = docs.select("doc_id", utf8_bytes("text").alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return fit_linear_model(examples, word_grams, settings)


def score_toxicity(
    docs: DataFrame, model: LinearModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``toxicity`` column, the probability that the full text is toxic.

    Each row is scored independently, regardless of length, ids or duplicates. Null and empty texts get the same
    score as a text with no known features.
    """
    return with_kernel_columns(
        docs,
        utf8_bytes(text_col),
        lambda texts: [model.probabilities(texts)],
        "toxicity double",
    )
