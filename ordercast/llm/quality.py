"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. A label model weights the votes, and its posteriors train a
linear model over hashed features, which also generalizes to texts on which the labelling functions abstain.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.llm.batches import (
    with_kernel_columns,
    filter_by_derived_columns,
    utf8_bytes,
)
from ordercast.llm.ftrl import FeatureBags, FtrlSettings, LinearModel, fit_linear_model
from ordercast.llm.hashing import to_list_array, mix64
from ordercast.llm.heuristics import (
    LABELLING_FUNCTIONS,
    WordFeatures,
    apply_labelling_functions,
)
from ordercast.llm.label_model import LabelModel
from ordercast.llm.tables import stored

QUALITY_THRESHOLD = 0.5

# Added to each text's word count to smooth frequencies, so a few unusual words have little effect on the score.
_PADDING_WORDS = 30
_MAX_SHAPE_LENGTH = 6


@dataclass(frozen=True)
class QualityModel:
    """The label model (estimated labelling function accuracies) and the linear model trained on its posteriors."""

    labels: LabelModel
    scorer: LinearModel

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is prose, or 0 for blank texts."""
        return self.scorer.probabilities(texts) * [bool(text.strip()) for text in texts]


def style_features(texts: list[bytes]) -> FeatureBags:
    """Extract frequency features for words, their character classes and word-shape bigrams."""
    words = WordFeatures(texts)
    word_flags = words.kinds.astype(np.uint64) << 1 | words.echoes
    shapes = (
        word_flags | np.minimum(words.lengths, _MAX_SHAPE_LENGTH).view(np.uint64) << 9
    )
    text_indices = words.owners()
    pair_starts = np.flatnonzero(words.followed_by(1))
    hashes = [
        words.hashes,
        mix64(word_flags),
        mix64(shapes[pair_starts] << 16 | shapes[pair_starts + 1]),
    ]
    return FeatureBags(
        np.concatenate([text_indices, text_indices, text_indices[pair_starts]]),
        np.concatenate(hashes),
        words.counts + _PADDING_WORDS,
    )


def train_quality(
    docs: DataFrame,
    text_col: str = "text",
    max_examples: int = 30_000,
    settings: FtrlSettings = FtrlSettings(alpha=2.0, beta=0.1, l1=0.002, passes=6),
) -> QualityModel:
    """Fit the label model on the votes for all rows, and the scorer on at most ``max_examples`` distinct texts.

    Training examples are sampled by text hash. Blank texts are ignored; if no others remain, the model scores
    every non-blank text 0.5.
    """
    texts = docs.select(utf8_bytes(text_col).alias("text")).filter(
        F.col("text").cast("string").rlike(r"\S")
    )
    with_votes = with_kernel_columns(
        texts, F.col("text"), _compute_vote_lists, "votes array<tinyint>"
    )
    doc_votes = stored(
        with_votes.select("votes", F.xxhash64("text").alias("draw")), "quality-votes"
    )

    # Safe to collect: n labelling functions produce at most 3^n distinct vote patterns.
    pattern_counts = doc_votes.groupBy("votes").count().orderBy("votes").toArrow()
    vote_matrix = np.array(pattern_counts["votes"].to_pylist()).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    label_model = LabelModel.fit(vote_matrix, pattern_counts["count"].to_numpy())

    hash_cutoff = (
        doc_votes.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = texts.filter(F.xxhash64("text") <= F.lit(hash_cutoff))
    examples = with_kernel_columns(
        sample,
        F.col("text"),
        lambda batch: [label_model.posterior(apply_labelling_functions(batch))],
        "label double",
    )
    return QualityModel(
        label_model, fit_linear_model(examples, style_features, settings)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``quality`` column, the probability that the full text is prose.

    Each row is scored independently, regardless of length, ids or duplicates. Null, empty and blank texts score 0.
    """
    return with_kernel_columns(
        docs,
        utf8_bytes(text_col),
        lambda texts: [model.scores(texts)],
        "quality double",
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``threshold``, leaving their columns unchanged."""
    return filter_by_derived_columns(
        docs,
        ["text"],
        lambda df: score_quality(df, model),
        F.col("quality") >= threshold,
    )


def _compute_vote_lists(texts: list[bytes]) -> list:
    return [
        to_list_array(
            np.full(len(texts), len(LABELLING_FUNCTIONS)),
            apply_labelling_functions(texts).ravel(),
        )
    ]
