"""Language identification: predict the language whose character model has the lowest cross-entropy on the text."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.errors import SettingsError
from ordercast.llm.batches import (
    with_kernel_columns,
    map_batches,
    chunk_texts,
    share,
    utf8_bytes,
)
from ordercast.llm.hashing import run_sums, unique_counts
from ordercast.llm.kneser_ney import (
    CharacterNgramExtractor,
    CharacterModel,
    estimate_models,
)
from ordercast.schema import column_named

UNDETERMINED = "und"

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
_MAX_LANGUAGES = 1000

# Text is scored in chunks of this size. Each distinct n-gram is looked up once per chunk.
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class LanguageSettings:
    """Training and calibration settings. ``max_grams`` caps the total number of n-grams across all models.

    One in ``calibrate_one_in`` texts is held out from training to measure its language's cross-entropy on unseen text.
    The rejection threshold is set so that a fraction ``false_rejections`` of the held-out texts exceeds it. A language
    with fewer than ``min_calibration_texts`` held-out texts is trained on all its texts instead and is never rejected.
    """

    order: int = 4
    max_grams: int = 2_000_000
    calibrate_one_in: int = 10
    min_calibration_texts: int = 20
    false_rejections: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models, with a cross-entropy rejection threshold for each calibrated language."""

    grams: CharacterNgramExtractor
    models: dict[str, CharacterModel]
    limits: dict[str, float] = field(default_factory=dict)

    def identify(self, texts: list[bytes]) -> list:
        """Return columns of predicted language, confidence, cross-entropy (bits per character) and rejection flag."""
        results = [(UNDETERMINED, 0.0, None, True)] * len(texts)
        scorable_rows = [
            row
            for row, text in enumerate(texts)
            if any(map(str.isalpha, text.decode(errors="replace")))
        ]
        if scorable_rows and self.models:
            entropies, lengths = self._cross_entropies(
                [texts[row] for row in scorable_rows]
            )
            # Characters are strongly correlated, so scale the evidence by the square root of the text length.
            scores = 1 / np.exp2(
                (entropies.min(axis=0) - entropies) * np.sqrt(lengths)
            ).sum(axis=0)
            langs = list(self.models)
            for row, best_idx, score, entropy in zip(
                scorable_rows, entropies.argmin(axis=0), scores, entropies.min(axis=0)
            ):
                results[row] = (
                    langs[best_idx],
                    score,
                    entropy,
                    entropy > self.limits.get(langs[best_idx], np.inf),
                )
        return list(zip(*results))

    def _cross_entropies(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        grams, offsets = self.grams.of(texts)
        encoded = pc.dictionary_encode(grams)
        unique_grams = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        total_bits = [
            run_sums(-np.log2(model.probabilities(unique_grams))[indices], offsets)
            for model in self.models.values()
        ]
        return np.array(total_bits) / np.diff(offsets), np.diff(offsets)


def train_language_model(
    docs_df: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Train on the full text of every row with a language label, without deduplicating."""
    labelled_df = docs_df.select(
        column_named(lang_col).cast("string").alias("lang"),
        utf8_bytes(text_col).alias("text"),
    ).na.drop()
    is_sampled = F.pmod(F.xxhash64("text"), F.lit(settings.calibrate_one_in)) == 0
    lang_counts = (
        labelled_df.groupBy("lang")
        .agg(F.count_if(is_sampled), F.count_if(~is_sampled))
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise SettingsError(
            f"the column {lang_col} names more than {_MAX_LANGUAGES} languages"
        )
    calibrated_langs = [
        lang
        for lang, *split_sizes in lang_counts
        if min(split_sizes) >= settings.min_calibration_texts
    ]
    is_held_out = is_sampled & F.col("lang").isin(calibrated_langs)

    extractor = CharacterNgramExtractor(settings.order)
    count_fn = partial(_count_ngrams, grams=share(docs_df.sparkSession, extractor))
    partial_counts_df = map_batches(
        labelled_df.filter(~is_held_out), count_fn, "lang string, gram long, count long"
    )
    counts_df = partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    model = LanguageModel(
        extractor,
        estimate_models(
            counts_df, settings.order, settings.max_grams // max(len(lang_counts), 1)
        ),
    )

    # Rounding leaves only a few thousand distinct values, which bounds the exact percentile's aggregation state.
    correct_df = identify_language(labelled_df.filter(is_held_out), model).filter(
        F.col("lang_pred") == F.col("lang")
    )
    threshold = F.percentile(
        F.ceil(F.col("cross_entropy") * 1000) / 1000, 1 - settings.false_rejections
    )
    return replace(
        model, limits=dict(correct_df.groupBy("lang").agg(threshold).collect())
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` columns.

    ``score`` is the confidence, from 0 to 1, that no other trained language fits better. ``rejected`` is true when
    the best language's cross-entropy exceeds its calibrated threshold, e.g. for a language not seen in training.
    Ties are broken by language name. Each row is scored independently on its full text, regardless of length,
    ids or duplicates. Null texts, texts without letters, and all texts scored by an empty model are labelled
    ``und`` and rejected, with score 0 and null cross-entropy.
    """
    return with_kernel_columns(
        docs_df, utf8_bytes(text_col), model.identify, _PREDICTION_SCHEMA, _CHUNK_BYTES
    )


def _count_ngrams(batches, grams: Broadcast) -> Iterator[tuple]:
    for batch in batches:
        texts_by_lang = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts_by_lang[lang].append(text)
        for lang, texts in texts_by_lang.items():
            unique_grams, counts = unique_counts(
                np.concatenate(
                    [grams.value.of(chunk)[0] for chunk in chunk_texts(texts)]
                )
            )
            yield [lang] * len(unique_grams), unique_grams.view(np.int64), counts
