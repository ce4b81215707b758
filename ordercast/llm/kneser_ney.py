"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), counted in Spark and stored in sorted arrays.

An n-gram of up to four characters is packed into one integer, 16 bits each, with the last character in the low bits.
"""

import sys
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercast.errors import SettingsError
from ordercast.llm.hashing import SortedHashes, mix64, run_offsets
from ordercast.llm.tables import stored

_BITS_PER_CHAR = 16
_SPACE = ord(" ")

# Code points that do not fit in 16 bits are mapped into the Unicode surrogate range.
_SURROGATE_RANGE = range(0xD800, 0xE000)


class CharacterNgramExtractor:
    """Extracts packed n-grams of lowercase letters and marks, collapsing runs of other characters to one space."""

    def __init__(self, order: int):
        if not 1 <= order <= 64 // _BITS_PER_CHAR:
            raise SettingsError(
                "the order of a character model must lie between 1 and 4"
            )
        self.order = order
        self._symbols = np.full(sys.maxunicode + 1, _SPACE, dtype=np.uint16)
        code_points = [
            code
            for code in range(sys.maxunicode + 1)
            if unicodedata.category(chr(code))[0] in "LM"
        ]
        lowercase = np.array([ord(chr(code).lower()[0]) for code in code_points])
        self._symbols[code_points] = np.where(
            lowercase >> _BITS_PER_CHAR,
            _SURROGATE_RANGE.start + lowercase % len(_SURROGATE_RANGE),
            lowercase,
        )

    def of(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed n-grams of all ``texts``, one per character, and the offsets of each text's n-grams."""
        pad_width = max(self.order - 1, 1)
        padded_texts = [
            " " * pad_width + text.decode(errors="replace") + " " for text in texts
        ]
        symbols = self._symbols.take(
            np.frombuffer("".join(padded_texts).encode("utf-32-le"), dtype="<u4")
        )
        text_offsets = run_offsets([len(text) for text in padded_texts])
        padding_indices = (text_offsets[:-1, None] + np.arange(pad_width)).ravel()

        keep_mask = symbols != _SPACE
        keep_mask[1:] |= symbols[:-1] != _SPACE
        keep_mask[padding_indices] = True
        kept_indices = np.flatnonzero(keep_mask)
        symbols = symbols[kept_indices].astype(np.uint64)
        grams = symbols.copy()
        for lag in range(1, self.order):
            grams[lag:] |= symbols[:-lag] << (_BITS_PER_CHAR * lag)
        gram_offsets = np.searchsorted(
            kept_indices, text_offsets
        ) - pad_width * np.arange(len(text_offsets))
        return (
            np.delete(grams, np.searchsorted(kept_indices, padding_indices)),
            gram_offsets,
        )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities of known n-grams and backoff weights of their contexts."""

    order: int
    grams: SortedHashes
    discounted: np.ndarray
    contexts: SortedHashes
    backoff: np.ndarray

    @classmethod
    def from_discounted(
        cls, order: int, grams: np.ndarray, discounted: np.ndarray
    ) -> "CharacterModel":
        """Build a normalized model, using the mass each context lost to discounting or pruning as its backoff weight."""
        sort_indices = np.argsort(mix64(grams))
        grams = grams[sort_indices]
        discounted = discounted[sort_indices]
        contexts, context_indices = np.unique(
            mix64(grams >> _BITS_PER_CHAR), return_inverse=True
        )
        backoff = np.maximum(
            1 - np.bincount(context_indices, discounted), np.finfo(float).eps
        )
        return cls(
            order,
            SortedHashes(mix64(grams)),
            discounted,
            SortedHashes(contexts),
            backoff,
        )

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last character given its context."""
        probabilities = np.full(len(grams), 2.0**-_BITS_PER_CHAR)
        for length in range(1, self.order + 1):
            suffixes = grams & np.uint64(_ngram_mask(length))
            found, positions = self.contexts.find(mix64(suffixes >> _BITS_PER_CHAR))
            probabilities[found] *= self.backoff[positions]
            found, positions = self.grams.find(mix64(suffixes))
            probabilities[found] += self.discounted[positions]
        return probabilities


def estimate_models(
    counts_df: DataFrame, order: int, max_grams: int
) -> dict[str, CharacterModel]:
    """Estimate one model per ``lang`` from the ``count`` of each packed, highest-order ``gram``.

    Continuation counts, context totals and discounts are computed before pruning. A language's least frequent
    n-grams are then pruned if it has more than ``max_grams``.
    """
    level_dfs = [
        stored(
            counts_df.select("lang", F.lit(order).alias("length"), "gram", "count"),
            "character-counts",
        )
    ]
    for length in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(_ngram_mask(length)).alias("gram")
        level_dfs.append(
            level_dfs[-1].groupBy("lang", F.lit(length).alias("length"), suffix).count()
        )
    grams_df = reduce(DataFrame.unionByName, level_dfs)
    context_window = Window.partitionBy(
        "lang", "length", F.shiftrightunsigned("gram", _BITS_PER_CHAR)
    )
    stats_df = grams_df.withColumns(
        {
            "total": F.sum("count").over(context_window),
            "magnitude": F.ceil(F.log2("count")),
        }
    )
    stats_df = stored(stats_df, "character-grams")

    histograms = defaultdict(Counter)
    for lang, length, magnitude, num_grams in (
        stats_df.groupBy("lang", "length", "magnitude").count().collect()
    ):
        histograms[lang][length, magnitude] = num_grams
    if not histograms:
        return {}
    thresholds = F.lit(
        [_pruning_threshold(histogram, max_grams) for histogram in histograms.values()]
    )
    min_magnitude = F.map_from_arrays(F.lit(list(histograms)), thresholds)[
        F.col("lang")
    ]
    retained_table = stats_df.filter(F.col("magnitude") >= min_magnitude).toArrow()

    models = {}
    for lang, histogram in sorted(histograms.items()):
        lang_table = retained_table.filter(pc.field("lang") == lang)
        length, gram, count, total = (
            lang_table[name].to_numpy() for name in ("length", "gram", "count", "total")
        )
        discounts = np.array(
            [
                _estimate_discount(once=histogram[n, 0], twice=histogram[n, 1])
                for n in range(order + 1)
            ]
        )
        models[lang] = CharacterModel.from_discounted(
            order, gram.view(np.uint64), (count - discounts[length]) / total
        )
    return models


def _ngram_mask(length: int) -> int:
    return (1 << _BITS_PER_CHAR * length) - 1


def _estimate_discount(once: int, twice: int) -> float:
    """Estimate Ney's discount from the number of n-grams seen once and twice, smoothed to lie strictly in (0, 1)."""
    return (once + 1) / (once + 2 * twice + 2)


def _pruning_threshold(histogram: Counter, max_grams: int) -> int:
    threshold = 0
    while (
        sum(
            num_grams
            for (_, magnitude), num_grams in histogram.items()
            if magnitude >= threshold
        )
        > max_grams
    ):
        threshold += 1
    return threshold
