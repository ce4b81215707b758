"""Heuristic labelling functions that vote on whether a text is prose or junk. They are correlated and noisy."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from ordercast.llm.hashing import SortedHashes, run_sums, unique_counts
from ordercast.llm.words import NOT_SPACE, TokenizedTexts

JUNK, ABSTAIN, PROSE = -1, 0, 1

# Abstain on texts with fewer words than this, because their ratios are unreliable.
_MIN_WORDS = 12

_LOWER, _UPPER, _NON_ASCII, _DIGIT, _FULL_STOP, _EMPHASIS, _PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(8)
)
_LETTER = _LOWER | _UPPER | _NON_ASCII

# Common function words of English, German, French and Spanish.
_FUNCTION_WORDS = b"""
    the of and to a in is that it for on with as was
    der die das und den von zu mit ist nicht ein
    le la les de des du et un une est que pour
    el los las y en del se por con no
"""


def _byte_class(byte: int) -> int:
    char = bytes([byte])
    rules = (
        (char.isspace(), 0),
        (char.islower(), _LOWER),
        (char.isupper(), _UPPER),
        (byte > 127, _NON_ASCII),
        (char.isdigit(), _DIGIT),
        (char == b".", _FULL_STOP),
        (char in b"!?", _EMPHASIS),
        (char in b",;:'\"()-", _PUNCTUATION),
    )
    return next((char_class for is_match, char_class in rules if is_match), _SYMBOL)


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


class WordFeatures(TokenizedTexts):
    """Whitespace-delimited words, each with a character class bitmask and a flag for repeating the previous word."""

    def __init__(self, texts: Sequence[bytes]):
        super().__init__(texts, NOT_SPACE)
        classes = np.frombuffer(self.joined.translate(_BYTE_CLASSES), dtype=np.uint8)
        self.kinds = np.bitwise_or.reduceat(classes, self.starts)
        self.echoes = np.zeros(len(self.hashes), dtype=bool)
        self.echoes[1:] = (self.hashes[1:] == self.hashes[:-1]) & self.followed_by(1)[
            :-1
        ]

    def share(self, word_mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by ``word_mask``."""
        return run_sums(word_mask, self.offsets) / np.maximum(self.counts, 1)

    def holding(self, class_mask: int) -> np.ndarray:
        """Return whether each word contains a character from any class in ``class_mask``."""
        return self.kinds & class_mask > 0

    def repeats(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, hash) pair."""
        keys, counts = unique_counts(
            self.owners() << 40 | (hashes >> 24).view(np.int64)
        )
        return keys >> 40, counts


def _top_word_ratio(words: WordFeatures) -> np.ndarray:
    max_counts = np.zeros(len(words.counts), dtype=np.int64)
    np.maximum.at(max_counts, *words.repeats(words.hashes))
    return max_counts / np.maximum(words.counts, 1)


def _repeated_ngram_ratio(words: WordFeatures, ngram_size: int) -> np.ndarray:
    text_indices, counts = words.repeats(words.shingles(ngram_size))
    return np.bincount(
        text_indices, counts - 1, minlength=len(words.counts)
    ) / np.maximum(words.counts, 1)


def _vocabulary_deficit(words: WordFeatures) -> np.ndarray:
    """Return one minus Herdan's C (log distinct words / log total words), which varies little with text length."""
    distinct_counts = np.bincount(
        words.repeats(words.hashes)[0], minlength=len(words.counts)
    )
    return 1 - np.log(distinct_counts + 2) / np.log(words.counts + 2)


def _content_word_ratio(words: WordFeatures) -> np.ndarray:
    function_words = SortedHashes(
        unique_counts(TokenizedTexts([_FUNCTION_WORDS], NOT_SPACE).hashes)[0]
    )
    function_word_counts = np.diff(
        np.searchsorted(function_words.find(words.hashes)[0], words.offsets)
    )
    return 1 - function_word_counts / np.maximum(words.counts, 1)


class LabellingFunction(NamedTuple):
    """A rule on one text metric that votes prose below one threshold, junk above another, and abstains in between."""

    name: str
    measure: Callable[[WordFeatures], np.ndarray]
    prose_below: float
    junk_above: float


LABELLING_FUNCTIONS = (
    LabellingFunction(
        "symbols", lambda words: words.share(words.holding(_SYMBOL)), 0.04, 0.15
    ),
    LabellingFunction(
        "capitals",
        lambda words: words.share(words.holding(_UPPER) & ~words.holding(_LOWER)),
        0.1,
        0.3,
    ),
    LabellingFunction(
        "exclamations", lambda words: words.share(words.holding(_EMPHASIS)), 0.05, 0.25
    ),
    LabellingFunction(
        "words without letters",
        lambda words: words.share(~words.holding(_LETTER)),
        0.08,
        0.25,
    ),
    LabellingFunction(
        "decorated words",
        lambda words: words.share(words.holding(255 - _LOWER - _NON_ASCII)),
        0.4,
        0.6,
    ),
    LabellingFunction("no function words", _content_word_ratio, 0.9, 0.98),
    LabellingFunction("stutter", lambda words: words.share(words.echoes), 0.06, 0.2),
    LabellingFunction("one dominant word", _top_word_ratio, 0.15, 0.3),
    LabellingFunction("small vocabulary", _vocabulary_deficit, 0.12, 0.22),
    LabellingFunction(
        "repeated pairs", lambda words: _repeated_ngram_ratio(words, 2), 0.25, 0.55
    ),
    LabellingFunction(
        "repeated phrases", lambda words: _repeated_ngram_ratio(words, 3), 0.2, 0.55
    ),
)


def apply_labelling_functions(texts: Sequence[bytes]) -> np.ndarray:
    """Return a matrix of JUNK, ABSTAIN or PROSE votes, with one row per text and one column per labelling function."""
    words = WordFeatures(texts)
    votes = np.full((len(texts), len(LABELLING_FUNCTIONS)), ABSTAIN, dtype=np.int8)
    for column, labelling_fn in enumerate(LABELLING_FUNCTIONS):
        scores = labelling_fn.measure(words)
        votes[scores < labelling_fn.prose_below, column] = PROSE
        votes[scores > labelling_fn.junk_above, column] = JUNK
    votes[words.counts < _MIN_WORDS] = ABSTAIN
    return votes
