"""A Bloom filter for prefiltering texts against a shingle set too large for executor memory.

There are no false negatives, and false positives only add work because exact joins follow. Once the filter
reaches its size limit, the false positive rate rises but results remain correct.
"""

from collections.abc import Sequence

import numpy as np

from ordercast.llm.hashing import to_list_array, mix64, unique_counts
from ordercast.llm.words import ALPHANUMERIC, TokenizedTexts

MAX_FILTER_BYTES = 32 << 20

_BITS_PER_SHINGLE = 4

# Shingles that start in the same block of this many words share one excerpt.
_RUN_WORDS = 32


class ShingleFilter:
    """Bloom filter over hashed word shingles of any width, using ``size`` bytes capped at :data:`MAX_FILTER_BYTES`."""

    def __init__(self, size: int):
        self._bytes = np.zeros(min(size, MAX_FILTER_BYTES), dtype=np.uint8)
        self._widths: set[int] = set()

    def add(self, shingles: np.ndarray, widths: set[int]) -> None:
        """Add ``shingles`` to the filter. ``widths`` must include each shingle's length in words."""
        self._widths |= widths
        for _ in range(_BITS_PER_SHINGLE):
            shingles = mix64(shingles)
            np.bitwise_or.at(self._bytes, *self._bit_of(shingles))

    def passing(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the hash of every shingle occurrence in ``texts`` that matches the filter."""
        return self._find(TokenizedTexts(texts, ALPHANUMERIC))[1]

    def excerpts(self, texts: Sequence[bytes], window_words: int) -> tuple:
        """Extract excerpts so that any window containing a matching shingle fits in an excerpt listing that shingle.

        Returns each excerpt's text index, starting word offset within that text, bytes and matching shingles.
        """
        words = TokenizedTexts(texts, ALPHANUMERIC)
        positions, shingles = self._find(words)
        text_starts = words.offsets[
            np.searchsorted(words.offsets, positions, side="right") - 1
        ]
        block_starts, counts = unique_counts(
            positions - (positions - text_starts) % _RUN_WORDS
        )
        text_indices = np.searchsorted(words.offsets, block_starts, side="right") - 1
        first_word = np.maximum(
            block_starts - window_words + 1, words.offsets[text_indices]
        )
        last_word = (
            np.minimum(
                block_starts + _RUN_WORDS + window_words - 1,
                words.offsets[text_indices + 1],
            )
            - 1
        )
        byte_ranges = zip(
            words.starts[first_word].tolist(),
            (words.starts[last_word] + words.lengths[last_word]).tolist(),
        )
        excerpt_texts = [words.joined[start:end] for start, end in byte_ranges]
        shingle_lists = to_list_array(
            counts, shingles[np.argsort(positions)].view(np.int64)
        )
        return (
            text_indices,
            first_word - words.offsets[text_indices],
            excerpt_texts,
            shingle_lists,
        )

    def _find(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word positions and hashes of the shingles that match the filter."""
        shingles = np.array(
            [words.shingles(width) for width in self._widths], dtype=np.uint64
        ).ravel()
        candidates = np.arange(len(shingles))
        hashes = shingles
        for _ in range(_BITS_PER_SHINGLE):
            hashes = mix64(hashes)
            byte_indices, bit_masks = self._bit_of(hashes)
            hits = np.flatnonzero(self._bytes[byte_indices] & bit_masks)
            candidates = candidates[hits]
            hashes = hashes[hits]
        return candidates % len(words.hashes), shingles[candidates]

    def _bit_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((hashes >> 3) % len(self._bytes)).view(np.int64), 1 << (
            hashes & 7
        ).astype(np.uint8)
