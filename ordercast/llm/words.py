"""Vectorized tokenization of texts into hashed words, without a Python object per word."""

from collections.abc import Sequence

import numpy as np

from ordercast.llm.hashing import GOLDEN_GAMMA, mix64, run_offsets, expand_runs

# Lookup tables marking the bytes that can be part of a word. A line break is always a separator.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class TokenizedTexts:
    """The words of a batch of UTF-8 texts, in order. Word hashes are case-insensitive for ASCII letters."""

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes):
        self.joined = b"\n".join([b"", *texts, b"\n" * 8])
        is_word_byte = np.frombuffer(self.joined.translate(word_byte_table), dtype=bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.offsets = np.searchsorted(
            self.starts, run_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)
        self._lowered = self.joined.lower()
        self.hashes = _hash_slices(self._lowered, self.starts, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def followed_by(self, count: int) -> np.ndarray:
        """Return a mask of the words followed by at least ``count`` more words in the same text."""
        mask = np.ones(len(self.hashes), dtype=bool)
        text_idx, offset_from_end = expand_runs(np.minimum(self.counts, count))
        mask[self.offsets[text_idx + 1] - 1 - offset_from_end] = False
        return mask

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words longer than ``length`` bytes, and the hashes of their first ``length`` bytes."""
        word_idx = np.flatnonzero(self.lengths > length)
        return word_idx, _hash_slices(
            self._lowered, self.starts[word_idx], np.full(len(word_idx), length)
        )

    def shingles(self, width: int) -> np.ndarray:
        """Hash the shingle of ``width`` words starting at each word, truncated at the end of its text."""
        hashes = self.hashes.copy()
        for offset in range(1, min(width, len(hashes))):
            extended = hashes[:-offset] * GOLDEN_GAMMA + self.hashes[offset:]
            np.copyto(
                hashes[:-offset], extended, where=self.followed_by(offset)[:-offset]
            )
        return hashes


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices of ``data`` in 8-byte blocks. At least seven padding bytes must follow the last slice."""
    uint64_view = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=1)
    hashes = mix64(uint64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
    hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

    multi_block_idx = np.flatnonzero(lengths > 8)
    run_idx, block_idx = expand_runs((lengths[multi_block_idx] - 1) // 8)
    slice_idx = multi_block_idx[run_idx]
    offset = 8 * (block_idx + 1)
    blocks = uint64_view[starts[slice_idx] + offset] & _BYTE_PREFIX_MASKS.take(
        lengths[slice_idx] - offset, mode="clip"
    )
    np.add.at(
        hashes, slice_idx, mix64(mix64(blocks) + offset.view(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(hashes)
