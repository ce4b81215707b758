"""Pre-tokenization for byte-level BPE, which merges symbols only within a pre-token.

A pre-token is a run of letters, of numerals or of other visible characters, with an optional leading space; an English
contraction; or a run of whitespace, excluding its last character if a visible character follows.
"""

import re
import sys
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordercast.functions.parsing import WHITE_SPACE
from ordercast.llm.hashing import run_offsets

_OTHER, _LETTER, _NUMERAL, _SPACE = range(4)
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


class Pretokenizer:
    """Splits batches of texts into pre-tokens. Each occurrence of a special token is a separate pre-token."""

    def __init__(self, special_tokens: Iterable[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._reserved = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        # Arrow's character tables use the same Unicode version as the tokenizers library.
        code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
        characters = pa.array(
            map(chr, code_points.tolist()), pa.string(), size=len(code_points)
        )
        self._kinds = np.full(sys.maxunicode + 1, _OTHER, dtype=np.uint8)
        self._kinds[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _LETTER
        self._kinds[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _NUMERAL
        self._kinds[list(map(ord, WHITE_SPACE))] = _SPACE

    def split(self, texts: Sequence[str]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Return the UTF-8 encoded pre-tokens of all ``texts`` and the offsets of each text's pre-tokens."""
        joined_text = "".join(texts)
        text_offsets = run_offsets([len(text) for text in texts])
        special_spans = [
            (offset + match.start(), offset + match.end())
            for text, offset in zip(texts, text_offsets.tolist())
            for match in self._reserved.finditer(text)
        ]
        hard_boundaries = np.zeros(len(joined_text) + 1, dtype=bool)
        hard_boundaries[text_offsets] = hard_boundaries[
            np.array(special_spans, dtype=np.int64)
        ] = True
        split_mask = self._cuts(joined_text, hard_boundaries)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False

        data = joined_text.encode() + b" "
        split_indices = np.flatnonzero(split_mask)
        byte_offsets = np.flatnonzero(
            np.frombuffer(data, dtype=np.uint8) & 0xC0 != 0x80
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets[split_indices].astype(np.int32)),
            pa.py_buffer(data),
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(split_indices) - 1, buffers
        ), np.searchsorted(split_indices, text_offsets)

    def _cuts(self, text: str, hard_boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where a pre-token starts. No rule applies across a hard boundary."""
        code_points = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        char_classes = self._kinds.take(code_points)
        split_mask = hard_boundaries.copy()
        class_changes = (char_classes[:-1] != char_classes[1:]) & ~hard_boundaries[1:-1]
        split_mask[1:-1] |= class_changes
        last_space_indices = np.flatnonzero(
            class_changes & (char_classes[:-1] == _SPACE)
        )
        split_mask[last_space_indices] = True
        split_mask[last_space_indices + 1] = code_points[last_space_indices] != ord(" ")
        for start, end in map(re.Match.span, _CONTRACTION_PATTERN.finditer(text)):
            if (
                split_mask[start]
                and not hard_boundaries[start + 1]
                and not hard_boundaries[end - 1]
            ):
                split_mask[start + 1], split_mask[end] = False, True
        return split_mask
