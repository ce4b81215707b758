"""A prefix-filter index of benchmark windows, and its similarity join with a batch of documents.

A window is the set of its word shingles, each tagged with its offset. A document span that matches at least
``needed`` of a window's ``size`` shingles must match one of any ``size - needed + 1`` of them, so only that many
are indexed, rarest first (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from ordercast.llm.hashing import (
    SortedHashes,
    to_list_array,
    run_offsets,
    unique_counts,
    expand_runs,
)
from ordercast.llm.words import ALPHANUMERIC, TokenizedTexts

_SHINGLE_WORDS = 3

# Approximate number of candidates verified at once, regardless of how many a document batch produces.
_CANDIDATE_BATCH_SIZE = 200_000


class _Windows:
    """Deduplicated windows that share the same shingle ``width``."""

    def __init__(self, items: TokenizedTexts, window_words: int, width: int):
        lengths = np.minimum(items.counts, window_words)
        windows_per_item = np.where(
            np.minimum(lengths, _SHINGLE_WORDS) == width, items.counts - lengths + 1, 0
        )
        item_idx, positions = expand_runs(windows_per_item)
        starts = items.offsets[item_idx] + positions
        _, first_idx, inverse = np.unique(
            items.shingles(window_words)[starts], return_index=True, return_inverse=True
        )

        self.width = width
        self.shingles = items.shingles(width)
        self.starts = starts[first_idx]
        self.lengths = lengths[item_idx[first_idx]]
        self.sizes = self.lengths - width + 1
        self._items = item_idx[np.argsort(inverse)]
        self._item_offsets = run_offsets(np.bincount(inverse))

    def index_prefixes(
        self,
        get_frequencies: Callable[[np.ndarray], np.ndarray],
        min_containment: float,
    ) -> None:
        """Sort each window's shingles by ascending frequency and build an inverted index of the prefixes."""
        self._needed = np.ceil(np.round(min_containment * self.sizes, 9)).astype(
            np.int64
        )
        windows, offsets = expand_runs(self.sizes)
        rarest_first = np.lexsort(
            (get_frequencies(self.shingles)[self.starts[windows] + offsets], windows)
        )
        prefix = rarest_first[offsets <= (self.sizes - self._needed)[windows]]
        tokens = self.shingles[self.starts[windows[prefix]] + offsets[prefix]]
        token_order = prefix[np.argsort(tokens)]
        unique_tokens, posting_counts = unique_counts(tokens)
        self.tokens, self._posting_offsets = SortedHashes(unique_tokens), run_offsets(
            posting_counts
        )
        self._posted_windows, self._posted_offsets = (
            windows[token_order],
            offsets[token_order],
        )

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (document indices, start word indices, window indices)."""
        shingles = words.shingles(self.width)
        positions, tokens = self.tokens.find(shingles)
        for hits, postings in _expand_in_batches(self._posting_offsets, tokens):
            docs = np.searchsorted(words.offsets, positions[hits], side="right") - 1
            windows = self._posted_windows[postings]
            starts = positions[hits] - self._posted_offsets[postings]
            # Length and position filter: the window, aligned on the token, must lie within the document.
            in_bounds = (starts >= words.offsets[docs]) & (
                starts + self.lengths[windows] <= words.offsets[docs + 1]
            )
            docs = docs[in_bounds]
            starts = starts[in_bounds]
            windows = windows[in_bounds]
            is_match = self._contained(shingles, starts, windows)
            yield docs[is_match], starts[is_match], windows[is_match]

    def items_of(
        self, docs: np.ndarray, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Map matched ``windows`` to their source items, yielding batches of (document indices, item indices)."""
        docs, windows = np.divmod(
            unique_counts(docs * len(self.starts) + windows)[0], len(self.starts)
        )
        for pair_idx, positions in _expand_in_batches(self._item_offsets, windows):
            yield docs[pair_idx], self._items[positions]

    def _contained(
        self, shingles: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Verify candidates shingle by shingle, pruning those that can no longer reach the containment threshold."""
        sizes = self.sizes[windows]
        slack = sizes - self._needed[windows]
        for offset in range(sizes.max(initial=0)):
            active = np.flatnonzero((slack >= 0) & (offset < sizes))
            slack[active] -= (
                shingles[starts[active] + offset]
                != self.shingles[self.starts[windows[active]] + offset]
            )
        return slack >= 0


class WindowIndex:
    """An index of the windows in benchmark items. Call :meth:`index_prefixes` before :meth:`search`."""

    def __init__(self, item_ids: pa.Array, texts: Sequence[bytes], window_words: int):
        items = TokenizedTexts(texts, ALPHANUMERIC)
        self.widths = {
            min(count, window_words, _SHINGLE_WORDS) for count in items.counts.tolist()
        } - {0}
        self._item_ids = item_ids
        self._groups = [
            _Windows(items, window_words, width) for width in sorted(self.widths)
        ]
        self.shingles = SortedHashes(
            unique_counts(_concat_hashes([group.shingles for group in self._groups]))[0]
        )

    def known_shingles(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the hashes of the benchmark shingles found in ``texts``, one per occurrence."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        shingles = _concat_hashes(
            [words.shingles(group.width) for group in self._groups]
        )
        return shingles[self.shingles.find(shingles)[0]]

    def index_prefixes(
        self, shingles: np.ndarray, corpus_counts: np.ndarray, min_containment: float
    ) -> None:
        """Build the prefix index from the corpus frequencies of the benchmark shingles."""
        frequencies = np.zeros(len(self.shingles), dtype=np.int64)
        frequencies[self.shingles.find(shingles)[1]] = corpus_counts
        for group in self._groups:
            group.index_prefixes(
                lambda hashes: frequencies[self.shingles.find(hashes)[1]],
                min_containment,
            )

    def prefix_tokens(self) -> np.ndarray:
        """Return the indexed shingle hashes. Every window match contains at least one of them."""
        return _concat_hashes([group.tokens.hashes for group in self._groups])

    def search(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return each text's word count, the word spans covered by matching windows, and the matched item IDs."""
        words = TokenizedTexts(texts, ALPHANUMERIC)
        item_count = max(len(self._item_ids), 1)
        # Pad each text with one empty position, so that spans never merge across texts.
        bounds = words.offsets + np.arange(len(words.offsets))
        coverage_deltas = np.zeros(bounds[-1], dtype=np.int32)
        pair_keys = np.zeros(0, dtype=np.int64)
        for group in self._groups:
            for docs, starts, windows in group.occurrences(words):
                np.add.at(coverage_deltas, starts + docs, 1)
                np.add.at(coverage_deltas, starts + docs + group.lengths[windows], -1)
                for matched_docs, matched_items in group.items_of(docs, windows):
                    pair_keys = unique_counts(
                        np.append(pair_keys, matched_docs * item_count + matched_items)
                    )[0]

        edges = np.flatnonzero(np.diff(np.cumsum(coverage_deltas) > 0, prepend=False))
        docs = np.searchsorted(bounds, edges[0::2], side="right") - 1
        spans = pa.StructArray.from_arrays(
            [edges[0::2] - bounds[docs], edges[1::2] - bounds[docs]], ["start", "end"]
        )
        matched_docs, matched_items = np.divmod(pair_keys, item_count)
        return (
            words.counts,
            to_list_array(np.bincount(docs, minlength=len(texts)), spans),
            to_list_array(
                np.bincount(matched_docs, minlength=len(texts)),
                self._item_ids.take(matched_items),
            ),
        )


def _concat_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype=np.uint64), *hashes])


def _expand_in_batches(
    offsets: np.ndarray, list_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Explode the selected lists into bounded batches of (index into ``list_ids``, element position)."""
    lengths = offsets[list_ids + 1] - offsets[list_ids]
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(lengths) // _CANDIDATE_BATCH_SIZE)) + 1
    )
    for batch in (
        np.split(np.arange(len(list_ids)), split_points) if len(list_ids) else ()
    ):
        run_idx, positions = expand_runs(lengths[batch])
        yield batch[run_idx], offsets[list_ids[batch[run_idx]]] + positions
