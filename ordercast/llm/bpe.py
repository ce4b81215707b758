"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary."""

import json
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.errors import UnsupportedFormatError
from ordercast.llm.batches import (
    with_kernel_columns,
    limit_batch_size,
    share,
    utf8_bytes,
)
from ordercast.llm.hashing import to_list_array
from ordercast.llm.pretokenizer import Pretokenizer
from ordercast.schema import column_named

# Bytes that map to their own code point in byte-level vocabularies. The rest map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Limits for each Python worker's token id cache: number of entries, and pre-token length in bytes.
_CACHED_PIECES, _CACHED_LENGTH = 500_000, 40

# Sentinel for a symbol removed by a merge, and for positions past either end of a pre-token.
_REMOVED = -1


class Tokenizer:
    """Byte-level BPE tokenizer built from the parsed contents of a ``tokenizer.json`` file."""

    def __init__(self, config: dict):
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
            byte: chr(256 + n) for n, byte in enumerate(non_printable)
        }

        added_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        self.size = max([*vocab.values(), *added_tokens.values()]) + 1
        self._added = {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        self._byte_ids = [vocab[byte_to_char[byte]] for byte in range(256)]
        self._ranks = [{} for _ in range(self.size + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._merged = [vocab[left + right] for left, right in merges]

        # The extra empty entry is the fallback for out-of-vocabulary ids.
        token_bytes = [b""] * (self.size + 1)
        char_to_byte = {char: byte for byte, char in byte_to_char.items()}
        for token, token_id in vocab.items():
            token_bytes[token_id] = (
                b""
                if token in added_tokens
                else bytes(map(char_to_byte.__getitem__, token))
            )
        for token, token_id in self._added.items():
            token_bytes[token_id] = token
        self._spellings = pa.array(token_bytes, pa.binary())

        self._pretokenizer = Pretokenizer(added_tokens)
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a ``tokenizer.json`` file. The file only needs to be accessible from the driver."""
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def merge(self, pretoken: bytes) -> list[int]:
        """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

        Uses a doubly linked list of symbols and a min-heap of candidate pairs, so n bytes take O(n log n).
        Heap entries invalidated by a merge are deleted lazily: they are skipped when popped.
        """
        if pretoken in self._added:
            return [self._added[pretoken]]
        ranks = self._ranks
        merged_ids = self._merged
        length = len(pretoken)
        symbols = [*map(self._byte_ids.__getitem__, pretoken), _REMOVED]
        prev_pos = [*range(-1, length)]
        next_pos = [*range(1, length + 1)]
        pair_ranks = [ranks[left].get(right) for left, right in pairwise(symbols)]
        heap = [
            rank * length + pos
            for pos, rank in enumerate(pair_ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, pos = entry // length, entry % length
            if pair_ranks[pos] != rank:
                continue
            left, removed_pos = prev_pos[pos], next_pos[pos]
            right = next_pos[pos] = next_pos[removed_pos]
            merged_id = symbols[pos] = merged_ids[rank]
            prev_pos[right], symbols[removed_pos], pair_ranks[removed_pos] = (
                pos,
                _REMOVED,
                None,
            )
            pair_ranks[left] = rank = ranks[symbols[left]].get(merged_id)
            if rank is not None:
                heappush(heap, rank * length + left)
            pair_ranks[pos] = rank = ranks[merged_id].get(symbols[right])
            if rank is not None:
                heappush(heap, rank * length + pos)
        return [symbol for symbol in symbols if symbol != _REMOVED]

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids. Added tokens are matched anywhere in the text."""
        pretokens, text_offsets = self._pretokenizer.split(
            [text.decode(errors="replace") for text in texts]
        )
        dict_encoded = pretokens.dictionary_encode()
        packed_ids = [
            self._cache.get(pretoken) or self._pack(pretoken)
            for pretoken in np.asarray(dict_encoded.dictionary)
        ]
        ids = np.frombuffer(b"".join(packed_ids), dtype=np.int32)
        ids_per_pretoken = to_list_array(
            np.fromiter(map(len, packed_ids), dtype=np.int64) // ids.itemsize, ids
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_pretoken.offsets.take(text_offsets), ids_per_pretoken.values
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to a string. Invalid UTF-8 bytes become replacement characters."""
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > self.size), self.size, flat_ids)
        )
        token_lists = to_list_array(
            pc.list_value_length(ids).fill_null(0).to_numpy(), tokens
        )
        joined = pc.binary_join(token_lists, pa.scalar(b"")).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _pack(self, pretoken: bytes) -> bytes:
        """Encode a pre-token as packed ids and cache them if it is short. The cache is cleared when full."""
        packed_ids = array("i", self.merge(pretoken)).tobytes()
        if len(pretoken) <= _CACHED_LENGTH:
            if len(self._cache) >= _CACHED_PIECES:
                self._cache.clear()
            self._cache[pretoken] = packed_ids
        return packed_ids


def encode(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text") -> DataFrame:
    """Tokenize ``text_col`` into ``token_ids``, without inserting special tokens, truncating or padding.

    Rows are encoded independently, regardless of length, id or duplicates. Null or empty text yields an empty array.
    An existing ``token_ids`` column is overwritten.
    """
    return with_kernel_columns(
        docs,
        utf8_bytes(text_col),
        lambda texts: [tokenizer.encode(texts)],
        "token_ids array<int>",
    )


def decode(
    docs: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode ``ids_col`` into a ``decoded`` text column, including special tokens.

    Null ids, unknown ids and null arrays decode to an empty string. An existing ``decoded`` column is overwritten.
    """
    limit_batch_size(docs.sparkSession)
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        return broadcast_tokenizer.value.decode(token_ids)

    return docs.withColumn("decoded", decode_batch(column_named(ids_col)))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two."""

    def encode_and_decode(texts: list[bytes]) -> tuple:
        ids = tokenizer.encode(texts)
        return ids, tokenizer.decode(ids)

    return with_kernel_columns(
        docs,
        utf8_bytes(text_col),
        encode_and_decode,
        "token_ids array<int>, decoded string",
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pretokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pretokenizer.get("add_prefix_space")
        or not pretokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token.get(option)
            for token in config.get("added_tokens", [])
            for option in unsupported_token_options
        )
    ):
        raise UnsupportedFormatError(
            "only byte-level BPE without normalisation, prefixes or suffixes is supported"
        )
