"""Tests for byte-pair encoding, using the tokenizers library as the reference implementation."""

import hashlib
import os
import struct
import sys

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ordercast.errors import UnsupportedFormatError
from ordercast.llm import bpe, queries
from ordercast.queries.catalog import table
from tests.llm.corpora import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import get_physical_plan

FRAGMENTS = [
    "<|endoftext|>",
    "<|endof",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "'s",
    "'LL",
    "aaaa",
    "the",
    "1",
    "é",
    "🙂",
]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5), max_size=12).map("".join)
)
def test_encode_matches_reference_and_round_trips(tokenizer, library, text):
    ids = tokenizer.encode([text.encode()])
    assert ids.to_pylist() == [library.encode(text, add_special_tokens=False).ids]
    assert tokenizer.decode(ids).to_pylist() == [text]


def test_unicode_character_classes_match_reference(tokenizer, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [f"{chr(code)}'s1{chr(code)}\n\n{chr(code)}" for code in code_points]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    encoded = tokenizer.encode([text.encode() for text in texts]).to_pylist()
    assert [
        hex(ord(text[0]))
        for text, ids, reference in zip(texts, encoded, expected)
        if ids != reference.ids
    ] == []


@settings(deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=8))
def test_decode_matches_reference_for_arbitrary_ids(tokenizer, library, ids):
    decoded = tokenizer.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False), ""]


def test_rejects_unsupported_vocabulary_format():
    with pytest.raises(UnsupportedFormatError):
        bpe.Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_handles_edge_cases_and_empty_input(spark, tokenizer, library):
    edge_case_df = make_edge_case_documents(spark)
    decoded_df = bpe.decode(bpe.encode(edge_case_df, tokenizer), tokenizer)
    assert_only_adds_columns(decoded_df, edge_case_df, ["token_ids", "decoded"])
    for row in decoded_df.select("text", "token_ids", "decoded").collect():
        assert row.decoded == (row.text or "")
        assert (
            row.token_ids == library.encode(row.decoded, add_special_tokens=False).ids
        )
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), tokenizer), tokenizer
        ).collect()
        == []
    )


def test_round_trip_matches_encode_then_decode_in_one_python_stage(spark, tokenizer):
    docs_df = make_documents(spark, [None, "it's <|endoftext|> é"])
    round_trip_df = bpe.round_trip(docs_df, tokenizer)
    assert get_physical_plan(round_trip_df).count("ArrowEvalPython") == 1
    assert (
        round_trip_df.collect()
        == bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer).collect()
    )


def test_token_digests_query_matches_reference(spark, small_data, library):
    def compute_digests(text):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = {
        doc_id: compute_digests(text)
        for doc_id, text in collect_by_id(
            table(spark, small_data, "documents"), "text"
        ).items()
    }
    assert (
        collect_by_id(
            queries.token_digests(spark, small_data),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
