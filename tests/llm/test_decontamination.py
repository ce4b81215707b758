"""Tests for benchmark contamination detection, using a brute-force search as the reference."""

import random
import re
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordercast.llm import queries, queries_sql
from ordercast.llm.decontamination import (
    ContaminationSettings,
    drop_contaminated,
    find_contamination,
)
from ordercast.llm.shingle_screen import ShingleFilter
from ordercast.llm.window_index import WindowIndex
from ordercast.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpora import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    make_unique_words,
)
from tests.support import assert_matches_sql, get_physical_plan, make_df

ITEM_SCHEMA = "item_id long, text string"
TEXTS = st.lists(
    st.lists(st.sampled_from(["a", "B,", "b", "é"]), max_size=25).map(" ".join),
    max_size=5,
)


def naive_contamination(text, items, window_words=13, containment=1.0):
    """Return the word count, matched word positions and matching benchmark item IDs, by brute force."""
    words = re.findall(r"[^\W_]+", text.lower())
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(r"[^\W_]+", item_text.lower())
        size = min(len(item_words), window_words)
        width = min(size, 3)
        for window in (
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ):
            for start in range(len(words) - size + 1):
                offsets = range(size - width + 1)
                n_matches = sum(
                    window[i : i + width] == words[start + i : start + i + width]
                    for i in offsets
                )
                if n_matches >= ceil(containment * len(offsets)):
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(str(item_id))
    return len(words), sorted(hit_positions), sorted(matched_ids)


def covered(spans):
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]


@settings(max_examples=300, deadline=None)
@given(TEXTS, TEXTS, st.sampled_from([1, 2, 6, 13]), st.sampled_from([0.5, 1.0]))
def test_index_search_matches_brute_force(texts, items, window_words, containment):
    ids = pa.array(map(str, range(len(items))), pa.string())
    encoded = [text.encode() for text in texts]
    index = WindowIndex(ids, [item.encode() for item in items], window_words)
    index.index_prefixes(
        *np.unique(index.known_shingles(encoded), return_counts=True), containment
    )
    counts, spans, matched_ids = index.search(encoded)
    actual = list(zip(counts, map(covered, spans.to_pylist()), matched_ids.to_pylist()))
    assert actual == [
        naive_contamination(text, enumerate(items), window_words, containment)
        for text in texts
    ]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_matches_brute_force_regardless_of_shard_count(spark, shard_bytes):
    rng = random.Random(3)
    source = make_unique_words("q", 60)
    items = [(i, " ".join(source[4 * i : 4 * i + 2 * i])) for i in range(12)]
    excerpts = [source[rng.randrange(30) : rng.randrange(25, 60)] for _ in range(30)]
    texts = [" ".join([*excerpt, "x", *source[:9]]).upper() for excerpt in excerpts]
    options = ContaminationSettings(shard_bytes=shard_bytes)
    result_df = find_contamination(
        make_documents(spark, texts), make_df(spark, items * 2, ITEM_SCHEMA), options
    )
    for doc_id, (n_words, spans, item_ids, n_hit) in collect_by_id(
        result_df, "n_words", "hit_spans", "item_ids", "n_hit"
    ).items():
        assert (n_words, covered(spans), item_ids) == naive_contamination(
            texts[doc_id], items
        ) and n_hit == len(covered(spans))
    assert result_df.count() == 30 and ("Join" in get_physical_plan(result_df)) == (
        shard_bytes == 250
    )


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 120),
    st.integers(0, 120),
    st.sampled_from([3, 13, 50]),
    st.sampled_from([1, 1000]),
)
def test_excerpt_covers_all_windows_around_shingle_for_any_filter_size(
    n_before, n_after, window_words, filter_size
):
    words = [
        *make_unique_words("a", n_before),
        "x",
        "y",
        "z",
        *make_unique_words("b", n_after),
    ]
    shingle_filter = ShingleFilter(filter_size)
    target_shingle = TokenizedTexts([b"x y z"], ALPHANUMERIC).shingles(3)[:1]
    shingle_filter.add(target_shingle, {3})
    texts = [b"other text", b"", " ".join(words).encode()]
    text_indices, starts, excerpts, tokens = shingle_filter.excerpts(
        texts, window_words
    )
    [match_index] = [
        i
        for i, hashes in enumerate(tokens.to_pylist())
        if target_shingle.view(np.int64)[0] in hashes
    ]
    start = starts[match_index]
    excerpt = excerpts[match_index].decode().split()
    assert (
        text_indices[match_index] == 2
        and excerpt == words[start : start + len(excerpt)]
    )
    assert start <= max(n_before + 3 - window_words, 0) and start + len(excerpt) >= min(
        n_before + window_words, len(words)
    )


def test_sharded_search_finds_fuzzy_matches_in_three_corpus_scans(spark):
    rng = random.Random(5)
    rows_read = spark.sparkContext.accumulator(0)
    items = [(i, " ".join(make_unique_words(f"q{i}", 40))) for i in range(6)]

    def make_contaminated_text():
        passage = [
            word if rng.random() > 0.05 else "altered"
            for word in rng.choice(items)[1].split()
        ]
        return " ".join(
            [
                *make_unique_words("a", rng.randrange(90)),
                *passage,
                *make_unique_words("b", rng.randrange(3)),
            ]
        )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    texts = [f"{make_contaminated_text()} {make_contaminated_text()}" for _ in range(8)]
    docs_df = make_documents(spark, texts)
    options = ContaminationSettings(containment=0.7, shard_bytes=400)
    result_df = find_contamination(
        docs_df.mapInArrow(count_rows, docs_df.schema),
        make_df(spark, items, ITEM_SCHEMA),
        options,
    )
    for doc_id, (n_words, spans, item_ids) in collect_by_id(
        result_df, "n_words", "hit_spans", "item_ids"
    ).items():
        assert item_ids and (n_words, covered(spans), item_ids) == naive_contamination(
            texts[doc_id], items, containment=0.7
        )
    assert rows_read.value == 3 * len(texts)


def test_sharded_matches_unsharded_on_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    options = ContaminationSettings(shard_bytes=8)
    benchmark_df = make_df(
        spark,
        [(1, None), (2, "..."), (None, "X"), (4, "no id"), (5, "on so on")],
        ITEM_SCHEMA,
    )
    unsharded_df = find_contamination(edge_case_df, benchmark_df)
    sharded_df = find_contamination(edge_case_df, benchmark_df, options)
    assert sharded_df.dtypes == unsharded_df.dtypes and sorted(
        sharded_df.collect(), key=repr
    ) == sorted(unsharded_df.collect(), key=repr)
    assert (
        find_contamination(make_documents(spark, []), benchmark_df, options).collect()
        == []
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = make_unique_words("q", 13)
    lengths = [247, 248, 300_000]
    docs_df = make_documents(
        spark,
        [*(" ".join(["x"] * length + item) for length in lengths), " ".join(item[1:])],
    )
    result_df = find_contamination(
        docs_df, make_df(spark, [(1, " ".join(item))], ITEM_SCHEMA)
    )
    assert collect_by_id(result_df, "n_hit", "contaminated") == {
        0: (13, True),
        1: (13, False),
        2: (13, False),
        3: (0, False),
    }


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    benchmark_df = make_df(
        spark, [(1, None), (2, "..."), (None, "X"), (4, "no id")], ITEM_SCHEMA
    )
    result_df = find_contamination(edge_case_df, benchmark_df)
    assert_only_adds_columns(
        result_df,
        edge_case_df,
        ["n_words", "hit_spans", "item_ids", "n_hit", "contaminated"],
    )
    assert collect_by_id(result_df.filter("contaminated"), "item_ids") == {
        3: [],
        None: ["4"],
    }
    assert collect_by_id(result_df, "n_words", "n_hit")[0] == (0, 0)
    assert_only_adds_columns(
        drop_contaminated(edge_case_df, benchmark_df),
        edge_case_df.filter("doc_id != 3"),
        [],
    )
    assert_only_adds_columns(
        drop_contaminated(edge_case_df, make_df(spark, [], ITEM_SCHEMA)),
        edge_case_df,
        [],
    )
    assert find_contamination(make_documents(spark, []), benchmark_df).collect() == []


def test_query_matches_reference_sql(spark, data):
    result_df = queries.benchmark_contamination(spark, data)
    assert (
        assert_matches_sql(result_df, data, queries_sql.BENCHMARK_CONTAMINATION)
        and result_df.filter("contaminated").count()
    )
