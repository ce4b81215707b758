"""Tests for MinHash near-duplicate detection, using an all-pairs comparison as the reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from ordercast.llm import open_buckets, queries, queries_sql, tables
from ordercast.llm.minhash import (
    drop_near_duplicates,
    find_near_duplicates,
    build_shingle_sets,
    compute_signatures,
)
from tests.llm.corpora import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    naive_connected_components,
    make_unique_words,
)
from tests.support import assert_matches_sql, assert_rows, make_df


def shingles(text):
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_similar_pairs(shingle_sets):
    pairs = combinations(shingle_sets.items(), 2)
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if a and 4 * len(a & b) >= 3 * len(a | b)
    ]


def replace_random_words(words, n_edits, rng):
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    words = make_unique_words("a", 404)
    signature = compute_signatures(
        *build_shingle_sets(
            [" ".join(words[:304]).encode(), " ".join(words[100:]).encode()], 5
        ),
        4000,
        0,
    )
    assert (signature[:4000] < signature[4000:]).all()
    assert np.allclose(
        (signature[:, 0] == signature[:, 1]).reshape(2, -1).mean(axis=1), 0.5, atol=0.03
    )


def test_matches_brute_force_on_clusters_chains_and_shared_passages(spark, many_tasks):
    rng = random.Random(5)
    base = make_unique_words("b", 100)
    chain = make_unique_words("c", 300)
    passage = make_unique_words("p", 64)
    texts = [replace_random_words(base, rng.randint(0, 4), rng) for _ in range(150)]
    texts += [chain[start : start + 100] for start in range(0, 200, 10)]
    texts += [
        passage + make_unique_words(f"own{i}", rng.randint(8, 30)) for i in range(120)
    ]
    texts += [
        make_unique_words("t", 34),
        make_unique_words("t", 44),
        make_unique_words("u", 33),
        make_unique_words("u", 44),
    ]
    texts += [
        ["Two", "words"],
        ["two\t\x0b", "WORDS"],
        ["two", "words", "more"],
        ["É"],
        ["é"],
    ]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected = naive_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    result_df = find_near_duplicates(make_documents(spark, texts))
    assert_rows(
        result_df,
        [
            (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
            for doc_id, component_id in expected.items()
        ],
    )


@pytest.mark.parametrize("known_group", [0, 70])
def test_remaining_edges_give_exact_components_with_small_tiles(
    spark, monkeypatch, known_group
):
    monkeypatch.setattr(open_buckets, "TILE_SHINGLES", 400)
    rng = random.Random(known_group)
    unique_shingles = {
        doc_id: range(1000 * doc_id + 100, 1000 * doc_id + 100 + rng.randint(2, 12))
        for doc_id in range(90)
    }
    shingle_sets = {
        doc_id: {*rng.sample(range(50), 46), *unique_shingles[doc_id]}
        for doc_id in unique_shingles
    }
    known_edges = [(0, doc_id) for doc_id in range(known_group)]
    members = [
        (7, doc_id, component_id)
        for doc_id, component_id in naive_connected_components(
            shingle_sets, known_edges
        ).items()
    ]
    edges_df = open_buckets.find_remaining_edges(
        make_df(spark, members, "bucket long, id long, component_id long"),
        make_df(
            spark,
            [
                (doc_id, sorted(shingle_set))
                for doc_id, shingle_set in shingle_sets.items()
            ],
            "id long, shingles array<long>",
        ),
        Fraction(3, 4),
    )
    expected = naive_connected_components(
        shingle_sets, known_edges + find_similar_pairs(shingle_sets)
    )
    assert 1 < len(set(expected.values())) < 90 - known_group
    assert (
        naive_connected_components(shingle_sets, known_edges + edges_df.collect())
        == expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    shingle_counts = [0, 0, 0, 1, 1, 1, 1, 1, 2]
    expected = [
        (doc_id, count, doc_id, True)
        for doc_id, count in [*enumerate(shingle_counts), (3, 1), (None, 1)]
    ]
    assert_rows(find_near_duplicates(make_edge_case_documents(spark)), expected)
    assert find_near_duplicates(make_documents(spark, [])).collect() == []


def test_keeps_one_row_per_cluster_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", 0)
    edge_case_df = make_edge_case_documents(spark)
    duplicates_df = edge_case_df.filter("doc_id >= 3").withColumn(
        "doc_id", edge_case_df.doc_id + 100
    )
    assert_only_adds_columns(
        drop_near_duplicates(edge_case_df.union(duplicates_df)),
        edge_case_df.distinct(),
        [],
    )


def test_long_texts_are_compared_without_truncation(spark):
    prefix = make_unique_words("s", 30_000)
    suffix = make_unique_words("e", 30_000)
    texts = [
        prefix + suffix,
        prefix + make_unique_words("x", 30_000),
        make_unique_words("y", 2000) + prefix[2000:] + suffix,
    ]
    assert collect_by_id(
        find_near_duplicates(make_documents(spark, map(" ".join, texts))),
        "component_id",
    ) == {0: 0, 1: 1, 2: 0}


def test_query_matches_reference_sql(spark, data):
    assert assert_matches_sql(
        queries.near_duplicate_documents(spark, data),
        data,
        queries_sql.NEAR_DUPLICATE_DOCUMENTS,
    )
