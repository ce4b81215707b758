"""Tests for the weakly supervised quality classifier. Junk samples are generated by corrupting synthetic prose."""

import numpy as np
import pytest

from ordercast.llm import queries
from ordercast.llm.heuristics import ABSTAIN, JUNK, PROSE, apply_labelling_functions
from ordercast.llm.label_model import LabelModel
from ordercast.llm.quality import drop_low_quality, score_quality, train_quality
from ordercast.queries.catalog import table
from tests.llm.corpora import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)


def junk(seed):
    words = prose(seed).split()
    repetitive_text = " ".join(word for word in words[:10] for _ in range(12))
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        repetitive_text,
    ][seed % 4]


@pytest.fixture(scope="module")
def model(spark):
    return train_quality(
        make_documents(spark, [*map(prose, range(400)), *map(junk, range(400, 480))]),
        max_examples=400,
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    prose_accuracy = np.array([0.99, 0.95, 0.85, 0.82, 0.82])
    junk_accuracy = np.array([0.95, 0.9, 0.6, 0.4, 0.3])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, PROSE, JUNK)
    is_correct = rng.random((50_000, 5)) < np.where(
        true_labels == PROSE, prose_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random(is_correct.shape) < 0.25,
        ABSTAIN,
        np.where(is_correct, true_labels, -true_labels),
    )
    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.prose_share == pytest.approx(0.7, abs=0.01)
    assert np.allclose(
        [label_model.accuracy_on_prose, label_model.accuracy_on_junk],
        [prose_accuracy, junk_accuracy],
        atol=0.02,
    )
    is_prose = true_labels[:, 0] == PROSE
    assert ((label_model.posterior(votes) > 0.5) == is_prose).mean() > (
        (votes.sum(axis=1) >= 0) == is_prose
    ).mean() + 0.03


def test_multiple_labelling_functions_flag_each_junk_type_and_none_flag_prose():
    assert (
        (
            apply_labelling_functions([junk(seed).encode() for seed in range(4)])
            == JUNK
        ).sum(axis=1)
        >= 2
    ).all()
    assert (
        apply_labelling_functions([prose(seed).encode() for seed in range(20)]) != JUNK
    ).all()
    assert (apply_labelling_functions([b"", b"TOO SHORT!!"]) == ABSTAIN).all()


def test_model_separates_unseen_prose_from_junk(model):
    assert (
        model.scores([prose(seed).encode() for seed in range(1000, 1100)]).min() > 0.5
    )
    assert model.scores([junk(seed).encode() for seed in range(1000, 1100)]).max() < 0.5


def test_score_reflects_entire_document(model):
    mostly_junk = f"{prose(1, 3000)} {junk(1) * 400}"
    mostly_prose = f"{junk(1) * 10} {prose(1, 50_000)}"
    assert (
        model.scores([mostly_junk.encode(), mostly_prose.encode()]) > 0.5
    ).tolist() == [False, True]


def test_filter_keeps_all_documents_in_clean_corpus(spark):
    docs = make_documents(spark, [prose(seed, length=5 + seed) for seed in range(200)])
    assert drop_low_quality(docs, train_quality(docs)).count() == 200


def test_handles_edge_case_rows_and_empty_tables(spark):
    edge_case_docs = make_edge_case_documents(spark)
    scored_df = score_quality(edge_case_docs, train_quality(edge_case_docs))
    assert_only_adds_columns(scored_df, edge_case_docs, ["quality"])
    scores = collect_by_id(scored_df, "quality")
    assert [scores[doc_id] for doc_id in (0, 1, 2)] == [0, 0, 0] and all(
        0 <= score <= 1 for score in scores.values()
    )
    untrained_model = train_quality(make_documents(spark, []))
    assert_only_adds_columns(
        drop_low_quality(edge_case_docs, untrained_model),
        edge_case_docs.filter("doc_id > 2 OR doc_id IS NULL"),
        [],
    )
    assert drop_low_quality(make_documents(spark, []), untrained_model).collect() == []


def test_quality_query_agrees_with_unseen_labels(spark, data):
    labelled_df = queries.quality_scores(spark, data).join(
        table(spark, data, "labels"), "doc_id"
    )
    retention_rates = collect_by_id(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept"),
        "avg(kept)",
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
