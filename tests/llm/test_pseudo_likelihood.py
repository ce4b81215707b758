"""Tests for masked language model training and pseudo-likelihood scoring."""

import random
from dataclasses import replace

import numpy as np
import pytest

from ordercast.llm import queries
from ordercast.llm.pseudo_likelihood import (
    MaskedModelSettings,
    score_pseudo_likelihood,
    train_masked_model,
)
from ordercast.llm.window_network import WindowNetwork
from ordercast.llm.words import ALPHANUMERIC, TokenizedTexts
from tests.llm.corpora import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)

NETWORK = WindowNetwork(
    reach=2, embedding_size=8, hidden_size=16, classes=8, class_size=8
)
SETTINGS = MaskedModelSettings(NETWORK, mask_rate=0.5, epochs=2, batch_size=64)


def phrases(seed):
    """Generate a text of word pairs in which each word determines the other."""
    return " ".join(
        f"left{pair_id} right{pair_id}"
        for pair_id in random.Random(seed).choices(range(12), k=40)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        make_documents(spark, map(phrases, range(1500))).repartition(3), SETTINGS
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = NETWORK.initial_parameters(np.ones(64), seed=0).astype(np.float64)
    batch = rng.integers(65, size=(50, 4)), rng.integers(64, size=50)
    gradient = NETWORK.gradient(parameters, *batch)
    for step in 1e-6 * rng.standard_normal((5, len(parameters))):
        log_prob_plus, log_prob_minus = (
            NETWORK.log_probabilities(parameters + sign * step, *batch).sum()
            for sign in (1, -1)
        )
        assert gradient @ step == pytest.approx(
            (log_prob_minus - log_prob_plus) / 2, rel=1e-4
        )


def test_context_excludes_target_word_and_respects_document_boundaries():
    contexts = NETWORK.contexts(np.array([1, 2, 3, 4]), owners=np.array([0, 0, 0, 2]))
    assert contexts.tolist() == [
        [64, 64, 2, 3],
        [64, 1, 3, 64],
        [1, 2, 64, 64],
        [64, 64, 64, 64],
    ]


def test_predicts_words_from_bidirectional_context(model):
    words = TokenizedTexts([phrases(-1).encode()], ALPHANUMERIC)
    token_ids, _ = model.lexicon.look_up(words.hashes)
    log_probs = NETWORK.log_probabilities(
        model.parameters, NETWORK.contexts(token_ids, words.owners()), token_ids
    )
    assert np.exp(log_probs[0::2].mean()) > 0.8 and np.exp(log_probs[1::2].mean()) > 0.8
    assert model.score([phrases(-1).encode()])[1] == pytest.approx([log_probs.sum()])


def test_held_out_text_scores_higher_than_shuffled_text(model):
    text = phrases(5000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 80))
    original_score, shuffled_score, repeated_score = model.score(
        [text.encode(), shuffled.encode(), f"{text} ".encode() * 500]
    )[1]
    assert original_score > shuffled_score + 100 and repeated_score == pytest.approx(
        500 * original_score, rel=0.3
    )


def test_probabilities_sum_to_one_including_out_of_vocabulary_words(spark):
    vocabulary = [f"w{i}" for i in range(300)]
    docs_df = make_documents(
        spark, [" ".join(vocabulary[:size]) for size in range(1, 301)]
    )
    trained_model = train_masked_model(
        docs_df, replace(SETTINGS, lexicon_size=100, epochs=1)
    )
    token_ids, log_shares = trained_model.lexicon.look_up(
        TokenizedTexts([" ".join(vocabulary).encode()], ALPHANUMERIC).hashes
    )
    # Add one out-of-vocabulary word for each shared token ID.
    token_ids = np.append(token_ids, range(48, 64))
    log_shares = np.append(log_shares, trained_model.lexicon.rare_log_shares)
    log_probs = NETWORK.log_probabilities(
        trained_model.parameters, np.tile([3, 4, 6, 7], (len(token_ids), 1)), token_ids
    )
    assert np.exp(log_probs + log_shares).sum() == pytest.approx(1, abs=1e-5)


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    for train_df in (edge_case_df, make_documents(spark, [])):
        trained_model = train_masked_model(train_df, MaskedModelSettings(NETWORK))
        scored_df = score_pseudo_likelihood(edge_case_df, trained_model)
        assert_only_adds_columns(
            scored_df, edge_case_df, ["n_words", "log_likelihood", "perplexity"]
        )
        scores = collect_by_id(scored_df, "n_words", "log_likelihood", "perplexity")
        assert {scores[doc_id] for doc_id in (0, 1, 2, 4)} == {
            (0, 0.0, None)
        } and scores[8][0] == 120_000
        assert all(1 <= scores[doc_id][2] < np.inf for doc_id in (3, 5, 6, 7, 8, None))
    assert (
        score_pseudo_likelihood(make_documents(spark, []), trained_model).collect()
        == []
    )


def test_query_scores_all_documents_deterministically(spark, small_data):
    first, second = (
        collect_by_id(
            queries.pseudo_likelihood_scores(spark, small_data), "log_likelihood"
        )
        for _ in range(2)
    )
    assert (
        len(first) == 200 and max(first.values()) < 0 and first == pytest.approx(second)
    )
