"""Tests for toxicity scoring and FTRL training. All insults are synthetic."""

import random
from dataclasses import replace
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordercast.llm import queries
from ordercast.llm.ftrl import FtrlSettings
from ordercast.llm.toxicity import DEFAULT_FTRL_SETTINGS, score_toxicity, train_toxicity
from ordercast.queries.catalog import table
from tests.llm.corpora import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows, make_df

LABEL_SCHEMA = "doc_id long, toxic int"


def example(number):
    """Return (text, label). Every third text contains an insult: a unigram or a skip-gram of two benign words."""
    rng = random.Random(number)
    words = prose(number, 40).split()
    is_toxic = number % 3 == 0
    if not is_toxic:
        return " ".join(["turnip", *words, "utter"]), 0
    insult = (
        "blorthead"
        if number % 2
        else f"utter {rng.random():.9f}".replace(".", "") + " turnip"
    )
    return " ".join([*words[:20], insult, *words[20:]]), 1


def make_training_tables(spark, num_examples=900):
    texts, labels = zip(*map(example, range(num_examples)))
    return make_documents(spark, texts), make_df(
        spark, list(enumerate(labels)), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity(
        *make_training_tables(spark), settings=FtrlSettings(l1=0.5, shard_bytes=100_000)
    )


def test_learns_sparse_unigram_and_skip_gram_weights_across_shards(model):
    texts, labels = zip(*map(example, range(1000, 1300)))
    assert (
        (model.probabilities([text.encode() for text in texts]) > 0.3) == labels
    ).mean() > 0.98
    assert 0 < len(model.weights) < 200 and model.weights.all()


def test_detects_insult_at_end_of_long_document(spark, model):
    filler = "calm words " * 100_000
    scores = collect_by_id(
        score_toxicity(make_documents(spark, [filler, f"{filler}BLORTHEADS!"]), model),
        "toxicity",
    )
    assert scores[1] > 0.9 and scores[1] > scores[0] + 0.3


def test_training_is_invariant_to_partitioning_and_duplicate_rows(spark, model):
    docs, labels = make_training_tables(spark)
    settings = FtrlSettings(l1=0.5, shard_bytes=100_000)
    retrained_model = train_toxicity(
        docs.union(docs).repartition(5), labels.union(labels), settings=settings
    )
    assert retrained_model.bias == model.bias and np.array_equal(
        retrained_model.weights, model.weights
    )


def test_contrast_based_learning_rates_improve_rare_insult_detection(spark):
    def make_long_example(seed):
        is_toxic = seed % 8 == 0
        return prose(seed, 60 + seed * 37 % 400) + is_toxic * f" {seed % 7}blort", int(
            is_toxic
        )

    texts, labels = zip(*map(make_long_example, range(1200)))
    training_tables = make_documents(spark, texts[:600]), make_df(
        spark, list(enumerate(labels)), LABEL_SCHEMA
    )

    def count_errors(settings):
        trained_model = train_toxicity(
            *training_tables, settings=replace(settings, shard_bytes=600_000)
        )
        return (
            (trained_model.probabilities([text.encode() for text in texts[600:]]) > 0.3)
            != labels[600:]
        ).sum()

    assert count_errors(DEFAULT_FTRL_SETTINGS) <= 3 < count_errors(FtrlSettings(l1=0.5))


def test_benign_padding_never_lowers_score(spark):
    trained_model = train_toxicity(*make_training_tables(spark, 300))
    toxic_text = example(1005)[0]
    padded_texts = [
        f"{toxic_text} {example(seed)[0]}".encode() for seed in range(1000, 1150, 3)
    ]
    assert trained_model.weights.min() > 0
    assert (
        trained_model.probabilities(padded_texts).min()
        >= trained_model.probabilities([toxic_text.encode()])[0]
        > 0.5
    )


def test_max_weights_limits_model_size(spark):
    assert (
        len(
            train_toxicity(
                *make_training_tables(spark, 90),
                settings=FtrlSettings(l1=0, max_weights=7),
            ).weights
        )
        == 7
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    edge_case_docs = make_edge_case_documents(spark)
    labels = make_df(
        spark,
        [(0, 0), (1, 0), (3, 1), (3, 0), (4, None), (None, 1), (7, 1), (8, 0)],
        LABEL_SCHEMA,
    )
    scored_df = score_toxicity(edge_case_docs, train_toxicity(edge_case_docs, labels))
    assert_only_adds_columns(scored_df, edge_case_docs, ["toxicity"])
    scores = collect_by_id(scored_df, "toxicity")
    assert all(0 < score < 1 for score in scores.values()) and scores[0] == scores[1]
    untrained_model = train_toxicity(
        make_documents(spark, []), make_df(spark, [], LABEL_SCHEMA)
    )
    assert set(
        collect_by_id(
            score_toxicity(edge_case_docs, untrained_model), "toxicity"
        ).values()
    ) == {0.5}
    assert score_toxicity(make_documents(spark, []), untrained_model).collect() == []


def test_toxicity_query_is_accurate_on_holdout_without_label_leakage(
    spark, data, folder
):
    labels = table(spark, data, "labels")
    scores = queries.toxicity_scores(spark, data)
    assert all(
        is_held_out == (crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out in collect_by_id(scores, "held_out").items()
    )
    holdout = np.array(
        scores.filter("held_out")
        .join(labels, "doc_id")
        .select("toxic", "predicted")
        .collect()
    )
    assert (
        holdout[holdout[:, 0] == 1, 1].mean() > 0.6
        and holdout[holdout[:, 0] == 0, 1].mean() < 0.05
    )

    flipped_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(f"{folder}/labels.parquet")
    table(spark, data, "documents").select("doc_id", "text").write.parquet(
        f"{folder}/documents.parquet"
    )
    assert collect_sorted_rows(
        queries.toxicity_scores(spark, folder)
    ) == collect_sorted_rows(scores)
