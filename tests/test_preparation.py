"""Tests for training data preparation: outlier subsets, cross-validation folds and label encoding."""

from datetime import date

import pytest
from ordercast.operators.encoding import apply_label_encoding, fit_label_encoding
from ordercast.operators.folds import assign_folds, check_series_trainability
from ordercast.plans.training import save_subsets
from ordercast.settings import FoldSettings
from tests.support import assert_rows, make_monthly_history, make_df


def test_subsets_are_written_separately_and_overwritten_on_rerun(spark, folder):
    save_subsets(make_monthly_history(spark, a=[1, 2, 3, 4, 100]), folder)
    assert [
        spark.read.parquet(f"{folder}/subset={name}").count()
        for name in ("cleaned", "outliers")
    ] == [4, 1]
    assert_rows(
        save_subsets(make_monthly_history(spark, b=[1, 2, 3]), folder).select(
            "product_id", "subset"
        ),
        [("b", "cleaned")] * 3,
    )


def test_fold_sizes(spark):
    history = make_monthly_history(
        spark, ten=range(10), four=range(4), three=range(3), late=[None, None, 1, 2, 3]
    )
    sizes = (
        assign_folds(history)
        .groupBy("product_id", "fold")
        .pivot("fold_role", ["train", "test"])
        .count()
    )
    assert_rows(
        sizes,
        [
            ("ten", 0, 4, 2),
            ("ten", 1, 6, 2),
            ("ten", 2, 8, 2),
            ("four", 1, 2, 1),
            ("four", 2, 3, 1),
            ("late", 2, 4, 1),
        ],
    )


def test_folds_with_insufficient_training_data_are_skipped(spark):
    history = make_monthly_history(spark, a=range(20), b=range(5))
    series = check_series_trainability(history, FoldSettings(test_share=0.9)).select(
        "product_id", "status", "n_folds"
    )
    assert_rows(series, [("a", "trainable", 1), ("b", "too_few_for_folds", 0)])


def test_saved_label_encoding_applies_same_codes_to_new_data(spark, folder):
    train_df = make_df(spark, [("m",), ("x",), (None,)], "supplier string")
    fit_label_encoding(train_df, "supplier").write.parquet(f"{folder}/codes")
    new_df = make_df(spark, [("a",), ("x",), (None,)], "supplier string")
    encoded_df = apply_label_encoding(
        new_df, spark.read.parquet(f"{folder}/codes"), "supplier", "supplier_code"
    )
    assert_rows(encoded_df, [("a", 0), ("x", 2), (None, 0)])
