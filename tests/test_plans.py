"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from ordercast.queries import audit, evaluation, models, orders
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (orders.scrub_order_text, 0),
        (orders.union_order_sources, 0),
        (orders.approx_iqr_fences, 1),
        (audit.time_gaps, 1),
        (audit.series_regularity, 1),
        (evaluation.best_trial, 1),
        (models.trend_backtest, 1),
    ],
)
def test_query_has_expected_shuffle_count_and_stays_in_jvm(
    spark, small_data, query, shuffles
):
    plan = get_physical_plan(query(spark, small_data))
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data):
    assert "ReadSchema: struct<skuname:string,noofpitems:string>" in get_physical_plan(
        orders.approx_iqr_fences(spark, small_data)
    )
    assert "EqualTo(phase,test)" in get_physical_plan(
        evaluation.fold_errors(spark, small_data)
    )


def test_resampling_to_all_grains_scans_order_lines_once(spark, small_data):
    resampled_df = orders.resample_demand(spark, small_data)
    resampled_df.collect()
    assert (
        get_physical_plan(resampled_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


def test_sample_head_avoids_global_sort(spark, small_data):
    assert "TakeOrderedAndProject(limit=10" in get_physical_plan(
        audit.sample_head(spark, small_data)
    )


def test_each_tuning_fit_runs_once(spark, small_data):
    assert (
        get_physical_plan(models.tune_boosted(spark, small_data)).count(
            "_fit_and_predict("
        )
        == 1
    )
