"""Tests for full and incremental runs of the feature job."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordercast.errors import MissingInputError, SchemaError
from ordercast.operators.cleaning import clean_order_lines, union_sources
from ordercast.operators.features import (
    add_features,
    build_feature_table,
    add_series_span,
)
from ordercast.operators.resample import aggregate_by_period, resample
from ordercast.plans.features import build_features, read_features, run_feature_job
from ordercast.plans.incremental_features import IncrementalFeatures
from ordercast.queries.catalog import table
from ordercast.schema import Series
from ordercast.settings import FeatureSettings
from ordercast.sources.keyed_table import KeyedTable
from tests.support import (
    HOLIDAY_SCHEMA,
    assert_rows,
    make_monthly_history,
    make_empty_holidays,
    get_physical_plan,
    collect_sorted_rows,
    make_df,
)

ORDER_LINE_SCHEMA = "PONumber string, OrderDate timestamp_ntz, SkuName string, SupplierName string, NoOfPItems string"


def make_order_lines(spark, *lines):
    rows = [
        ("1", datetime(2024, month, day), product, "s", str(quantity))
        for product, month, day, quantity in lines
    ]
    return make_df(spark, rows, ORDER_LINE_SCHEMA)


def test_builds_expected_features_and_logs_row_counts(spark, folder, caplog):
    product_a_lines = [
        ("A", 1, 5, 10),
        ("A", 1, 5, 10.0),
        ("A", 1, 20, 5),
        ("A", 3, 2, 30),
        ("A", 4, 30, 15),
        ("A", 5, 1, "many"),
    ]
    lines = make_order_lines(
        spark,
        *product_a_lines,
        ("B", 1, 10, 4),
        ("B", 2, 10, 6),
        ("C", 1, 10, 3),
        ("C", 3, 10, 3),
    )
    holidays = [
        ("PK", date(2024, 3, 31)),
        ("PK", date(2024, 3, 31)),
        ("PK", date(2024, 2, 5)),
        ("XA", date(2024, 1, 31)),
    ]
    with caplog.at_level(logging.INFO, "ordercast"):
        features = build_features(
            lines, make_df(spark, holidays, HOLIDAY_SCHEMA), folder
        )
    assert_rows(
        features.drop("month", "year", "quarter"),
        [
            ("A", date(2024, 1, 31), 15.0, 0, 0.0, 0.0, 0.0, 0.0),
            ("A", date(2024, 2, 29), 0.0, 0, 15.0, 0.0, 0.0, 0.0),
            ("A", date(2024, 3, 31), 30.0, 1, 0.0, 15.0, 15.0, 15.0),
            ("A", date(2024, 4, 30), 15.0, 0, 30.0, 0.0, 15.0, 15.0),
            ("C", date(2024, 1, 31), 3.0, 0, 0.0, 0.0, 0.0, 0.0),
            ("C", date(2024, 2, 29), 0.0, 0, 3.0, 0.0, 0.0, 0.0),
            ("C", date(2024, 3, 31), 3.0, 1, 0.0, 3.0, 2.0, 3**0.5),
        ],
    )
    assert (
        "read 10 order lines, dropped 1 as unreadable or incomplete and 1 as repeated"
        in caplog.text
    )
    assert "skipped 1 short" in caplog.text


@pytest.mark.parametrize(
    "quantity, message",
    [
        ("many", "no order line is readable and complete"),
        (1, "skipped 1 short products"),
    ],
)
def test_logs_reason_for_empty_result(spark, folder, caplog, quantity, message):
    with caplog.at_level(logging.INFO, "ordercast"):
        assert (
            build_features(
                make_order_lines(spark, ("A", 1, 1, quantity)),
                make_empty_holidays(spark),
                folder,
            ).count()
            == 0
        )
    assert message in caplog.text


def test_overwrites_existing_output(spark, folder):
    for product in "AB":
        build_features(
            make_order_lines(spark, (product, 1, 1, 1), (product, 3, 1, 1)),
            make_empty_holidays(spark),
            folder,
        )
    assert_rows(read_features(spark, folder).select("product_id"), [("B",)] * 3)


def test_plan_has_three_order_data_shuffles_and_no_python_udfs(spark, small_data):
    totals = aggregate_by_period(
        clean_order_lines(table(spark, small_data, "po_lines")), "month"
    )
    plan = get_physical_plan(
        build_feature_table(
            add_series_span(totals, "month"),
            table(spark, small_data, "public_holidays"),
        )
    )
    shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "_day_off" not in line
    ]
    assert len(shuffles) == 3
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
    )
    assert "EqualTo(country,PK)" in plan


def test_error_messages_identify_invalid_input(spark, folder):
    lines = make_order_lines(spark, ("A", 1, 1, 1))
    with pytest.raises(MissingInputError, match="nowhere"):
        run_feature_job(
            spark, f"{folder}/nowhere", f"{folder}/holidays", f"{folder}/features"
        )
    with pytest.raises(SchemaError, match="ponumber.*suppliername"):
        clean_order_lines(lines.drop("PONumber", "SupplierName"))
    with pytest.raises(SchemaError, match="not string"):
        clean_order_lines(lines.withColumn("OrderDate", F.lit("2024-01-01")))
    with pytest.raises(
        SchemaError, match="one lacks .*skuname.*; two lacks .*noofpitems"
    ):
        union_sources(
            {
                "one": lines.drop("SkuName"),
                "sound": lines,
                "two": lines.drop("NoOfPItems"),
            }
        )
    make_monthly_history(spark, a=[1]).write.parquet(f"{folder}/bare")
    with pytest.raises(
        SchemaError,
        match="month, year, quarter, is_holiday, lag_1, lag_2, rolling_mean, rolling_std",
    ):
        read_features(spark, f"{folder}/bare")


def test_cleaning_handles_special_characters_in_column_names(spark):
    lines = make_order_lines(spark, ("A", 1, 1, 1), ("B", 1, 1, 1)).withColumn(
        "unit.price", F.when(F.col("SkuName") == "A", 2)
    )
    assert_rows(
        clean_order_lines(lines.withColumnRenamed("SkuName", " SkuName ")).select(
            "product_id"
        ),
        [("A",)],
    )


def test_excluding_current_row_prevents_target_leakage(spark):
    def collect_features(last_quantity):
        history = make_monthly_history(spark, a=[1, 2, 6, last_quantity])
        return collect_sorted_rows(
            add_features(
                history,
                make_empty_holidays(spark),
                FeatureSettings(include_current=False),
            ).drop("quantity")
        )

    assert collect_features(5) == collect_features(500)
    assert collect_features(5)[-1][-4:] == pytest.approx((6, 2, 3, 7**0.5))


def test_rolling_std_is_zero_for_single_row_window(spark):
    features = add_features(
        make_monthly_history(spark, a=[4]),
        make_empty_holidays(spark),
        FeatureSettings(lags=0, window=1),
    )
    assert_rows(features.select("rolling_mean", "rolling_std"), [(4.0, 0.0)])


def test_resample_supports_custom_column_names(spark):
    sales = make_df(
        spark,
        [(1, "x", date(2024, 2, 1), 2.0), (1, "x", date(2024, 9, 30), 3.0)],
        "shop int, item string, day date, sold double",
    )
    quarterly_df = resample(
        sales, "quarter", Series(("shop", "item"), "day", "sold")
    ).select("day", "sold")
    assert_rows(
        quarterly_df,
        [(date(2024, 3, 31), 2.0), (date(2024, 6, 30), 0.0), (date(2024, 9, 30), 3.0)],
    )


def test_resample_ignores_null_and_non_finite_values(spark):
    quarterly_df = resample(
        make_monthly_history(spark, a=[2, "nan", "inf", None]), "quarter"
    )
    assert_rows(
        quarterly_df, [("a", date(2020, 3, 31), 2.0), ("a", date(2020, 6, 30), 0.0)]
    )


@pytest.mark.parametrize(
    "wrong", [{"period": "fortnight"}, {"lags": -1}, {"window": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        FeatureSettings(**wrong)


def test_incremental_merge_recovers_from_interruption_and_matches_full_rebuild(
    spark, folder, monkeypatch
):
    first_batch = make_order_lines(
        spark,
        ("A", 3, 1, 1),
        ("A", 5, 1, 2),
        ("short", 1, 1, 3),
        ("idle", 1, 1, 4),
        ("idle", 4, 1, 4),
    )
    second_batch = make_order_lines(
        spark, ("A", 1, 9, 7), ("A", 3, 1, 1), ("A", 3, 2, 5), ("short", 3, 1, 6)
    )
    tables = IncrementalFeatures.open_or_create(
        f"{folder}/kept", make_empty_holidays(spark)
    )
    tables.merge_lines(first_batch)
    initial_rows = collect_sorted_rows(tables.features.read())
    original_upsert = KeyedTable.upsert

    def fail_on_features_upsert(self, *args, **kwargs):
        if self.path.endswith("features"):
            raise InterruptedError
        return original_upsert(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", fail_on_features_upsert)
        tables.merge_lines(second_batch)
    assert_rows(tables.features.read(), initial_rows)

    rebuilt_rows = collect_sorted_rows(
        build_features(
            first_batch.union(second_batch),
            make_empty_holidays(spark),
            f"{folder}/full",
        )
    )
    for _ in range(2):
        assert_rows(tables.merge_lines(second_batch), [("A",), ("short",)])
        assert_rows(tables.features.read(), rebuilt_rows)


def test_zero_fill_partitions_scale_with_input_size_without_extra_shuffle(
    spark, folder, monkeypatch
):
    path = f"{folder}/100% of the lines"
    settings = FeatureSettings(period="day", lags=7, window=7)
    make_order_lines(
        spark, *((f"p{n}", month, 5, n) for n in range(40) for month in (1, 2))
    ).write.parquet(path)
    totals = aggregate_by_period(clean_order_lines(spark.read.parquet(path)), "day")
    baseline_df = build_feature_table(
        add_series_span(totals, "day"), make_empty_holidays(spark), settings
    )
    input_bytes = sum(file.stat().st_size for file in Path(path).glob("*.parquet"))
    monkeypatch.setattr(
        "ordercast.operators.resample.INPUT_BYTES_PER_TASK", input_bytes // 20
    )
    repartitioned_df = build_feature_table(
        add_series_span(totals, "day"), make_empty_holidays(spark), settings
    )
    assert get_physical_plan(repartitioned_df).count("Exchange") == get_physical_plan(
        baseline_df
    ).count("Exchange")
    assert (
        baseline_df.rdd.getNumPartitions(),
        repartitioned_df.rdd.getNumPartitions(),
    ) == (8, 32)
    assert_rows(repartitioned_df, collect_sorted_rows(baseline_df))
