"""Tests for column expressions."""

from datetime import date, datetime, timedelta
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ordercast.functions import parsing
from ordercast.functions.metrics import blend_forecasts, error_metrics, repeatable_mean
from ordercast.functions.naming import model_name
from ordercast.functions.periods import end_of_period
from tests.support import assert_rows, make_df
from tests.uploads import naive_number


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def assert_expression_results(spark, column_fn, data_type, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, data_type, cases))) == cases


def test_parses_numeric_strings(spark):
    valid_cases = {
        "+7": 7.0,
        ".5": 0.5,
        "8.": 8.0,
        "1e2": 100.0,
        "\xa0-3\t": -3.0,
        "1" * 20: float("1" * 20),
    }
    invalid_inputs = [
        "1,200",
        "1d",
        "NaN",
        "inf",
        "12 pcs",
        "1e999",
        "9" * 400,
        "",
        "1\n2",
        None,
    ]
    assert_expression_results(
        spark,
        parsing.number_from_text,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text("019+-.e d", max_size=4), min_size=100, max_size=200))
def test_number_parsing_matches_reference_implementation(spark, texts):
    assert evaluate(spark, parsing.number_from_text, "string", texts) == list(
        map(naive_number, texts)
    )


def test_parses_date_strings(spark):
    valid_cases = {
        " 2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "02/29/2024": datetime(2024, 2, 29),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        "2023-02-29",
        "2024-3-1",
        "12/31/1677",
        "2262-01-01",
        "2024-01-01 24:00:00",
        "2024-01",
        "45292",
    ]
    assert_expression_results(
        spark,
        parsing.time_from_text,
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_serial_dates_are_truncated_toward_zero(spark):
    valid_cases = {
        45292.9: date(2024, 1, 1),
        -0.9: date(1899, 12, 30),
        -81081.9: date(1678, 1, 1),
        132219.9: date(2261, 12, 31),
    }
    assert_expression_results(
        spark,
        parsing.date_from_serial,
        "double",
        valid_cases | dict.fromkeys([-81082.0, 132220.0, nan, inf, 1e300]),
    )


def test_epoch_microsecond_conversion_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(9999, 12, 31, 1, 2, 3, 7),
    ]
    micros = [
        (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for timestamp in timestamps
    ]
    assert (
        evaluate(spark, parsing.micros_from_time, "timestamp_ntz", timestamps) == micros
    )
    assert evaluate(spark, parsing.time_from_micros, "bigint", micros) == timestamps


def test_time_zone_aware_timestamps_are_parsed_as_utc(spark):
    def parse_epoch_seconds(seconds):
        return parsing.parse_timestamp(F.timestamp_seconds(seconds), TimestampType())

    assert_expression_results(
        spark, parse_epoch_seconds, "bigint", {3600: datetime(1970, 1, 1, 1)}
    )


@pytest.mark.parametrize(
    "period, label",
    [
        ("day", lambda day: day),
        ("week", lambda day: day.isocalendar()[:2]),
        ("month", lambda day: (day.year, day.month)),
        ("quarter", lambda day: (day.year, (day.month - 1) // 3)),
        ("year", lambda day: day.year),
    ],
)
def test_end_of_period_before_and_after_unix_epoch(spark, period, label):
    days = [date(1968, 1, 1) + timedelta(days=n) for n in range(1500)]
    period_ends = {label(day): day for day in days}
    assert_expression_results(
        spark,
        lambda day: end_of_period(day, period),
        "date",
        {day: period_ends[label(day)] for day in days[:1000]},
    )


def test_model_name_preserves_unicode_letters(spark):
    def build_model_name(product):
        return model_name(
            product, F.lit("boosted"), F.expr("TIMESTAMP_NTZ '2025-03-09 02:30:00.9'")
        )

    assert_expression_results(
        spark,
        build_model_name,
        "string",
        {" Crème 5/ml ": "Crème_5_ml_boosted_20250309_023000"},
    )


def test_blend_gives_full_weight_to_only_non_null_forecast(spark):
    forecasts = make_df(
        spark,
        [(10.0, 20.0), (10.0, None), (None, 20.0), (None, None)],
        "boosted double, seasonal double",
    )
    assert_rows(
        forecasts.select(blend_forecasts(F.col("boosted"), F.col("seasonal"))),
        [(13.0,), (10.0,), (20.0,), (None,)],
    )


def test_error_metrics_returns_mae_and_rmse(spark):
    errors = make_df(spark, [(-1.0,), (0.0,), (-2.0,)], "error double")
    assert_rows(errors.agg(*error_metrics(F.col("error"))), [(1.0, (5 / 3) ** 0.5)])


def test_repeatable_mean_is_order_independent_and_handles_large_values(spark):
    forward_mean, reversed_mean = (
        evaluate(spark, repeatable_mean, "double", values)
        for values in ([0.1, 0.2, 0.3], [0.3, 0.2, 0.1])
    )
    assert forward_mean == reversed_mean
    assert evaluate(spark, repeatable_mean, "double", [1e30, 1.0]) == [5e29]
