"""Tests for row counts collected as observed metrics."""

from pyspark.sql import functions as F

from ordercast import counters


def test_counts_are_available_after_action(spark):
    observed_df, counts = counters.observe_counts(
        spark.range(10), large=F.col("id") > 6
    )
    observed_df.collect()
    assert (counts["rows"], counts["large"]) == (10, 3)


def test_missing_counts_time_out_and_default_to_zero(spark, monkeypatch, caplog):
    monkeypatch.setattr(counters, "WAIT_SECONDS", 0.05)
    _, counts = counters.observe_counts(spark.range(10))
    assert counts["rows"] == 0 and "did not arrive" in caplog.text
