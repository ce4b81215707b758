"""Tests that streaming jobs produce the same tables regardless of batch order and size, and recover on restart."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ordercast.queries import features_sql, streams, streams_sql
from ordercast.queries.catalog import table, table_path
from ordercast.sources.order_files import UPLOAD_SCHEMA
from ordercast.streaming import demand, monitoring, orders, runtime
from tests.support import assert_matches_sql, assert_rows, collect_sorted_rows


class StreamReplayHarness:
    """Replay each table as three randomly ordered files, failing the job once after a batch write and restarting it."""

    def __init__(self, spark, data, folder):
        self.spark = spark
        self.data = data
        self.folder = folder
        self.output = f"{folder}/job"

    def static(self, table_name):
        return table(self.spark, self.data, table_name)

    def stream(self, table_name, schema, copies=1):
        input_dir = Path(self.folder, table_name)
        if not input_dir.exists():
            input_dir.mkdir()
            arrow_table = pq.read_table(table_path(self.data, table_name))
            row_indices = list(range(len(arrow_table))) * copies
            random.Random(3).shuffle(row_indices)
            for part in range(3):
                pq.write_table(
                    arrow_table.take(row_indices[part::3]),
                    input_dir / f"{part}.parquet",
                )
        return runtime.read_stream(
            self.spark, str(input_dir), schema, files_per_batch=1
        )

    def run(self, module, start_job):
        def start_with_failure(stream, process_batch, *args, **kwargs):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError("stopped on purpose")

            return runtime.start(stream, process_then_fail, *args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patch.setattr(module, "start", start_with_failure)
            start_job().finish()
        return start_job().finish()


@pytest.fixture
def replay(spark, awkward_data, folder):
    return StreamReplayHarness(spark, awkward_data, folder)


def test_ingest_order_files(spark, small_data, folder):
    replay = StreamReplayHarness(spark, small_data, folder)
    uploads_df = replay.stream("po_files", UPLOAD_SCHEMA, copies=2)
    loaded_df = replay.run(
        orders, lambda: orders.ingest_order_files(uploads_df, replay.output)
    )
    assert_rows(
        loaded_df, collect_sorted_rows(streams.stream_order_files(spark, small_data))
    )
    row_counts = [
        spark.read.parquet(f"{replay.output}/{name}").count()
        for name in ("loaded", "refused")
    ]
    assert (
        sum(row_counts)
        == replay.static("po_files").select("file_name", "content").distinct().count()
    )


def test_scrub_orders(spark, replay):
    export_df = replay.stream("po_export", orders.EXPORT_SCHEMA)
    result_df = replay.run(
        orders, lambda: orders.scrub_orders(export_df, replay.output)
    )
    assert_matches_sql(result_df, replay.data, streams_sql.TRIAGED_EXPORT)
    assert_rows(
        spark.read.parquet(f"{replay.output}/quarantine").select("status").distinct(),
        [("no_date",), ("bad_date",)],
    )


def test_daily_demand(replay):
    lines_df = replay.stream("po_lines", orders.ORDER_LINE_SCHEMA)
    totals_df = replay.run(
        orders, lambda: orders.maintain_daily_demand(lines_df, replay.output)
    )
    assert_matches_sql(totals_df, replay.data, streams_sql.DAILY_TOTALS)
    state_df = (
        replay.spark.read.format("statestore")
        .option("operatorId", 1)
        .load(f"{replay.output}/_checkpoint")
    )
    assert {tuple(map(len, row["key"])) for row in state_df.collect()} == {(32,)}


def test_monthly_features(replay):
    lines_df = replay.stream("po_lines", orders.ORDER_LINE_SCHEMA)
    holidays_df = replay.static("public_holidays")
    features_df = replay.run(
        orders, lambda: orders.maintain_features(lines_df, holidays_df, replay.output)
    )
    assert_matches_sql(features_df, replay.data, features_sql.MONTHLY_FEATURES)


def test_outlier_alerts(replay):
    updates_df = replay.stream("demand_updates", demand.UPDATE_SCHEMA)
    history_df = replay.static("demand_records")
    alerts_df = replay.run(
        demand, lambda: demand.alert_on_outliers(updates_df, history_df, replay.output)
    )
    assert_matches_sql(alerts_df, replay.data, streams_sql.OUTLIER_ALERTS)


def test_latest_history(replay):
    records_df = replay.stream("demand_records", demand.RECORD_SCHEMA)
    latest_df = replay.run(
        demand, lambda: demand.maintain_recent_history(records_df, replay.output)
    )
    assert_matches_sql(latest_df, replay.data, streams_sql.LATEST_HISTORY)


@pytest.mark.parametrize("kept", ["products", "fences", "totals"])
def test_single_product_batch_reads_only_its_bucket(spark, small_data, tmp_path, kept):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "job")
    history_df = table(spark, small_data, "demand_records")
    holidays_df = table(spark, small_data, "public_holidays")
    table_name, product_col, start_job = {
        "products": (
            "demand_records",
            "product_id",
            lambda df: demand.maintain_recent_history(df, output_dir),
        ),
        "fences": (
            "demand_updates",
            "product_id",
            lambda df: demand.alert_on_outliers(df, history_df, output_dir),
        ),
        "totals": (
            "po_lines",
            "skuname",
            lambda df: orders.maintain_features(df, holidays_df, output_dir),
        ),
    }[kept]
    source_df = table(spark, small_data, table_name)

    def append_and_process(batch_df):
        batch_df.write.mode("append").parquet(input_dir)
        start_job(
            runtime.read_stream(spark, input_dir, source_df.schema)
        ).query.awaitTermination()

    append_and_process(source_df)
    single_row_df = source_df.dropna().limit(1)
    product_id = single_row_df.first()[product_col]
    files = Path(output_dir, kept).rglob("*.parquet")
    other_bucket_files = [
        file
        for file in files
        if product_id not in pq.read_table(file)["product_id"].to_pylist()
    ]
    assert other_bucket_files
    for file in other_bucket_files:
        # Deliberately corrupt the file so that reading any other bucket fails the batch.
        file.write_bytes(b"not Parquet")
    append_and_process(single_row_df)


def test_feed_health(replay):
    feed_df = replay.stream("demand_feed", monitoring.FEED_SCHEMA)
    health_df = replay.run(
        monitoring, lambda: monitoring.monitor_feed_health(feed_df, replay.output)
    )
    assert_matches_sql(health_df, replay.data, streams_sql.FEED_HEALTH)


def test_forecast_errors(replay):
    forecasts_df = replay.stream("model_forecasts", monitoring.FORECAST_SCHEMA)
    history_df = replay.stream("monthly_history", monitoring.HISTORY_SCHEMA)
    errors_df = replay.run(
        monitoring,
        lambda: monitoring.track_forecast_errors(
            forecasts_df, history_df, replay.output
        ),
    )
    assert_matches_sql(errors_df, replay.data, streams_sql.MONTHLY_FORECAST_ERRORS)


def test_running_job_processes_new_files_and_preserves_session_config(
    spark, small_data, tmp_path
):
    (tmp_path / "inbox").mkdir()
    original_conf = spark.conf.getAll
    feed_df = runtime.read_stream(
        spark, str(tmp_path / "inbox"), monitoring.FEED_SCHEMA
    )
    job = monitoring.monitor_feed_health(
        feed_df, str(tmp_path / "job"), interval="100 milliseconds"
    )
    try:
        assert job.read().count() == 0 and spark.conf.getAll == original_conf
        table(spark, small_data, "demand_feed").write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        job.query.processAllAvailable()
        assert_matches_sql(job.read(), small_data, streams_sql.FEED_HEALTH)
    finally:
        job.query.stop()


def test_large_backlog_increases_state_partitions(spark, folder):
    lines = [
        (f"order {n}", 45292.0, f"p{n % 2}", "s", "3", date(2024, 1, 1), "box")
        for n in range(10)
    ]
    spark.createDataFrame(lines * 2, orders.ORDER_LINE_SCHEMA).write.parquet(
        f"{folder}/inbox"
    )
    assert (
        runtime.backlog_bytes(spark, f"{folder}/inbox")
        > runtime.backlog_bytes(spark, f"{folder}/absent")
        == 0
    )
    lines_df = runtime.read_stream(spark, f"{folder}/inbox", orders.ORDER_LINE_SCHEMA)
    totals_df = orders.maintain_daily_demand(
        lines_df, f"{folder}/job", backlog=9 * runtime.BACKLOG_BYTES_PER_TASK
    ).finish()
    assert_rows(
        totals_df, [(product, date(2024, 1, 1), 15.0, 5) for product in ("p0", "p1")]
    )
    assert len(list(Path(folder, "job/_checkpoint/state/0").glob("[0-9]*"))) == 16
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
