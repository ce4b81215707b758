"""Tests for keyed tables, the feature store, model tables and file I/O."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ordercast.errors import SchemaError, UnsafeOutputError
from ordercast.plans.tracking import log_metrics
from ordercast.queries.catalog import table
from ordercast.sources import keyed_table
from ordercast.sources.by_suffix import CSV_MULTILINE, read_table
from ordercast.sources.keyed_table import KeyedTable
from ordercast.sources.model_store import ModelRegistry, ModelStore
from ordercast.sources.tables import read_csv, save_csv, save_parquet
from ordercast.streaming.demand import RECORD_SCHEMA
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows, make_df

KEY_VALUE_SCHEMA = "key string, value int"


def make_keyed_table(spark, path, *rows, **options):
    kv_table = KeyedTable.open_or_create(
        spark, path, make_df(spark, [], KEY_VALUE_SCHEMA).schema, ["key"], **options
    )
    if rows:
        kv_table.insert(make_df(spark, rows, KEY_VALUE_SCHEMA))
    return kv_table


def make_models_df(spark, *rows):
    schema = "model_id bigint, run_id bigint, product_id string, trained_at timestamp_ntz, model_version int"
    constants = {
        "subset": F.lit("cleaned"),
        "model_type": F.lit("boosted"),
        "payload": F.lit(b"made up"),
    }
    return (
        make_df(spark, rows, schema)
        .withColumns(constants)
        .withColumn("metrics", F.struct(F.lit(1.0).alias("mae")))
    )


def test_upsert_overwrites_matching_keys_and_preserves_earlier_snapshot(spark, folder):
    kv_table = make_keyed_table(spark, folder, ("a", 9), ("b", 9))
    snapshot_df = kv_table.read()
    kv_table.upsert(make_df(spark, [("b", 1), ("c", None)], KEY_VALUE_SCHEMA))
    assert_rows(
        KeyedTable.open(spark, folder).read(), [("a", 9), ("b", 1), ("c", None)]
    )
    assert_rows(snapshot_df, [("a", 9), ("b", 9)])


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, folder):
    kv_table = make_keyed_table(spark, folder, ("a", 1))
    failing_df = spark.range(0, 4, 1, 4).select(
        F.col("id").cast("string").alias("key"),
        (6 / F.col("id")).cast("int").alias("value"),
    )
    with pytest.raises(PySparkException):
        kv_table.upsert(failing_df, unique=True)
    writer_without_marker = make_df(spark, [("a", 2)], KEY_VALUE_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{folder}/writes-000005-000005")
    assert_rows(kv_table.read(), [("a", 1)])
    kv_table.upsert(make_df(spark, [("b", 3)], KEY_VALUE_SCHEMA))
    assert_rows(kv_table.read(), [("a", 1), ("b", 3)])


def test_small_upserts_are_compacted_without_full_rewrite(spark, folder, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_FOLDERS", 2)
    expected = {str(n): n for n in range(20_000)}
    kv_table = make_keyed_table(spark, folder, *expected.items())
    for step in range(6):
        changes = {str(step): -1, "7": -step}
        kv_table.upsert(make_df(spark, changes.items(), KEY_VALUE_SCHEMA))
        expected |= changes
    assert_rows(kv_table.read(), expected.items())
    assert kv_table.superseded() and not any(
        path.endswith("000000-000000") for path in kv_table.superseded()
    )

    kv_table.compact()
    assert "Join" not in get_physical_plan(kv_table.read())
    assert_rows(kv_table.read(), expected.items())
    assert all(Path(path).exists() for path in kv_table.superseded())


def test_table_definition_is_enforced(spark, folder):
    kv_table = make_keyed_table(spark, folder, ("a", 1), insert_only=True)
    kv_table.insert(make_df(spark, [("a", 2), ("b", 2)], KEY_VALUE_SCHEMA))
    assert_rows(kv_table.read(), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="never replaces"):
        kv_table.upsert(kv_table.read())
    with pytest.raises(SchemaError, match="already holds"):
        make_keyed_table(spark, folder, precedence=["value"])
    with pytest.raises(SchemaError, match="value"):
        kv_table.insert(kv_table.read().drop("value"))


def test_save_parquet_rejects_unsafe_overwrites(spark, tmp_path):
    saved_df = save_parquet(spark.range(3), str(tmp_path / "an output"))
    (tmp_path / "notes.txt").write_text("keep me")
    (tmp_path / "archive" / "year=2024").mkdir(parents=True)
    for path in (
        tmp_path,
        tmp_path / "notes.txt",
        tmp_path / "archive",
        tmp_path / "an output",
    ):
        with pytest.raises(UnsafeOutputError):
            save_parquet(saved_df, str(path))
    assert saved_df.count() == 3 and (tmp_path / "notes.txt").read_text() == "keep me"


def test_csv_round_trip_preserves_strings(spark, folder):
    values = [
        None,
        "",
        " a ",
        "a\r\nb",
        "a\rb",
        "a\nb",
        '"',
        '""',
        "\\",
        'a\\"b',
        "#x",
        ",",
        "\\N",
        "null",
        "\U0001f600",
    ]
    rows = [(value, index, value) for index, value in enumerate(values)]
    assert_rows(
        save_csv(make_df(spark, rows, "first string, number int, last string"), folder),
        rows,
    )


def test_read_csv_handles_crlf_and_bom(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("a,b\r\n1,\r\n".encode("utf-8-sig"))
    assert read_csv(spark, str(tmp_path / "a.csv")).first().asDict() == {
        "a": "1",
        "b": None,
    }


def test_model_save_is_idempotent_and_keeps_models_with_colliding_names(spark, folder):
    models_df = make_models_df(
        spark,
        (1, 1, "a/b", datetime(2025, 1, 2), None),
        (2, 1, "a.b", datetime(2025, 1, 2), None),
    )
    store = ModelStore(spark, folder)
    for _ in range(2):
        store.save(models_df)
    name = "a_b_boosted_20250102_000000"
    assert_rows(
        store.inventory().select("model_id", "model_name", "n_same_name"),
        [(1, name, 2), (2, name, 2)],
    )
    assert list(Path(folder).glob("*/subset=cleaned"))


def test_model_registration_is_idempotent(spark, folder):
    models_df = make_models_df(
        spark,
        *(
            (n, 1, "a", datetime(2025, 1, 9 - n), 4 if n == 1 else None)
            for n in range(1, 5)
        ),
    )
    registry = ModelRegistry.open_or_create(folder, like=models_df)
    registry.adopt(models_df.filter("model_id = 1"))
    registry.register(models_df.filter("model_id <= 3"))
    for _ in range(2):
        registry.register(models_df)
    versions_df = (
        ModelRegistry.open(spark, folder)
        .read()
        .select("model_id", "model_version", "is_new", "is_latest")
    )
    assert_rows(
        versions_df,
        [
            (1, 4, False, False),
            (3, 5, True, False),
            (2, 6, True, False),
            (4, 7, True, True),
        ],
    )


def test_relogging_run_overwrites_only_its_rows(spark, folder):
    now = datetime(2025, 1, 1)
    log_metrics(
        make_models_df(
            spark,
            (1, 1, "a", now, None),
            (2, 2, "a", now, None),
            (3, 2, "b", now, None),
        ),
        folder,
    )
    metrics_df = log_metrics(make_models_df(spark, (4, 2, "b", now, None)), folder)
    assert_rows(metrics_df.select("model_id", "run_id", "step"), [(1, 1, 0), (4, 2, 0)])


def test_relogging_run_without_metrics_deletes_its_rows(spark, small_data, folder):
    models_df = table(spark, small_data, "model_log")
    metrics_df = log_metrics(models_df, folder)
    run_filter = F.col("run_id") == metrics_df.first()["run_id"]
    other_run_rows = collect_sorted_rows(metrics_df.filter(~run_filter))
    empty_metrics = F.struct(
        F.lit(float("nan")).alias("mae"), F.lit(None).cast("double").alias("rmse")
    )
    assert (
        other_run_rows
        and collect_sorted_rows(
            log_metrics(
                models_df.filter(run_filter).withColumn("metrics", empty_metrics),
                folder,
            )
        )
        == other_run_rows
    )


def test_csv_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "large.csv").write_text("a,b\n" + '"x,""y""",\n' * 5000)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    session.conf.set(CSV_MULTILINE, "false")
    df = read_table(session, str(tmp_path / "large.csv"))
    assert (
        df.rdd.getNumPartitions() > 3
        and collect_sorted_rows(df) == [('x,"y"', None)] * 5000
    )
