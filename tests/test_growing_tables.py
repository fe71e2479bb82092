"""Tests for bucket splitting as stored tables grow, and Parquet page pruning in key lookups."""

import random
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from synweave.sources import stored
from synweave.sources.stored import KeyedTable, ResultStore
from tests.support import collect_sorted_rows

KEY_VALUE_SCHEMA = "key BIGINT, value STRING"


def make_key_value_rows(spark, num_rows):
    return spark.range(num_rows).selectExpr(
        "id AS key", "sha2(string(id), 256) AS value"
    )


def list_input_files(df, directory):
    return [
        Path(urlparse(path).path) for path in df.inputFiles() if str(directory) in path
    ]


@contextmanager
def track_bytes_read(spark):
    """Yield a function that returns the bytes read from files since entering the context."""

    def get_total_bytes_read():
        file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
        return sum(stats.getBytesRead() for stats in file_system.getAllStatistics())

    # Disable vectored reads because they bypass the Hadoop FileSystem counters.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    initial_bytes = get_total_bytes_read()
    try:
        yield lambda: get_total_bytes_read() - initial_bytes
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def test_lookup_reads_few_pages_per_key_in_10x_larger_table(
    spark, tmp_path, monkeypatch
):
    def measure_bytes_per_key(table, num_keys):
        with track_bytes_read(spark) as get_bytes_read:
            assert (
                len(table.read(matching=spark.range(num_keys).toDF("key")).collect())
                == num_keys
            )
            return get_bytes_read() / num_keys

    monkeypatch.setattr(stored, "BUCKET_BYTES", 8 << 20)
    small, large = (
        KeyedTable(spark, f"{tmp_path}/{n}", KEY_VALUE_SCHEMA, ["key"], buckets=8)
        for n in "ab"
    )
    small.commit(0, make_key_value_rows(spark, 300_000))
    large.commit(0, make_key_value_rows(spark, 3_000_000))
    assert (
        max(path.stat().st_size for path in list_input_files(large.read(), tmp_path))
        < 9 << 20
    )
    # Use a single-key baseline because multiple keys in a small table share pages and read-ahead.
    baseline = measure_bytes_per_key(small, 1)
    assert 0 < baseline < 500_000
    assert (
        max(measure_bytes_per_key(large, num_keys) for num_keys in (1, 10, 100))
        < 1.5 * baseline
    )


def test_skewed_key_is_not_rewritten_on_every_commit(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "BUCKET_BYTES", 20_000)
    schema = f"word STRING, {KEY_VALUE_SCHEMA}"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["word", "key"], ["word"], buckets=1
    )
    table.commit(0, make_key_value_rows(spark, 2000).withColumn("word", F.lit("hub")))
    for version in (1, 2):
        table.commit(
            version, frame([("hub", -version, ""), ("leaf", version, "")], schema)
        )
    assert [path.name[0] for path in tmp_path.glob("snapshots/[0-9]*")] == ["0"]
    for word, expected_count in (("hub", 2002), ("leaf", 2)):
        assert (
            table.read(matching=frame([(word,)], "word STRING")).count()
            == expected_count
        )


def test_crash_during_split_and_late_retry_lose_no_data(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "BUCKET_BYTES", 10_000)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=2)
    create_marker = stored.create_marker

    def fail_on_snapshot_marker(session, path):
        if "/snapshots/" in path:
            raise ConnectionError
        create_marker(session, path)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(stored, "create_marker", fail_on_snapshot_marker)
        table.commit(0, make_key_value_rows(spark, 1000))
    table.commit(1, frame([(7, "new")], KEY_VALUE_SCHEMA))
    table.commit(0, make_key_value_rows(spark, 1000))
    expected = dict(collect_sorted_rows(make_key_value_rows(spark, 1000))) | {7: "new"}
    assert sorted(collect_sorted_rows(table.read())) == sorted(expected.items())


def test_lookup_reads_files_without_slot_column(spark, frame, tmp_path):
    unsorted_df = frame(
        [(1, "old", 0, False, 0)],
        f"{KEY_VALUE_SCHEMA}, _version BIGINT, _deleted BOOLEAN, n INT",
    )
    change_store = ResultStore(spark, str(tmp_path / "changes"))
    change_store.save(
        "0", unsorted_df.withColumnRenamed("n", "bucket"), split_by="bucket"
    )
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], buckets=1)
    assert collect_sorted_rows(table.read(matching=frame([(1,)], "key BIGINT"))) == [
        (1, "old")
    ]


def test_large_initial_load_is_written_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "BUCKET_BYTES", 40_000)
    monkeypatch.setattr(stored, "BUCKET_ROWS", 1000)
    table = stored.KeyedTable(spark, str(tmp_path), "id BIGINT, n BIGINT", ["id"])
    table.fill(spark.range(15_000).selectExpr("id", "id AS n"), 15_000)
    table.commit(1, spark.range(14_990, 15_010).selectExpr("id", "-id AS n"))
    assert not (tmp_path / "snapshots").exists()
    assert collect_sorted_rows(table.read()) == [
        (n, n if n < 14_990 else -n) for n in range(15_010)
    ]
    matched_df = table.read(matching=spark.range(14_989, 14_991))
    assert collect_sorted_rows(matched_df) == [(14_989, 14_989), (14_990, -14_990)]
