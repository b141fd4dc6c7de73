"""Durable sinks and merges: replays, unfinished writes, keyed tables, idempotent upserts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from orderflow.plans.tables import ReplacedTable
from orderflow.streaming.sinks import BatchLog, KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or "", r[1]))


def test_latest_snapshot_and_replay(spark):
    log = BatchLog(tempfile.mkdtemp(prefix="orderflow-log-"))
    assert log.latest_snapshot(spark, SCHEMA).count() == 0
    log.write(_df(spark, [("a", 1)]), 0)
    log.write(_df(spark, [("a", 2), ("b", 1)]), 1)
    assert _sorted(log.latest_snapshot(spark, SCHEMA)) == [("a", 2), ("b", 1)]
    # A replay of batch 1 (after a failure) writes a new attempt; the newer one is read.
    log.write(_df(spark, [("a", 3), ("b", 1)]), 1)
    assert _sorted(log.latest_snapshot(spark, SCHEMA)) == [("a", 3), ("b", 1)]
    assert [b for b, _ in log.committed(spark)] == [0, 1]


def test_unfinished_write_is_invisible(spark):
    base = tempfile.mkdtemp(prefix="orderflow-log-")
    log = BatchLog(base)
    log.write(_df(spark, [("a", 1)]), 0)
    # Data of a batch whose manifest entry never got written (the writer died).
    _df(spark, [("x", 9)]).write.parquet(os.path.join(base, "batches", "batch-000000000001-dead"))
    assert _sorted(log.latest_snapshot(spark, SCHEMA)) == [("a", 1)]


def test_keyed_table_takes_newest_change_per_key(spark):
    table = KeyedTable(tempfile.mkdtemp(prefix="orderflow-keyed-"), ["k"])
    table.write_changes(_df(spark, [("a", 1), ("b", 1), (None, 5)]), 0)
    table.write_changes(_df(spark, [("a", 2)]), 1)
    table.write_changes(_df(spark, [(None, 6)]), 2)
    # An attempt that never reached the manifest is ignored.
    _df(spark, [("a", 99)]).write.parquet(os.path.join(table.log.path, "batches", "batch-000000000003-dead"))
    assert _sorted(table.current(spark, SCHEMA)) == [("a", 2), ("b", 1), (None, 6)]


def test_replaced_table_keeps_old_version_when_a_rewrite_fails(spark):
    table = ReplacedTable(tempfile.mkdtemp(prefix="orderflow-table-"))
    table.replace(_df(spark, [("a", 1)]))
    broken = spark.createDataFrame([("b", "x")], "k string, v string").selectExpr(
        "k", "CAST(assert_true(v = 'never', 'made-up write failure') AS BIGINT) AS v")
    with pytest.raises(Exception):
        table.replace(broken)
    assert _sorted(table.read(spark, SCHEMA)) == [("a", 1)]
    table.replace(_df(spark, [("c", 3)]))
    assert _sorted(table.read(spark, SCHEMA)) == [("c", 3)]


def test_reading_a_keyed_table_touches_only_its_newest_copy_and_later_batches(spark):
    table = KeyedTable(tempfile.mkdtemp(prefix="orderflow-keyed-"), ["k"], merge_every=4)
    for batch in range(11):
        table.write_changes(_df(spark, [("a", batch), (f"k{batch % 3}", batch)]), batch)
    table.write_changes(_df(spark, [("a", 100), ("k1", 10)]), 10)  # the last batch again, after a failure
    current = table.current(spark, SCHEMA)
    assert _sorted(current) == [("a", 100), ("k0", 9), ("k1", 10), ("k2", 8)]
    touched = {path.rsplit("/", 2)[-2][:18] for path in current.inputFiles()}
    assert touched == {"batch-000000000007", *(f"batch-{i:012d}" for i in (8, 9, 10))}


def test_rows_of_a_batch_are_not_gathered_in_one_task(spark, capsys):
    table = KeyedTable(tempfile.mkdtemp(prefix="orderflow-keyed-"), ["k"])
    table.write_changes(_df(spark, [("a", 1), ("b", 1)]), 0)
    capsys.readouterr()
    table.current(spark, SCHEMA).explain()
    assert "hashpartitioning(folder_name" not in capsys.readouterr().out


def test_keyed_table_keeps_the_highest_version(spark):
    table = KeyedTable(tempfile.mkdtemp(prefix="orderflow-keyed-"), ["k"], version=["v"])
    table.write_changes(_df(spark, [("a", 7), ("b", 1)]), 0)
    table.write_changes(_df(spark, [("a", 2), ("b", 3)]), 1)
    assert _sorted(table.current(spark, SCHEMA)) == [("a", 7), ("b", 3)]


def test_finished_batch_is_recorded_without_a_python_worker(spark, capsys):
    log = BatchLog(tempfile.mkdtemp(prefix="orderflow-log-"))
    before = dt.datetime.now(dt.timezone.utc)
    folder = log.write(_df(spark, [("a", 1)]), 7)
    entry = spark.read.parquet(log.manifest).select("batch_id", "folder", "merged", F.col("written_at").cast("double")).first()
    assert tuple(entry)[:3] == (7, folder, False)
    assert before.timestamp() - 1e-3 <= entry["written_at"] <= dt.datetime.now(dt.timezone.utc).timestamp() + 1e-3
    capsys.readouterr()
    log._entry(spark, 7, folder, False).explain()
    assert "ExistingRDD" not in capsys.readouterr().out
