"""Live reports over a folder of typed Parquet files, run twice from one checkpoint.

The rows are made up for the test: repeated order ids across files, a null
id, a NaN amount, a refund, and order days that arrive late.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.layouts import V2, with_arrival_time
from orderflow.sources.streams import stream_archive
from orderflow.streaming import live
from orderflow.streaming.queries import no_listing_tasks

FILES = {
    # file_id: (arrived_at, rows of (order_id, client, product, qty, price, amount, date, status))
    1: (dt.datetime(2026, 1, 1, 8), [(1, "K1", "X1", 2, 5.0, 10.0, "2026-01-10", "Completed"),
                                     (2, "K2", "X2", 1, 7.5, 7.5, "2026-01-11", "Pending"),
                                     (1, "K1", "X1", 3, 5.0, 15.0, "2026-01-10", "Cancelled")]),
    2: (dt.datetime(2026, 1, 2, 8), [(3, "K1", "X2", 1, 7.5, float("nan"), "2026-01-20", "Completed"),
                                     (None, "K3", "X1", 1, 5.0, 5.0, "2026-01-20", "Completed")]),
    3: (dt.datetime(2026, 1, 3, 8), [(2, "K2", "X2", 2, 7.5, -15.0, "2026-01-12", "Completed"),
                                     (4, "K3", "X3", 1, 9.0, 9.0, "2026-01-18", "Pending"),
                                     (5, "K4", "X3", 1, 9.0, 9.0, "bad date", "Pending")]),
}


def _rows(file_id):
    return [(*r[:2], r[2], f"name-{r[2]}", *r[3:], file_id, i + 2, FILES[file_id][0])
            for i, r in enumerate(FILES[file_id][1])]


@pytest.fixture()
def setup(spark):
    work = tempfile.mkdtemp(prefix="orderflow-live-")
    incoming = os.path.join(work, "incoming")
    everything = spark.createDataFrame([r for fid in FILES for r in _rows(fid)], with_arrival_time(V2))
    return work, incoming, everything


def _stage(spark, incoming, file_id):
    path = os.path.join(incoming, f"{file_id:04d}.parquet")
    spark.createDataFrame(_rows(file_id), with_arrival_time(V2)).coalesce(1).write.parquet(path)
    stamp = 1_700_000_000 + 10 * file_id
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (stamp, stamp))


def _run_in_two_parts(spark, report, incoming, out, first, second, per_trigger=1):
    for ids in (first, second):
        for fid in ids:
            _stage(spark, incoming, fid)
        report.run(stream_archive(spark, incoming + "/*", V2, per_trigger), out, {"availableNow": True}, 2)
    return report.result(spark, out, with_arrival_time(V2))


def _canon(df):
    out = []
    for r in df.collect():
        out.append(tuple("nan" if isinstance(v, float) and math.isnan(v) else
                         (round(v, 9) if isinstance(v, float) else v) for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_watermark_drops_late_days(spark, setup):
    work, incoming, everything = setup
    got = _run_in_two_parts(spark, live.daily_sales_watermarked(V2), incoming, os.path.join(work, "out"),
                            [1, 2], [3])
    # File 3 comes after days up to 2026-01-20, so its watermark is 2026-01-17:
    # 2026-01-12 is late and dropped, 2026-01-18 is kept.
    days = {r["order_day"]: r for r in got.collect()}
    assert sorted(days) == [dt.date(2026, 1, d) for d in (10, 11, 18, 20)]
    assert days[dt.date(2026, 1, 11)]["revenue"] == 7.5
    assert math.isnan(days[dt.date(2026, 1, 20)]["revenue"])
    assert days[dt.date(2026, 1, 10)]["order_count"] == 2


def test_each_file_has_its_own_watermark_in_a_shared_batch(spark, setup):
    work, incoming, _ = setup
    got = _run_in_two_parts(spark, live.daily_sales_watermarked(V2), incoming, os.path.join(work, "out"),
                            [1, 2, 3], [], per_trigger=3)
    assert sorted(r["order_day"] for r in got.collect()) == [dt.date(2026, 1, d) for d in (10, 11, 18, 20)]


def test_few_tasks_list_the_files_of_a_batch(spark, setup, monkeypatch):
    work, incoming, everything = setup
    spark.range(0, 70, 1, 70).crossJoin(F.broadcast(everything)).drop("id").write.parquet(incoming)
    report, started = live.high_value_feed(V2, 8), []
    start = report.start
    monkeypatch.setattr(report, "start", lambda *args: started.append(start(*args)) or started[0])
    report.run(stream_archive(spark, incoming, V2, 70), os.path.join(work, "out"), {"availableNow": True}, 2)
    status = spark.sparkContext.statusTracker()
    jobs = [status.getJobInfo(j) for j in status.getJobIdsForGroup(str(started[0].runId))]
    assert jobs and max(status.getStageInfo(s).numTasks for j in jobs for s in j.stageIds) <= 32


def test_per_file_increments(spark, setup):
    work, incoming, everything = setup
    report = live.per_file_increments(V2)
    got = _run_in_two_parts(spark, report, incoming, os.path.join(work, "out"), [1, 2], [3], per_trigger=2)
    by_file = {r["file_id"]: r for r in got.collect()}
    assert {f: r["row_count"] for f, r in by_file.items()} == {1: 3, 2: 2, 3: 3}
    assert by_file[2]["order_count"] == 1 and math.isnan(by_file[2]["revenue"])
    assert by_file[3]["revenue"] == pytest.approx(3.0)
    assert got.agg(F.sum("row_count")).first()[0] == everything.count()


def test_no_job_looks_up_the_files_of_a_batch(spark, tmp_path):
    incoming = str(tmp_path / "incoming")
    # Made up for the test: more small files than Spark looks up without a job by default.
    rows = spark.range(40).select(F.lit(200.0).alias("total_amount"), F.col("id").alias("order_id"))
    empty = spark.createDataFrame([], with_arrival_time(V2))
    empty.unionByName(rows, allowMissingColumns=True).repartition(40, "order_id").write.option("maxRecordsPerFile", 1).parquet(incoming)
    with no_listing_tasks(spark):
        query = live.high_value_feed(V2).start(stream_archive(spark, incoming, V2), str(tmp_path / "out"), {"availableNow": True})
        query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) == 40
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 1


def test_current_orders_need_no_state(spark, setup):
    work, incoming, _ = setup
    _run_in_two_parts(spark, live.current_orders(V2), incoming, os.path.join(work, "out"), [1, 2], [3])
    assert not os.path.exists(os.path.join(work, "out", "checkpoint", "state"))


def test_seen_orders_are_kept_on_disk(spark, setup):
    work, incoming, _ = setup
    _stage(spark, incoming, 1)
    query = live.first_arrivals(V2).start(stream_archive(spark, incoming + "/*", V2), os.path.join(work, "out"), {"availableNow": True}, 2)
    query.awaitTermination()
    assert any(name.startswith("rocksdb") for p in query.recentProgress for op in p["stateOperators"] for name in op["customMetrics"])
