"""Live running when files, names or reports misbehave.  All rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderflow.functions.aggregates import exact_mean, exact_sum
from orderflow.layouts import V2
from orderflow.streaming.app import OrdersApp, ReportFailed
from orderflow.streaming.ingest import ingested, start_ingest

ONCE = {"availableNow": True}


def put(folder, name, *orders):
    folder.mkdir(exist_ok=True)
    rows = [f"{o},C1,P1,Lamp,1,10.0,10.0,2026-01-02,Completed" for o in orders]
    (folder / name).write_text("\n".join([V2.header, *rows]) + "\n")


def registered(spark, *names):
    rows = spark.createDataFrame([(i, "landing2", n) for i, n in enumerate(names)],
                                 "file_id long, folder string, file_name string")
    return rows.withColumn("arrived_at", F.timestamp_seconds("file_id"))


def test_ingest_keeps_late_registered_files_and_odd_names(spark, tmp_path):
    landing, table, checkpoint = tmp_path / "landing2", str(tmp_path / "table"), str(tmp_path / "checkpoint")
    run = lambda: start_ingest(spark, str(landing), V2, table, checkpoint, ONCE).awaitTermination()
    put(landing, "a.csv", 1, 2)
    put(landing, "b c.csv", 3)
    put(landing, "d+e%.csv", 4)
    run()
    early = ingested(spark, table, V2, registered(spark, "a.csv")).collect()
    assert sorted((r.order_id, r.file_id, r.line_no) for r in early if r.file_id is not None) == [(1, 0, 2), (2, 0, 3)]
    put(landing, "f.csv", 5)
    run()
    rows = ingested(spark, table, V2, registered(spark, "a.csv", "b c.csv", "d+e%.csv", "f.csv")).collect()
    assert sorted((r.order_id, r.file_id) for r in rows) == [(1, 0), (2, 0), (3, 1), (4, 2), (5, 3)]


@pytest.mark.parametrize("failing", ["total_sales_v2", "sales_by_client_v2", "top_products_v2"])
@pytest.mark.parametrize("batch", [0, 1])
def test_any_failing_report_stops_the_rest(spark, tmp_path, failing, batch):
    def fail(batch_id):
        if batch_id == batch:
            raise RuntimeError("made up for the test")

    for i in range(3):
        put(tmp_path / "landing2", f"{i}.csv", i)
    app = OrdersApp(spark, 2, str(tmp_path / "landing2"), str(tmp_path / "out"), max_files_per_trigger=1,
                    before_write={failing: fail}, state_partitions=2)
    with pytest.raises(ReportFailed) as failure:
        app.run_available()
    assert failure.value.report == failing
    assert not [n for n, q in app.queries.items() if q.isActive]


def test_sums_keep_small_and_large_amounts(spark):
    total = lambda *values: spark.createDataFrame([(v,) for v in values], "x double").select(
        exact_sum("x").alias("s"), exact_mean("x").alias("m")).first()
    assert total(1e-12, 2e-12).s == pytest.approx(3e-12, rel=1e-9)
    assert total(3e15, 0.25).s == 3e15 + 0.25
    assert total(0.1, 0.2, -0.3).s == 0.0
    assert total(None, 4.0).m == 4.0


def test_several_tasks_number_the_lines_of_one_file(spark, tmp_path):
    landing, table = tmp_path / "landing2", str(tmp_path / "table")
    put(landing, "large.csv", *range(3000))
    put(landing, "small.csv", 9000)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        start_ingest(spark, str(landing), V2, table, str(tmp_path / "checkpoint"), ONCE).awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    rows = ingested(spark, table, V2, registered(spark, "large.csv", "small.csv")).collect()
    assert sorted((r.file_id, r.line_no, r.order_id) for r in rows) == [*((0, i + 2, i) for i in range(3000)), (1, 2, 9000)]
