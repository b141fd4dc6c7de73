"""Large tables are dealt to more tasks than the session's settings say, with the same results.

The orders are made up for the test; "large" is turned down to ten rows a task.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.functions import tasks
from orderflow.layouts import V2
from orderflow.operators.cube import sales_cube
from orderflow.plans import refresh

ROWS = 200


@pytest.fixture()
def rows(spark, monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 10)
    order = F.col("id") % 150
    return spark.range(ROWS).select(
        order.alias("order_id"), F.format_string("K%d", order % 7).alias("client_id"), F.lit("X1").alias("product_id"),
        F.lit("Fan").alias("product_name"), F.lit(1).alias("quantity"), F.lit(2.0).alias("unit_price"),
        F.col("id").cast("double").alias("total_amount"), F.lit("2026-01-10").alias("order_date"), F.lit("Pending").alias("status"),
        F.timestamp_seconds("id").alias("arrived_at"), F.lit(1).cast("long").alias("file_id"), F.col("id").cast("int").alias("line_no"))


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


LAST = {k: float(k + 150 if k < 50 else k) for k in range(150)}


def test_sales_cube(rows, capsys):
    cube = sales_cube(rows)
    assert f", {4 * ROWS // 10})" in _plan(cube, capsys)
    found = {r["level"]: r for r in cube.collect()}
    assert len(found) == 8 and all((r["revenue"], r["units"], r["order_count"], r["clients"]) == (19900.0, ROWS, ROWS, 7) for r in found.values())


def test_refresh_of_many_orders(spark, rows, monkeypatch):
    monkeypatch.setattr(refresh, "ROWS_PER_TASK", 10)
    stored = refresh.StoredOrders(os.path.join(tempfile.mkdtemp(prefix="orderflow-refresh-"), "orders"), V2)
    stored.merge(rows.filter("line_no < 100"))
    stored.merge(rows.filter("line_no >= 100"))
    after = stored.read(spark)
    assert {r["order_id"]: r["total_amount"] for r in after.collect()} == LAST
    assert len(after.inputFiles()) > int(spark.conf.get("spark.sql.shuffle.partitions"))
