"""Hand-written order files through the CSV readers, the reports and the live app.

The rows are made up for the test: an amount of exactly 100, one just above, a
bare inch quote and the same value quoted with a doubled quote, a repeated
order, null ids and amounts, a bad quantity, a refund, a non-ISO date, a
lower-case status and a short row.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderflow.layouts import V1, V2, layout_for
from orderflow.operators import reports as R
from orderflow.sources.csv_files import SPARK_DEFAULT_ESCAPE, read_order_csv
from orderflow.sources.landing import parse_lines
from orderflow.streaming.app import OrdersApp, ReportFailed

A_CSV = """order_id,client_id,product_id,product_name,quantity,unit_price,total_amount,order_date,status
1,K1,X1,Kettle,2,50.00,100.00,2026-03-01,Completed
2,K2,X2,Pipe 3",1,100.01,100.01,2026-03-01,Pending
3,K1,X3,Anvil,2,125.00,250.00,2026-03-02,Cancelled
,K3,X1,Kettle,1,40.00,40.00,2026-03-02,Completed
"""

B_CSV = """order_id,client_id,product_id,product_name,quantity,unit_price,total_amount,order_date,status
2,K2,X2,"Pipe 3\"\"",1,100.01,100.01,2026-03-01,Pending
5,,X3,Anvil,two,125.00,,2026-03-03,Completed
6,K3,X4,Rope,1,20.00,-20.00,03/04/2026,completed
7,K4,X4,Rope
"""

V1_CSV = """order_id,client_id,client_name,product,quantity,price,order_date,status,total
1,K1,Ann,Kettle,2,50.00,2026-03-01,Completed,100.00
"""


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


@pytest.fixture()
def folder():
    d = tempfile.mkdtemp(prefix="orderflow-fixture-")
    _write(d, "a.csv", A_CSV)
    _write(d, "b.csv", B_CSV)
    return d


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
    return a == b


def _same(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)


def _check_reports(df):
    assert df.count() == 8
    _same(_rows(R.total_sales(df, V2)), [(570.02, 7, 570.02 / 6)])
    _same(_rows(R.sales_by_product(df, V2)),
          [("X3", "Anvil", 250.0, 2, 2, 125.0), ("X2", 'Pipe 3"', 200.02, 2, 2, 100.01),
           ("X1", "Kettle", 140.0, 3, 1, 45.0), ("X4", "Rope", -20.0, 1, 2, 20.0)])
    _same(_rows(R.sales_by_client(df, V2)),
          [("K1", 350.0, 2, 175.0), ("K2", 200.02, 2, 100.01), ("K3", 20.0, 1, 10.0),
           (None, None, 1, None), ("K4", None, 1, None)])
    status = sorted(_rows(R.orders_by_status(df, V2)), key=lambda r: (r[0] is None, r[0] or ""))
    _same(status, [("Cancelled", 1, 250.0), ("Completed", 2, 140.0), ("Pending", 2, 200.02),
                   ("completed", 1, -20.0), (None, 1, None)])
    assert sorted(r[0] for r in _rows(R.high_value_orders(df, V2))) == [2, 2, 3]
    _same(_rows(R.top_products(df, V2)),
          [("X1", "Kettle", 3), ("X2", 'Pipe 3"', 2), ("X3", "Anvil", 2), ("X4", "Rope", 1)])


def test_csv_reader_reports(spark, folder):
    _check_reports(read_order_csv(spark, folder, V2))


def test_line_parser_reports(spark):
    # The same two files as numbered lines, as kept in the landing line table.
    lines = [(fid, i + 1, t) for fid, text in ((1, A_CSV), (2, B_CSV))
             for i, t in enumerate(text.rstrip("\n").split("\n"))]
    df = spark.createDataFrame(lines, "file_id long, line_no int, text string")
    _check_reports(parse_lines(df, V2).drop("file_id", "line_no"))


def test_first_file_alone(spark, folder):
    df = read_order_csv(spark, os.path.join(folder, "a.csv"), V2)
    _same(_rows(R.total_sales(df, V2)), [(490.01, 3, 122.5025)])


def test_spark_default_escape_splits_product(spark, folder):
    df = read_order_csv(spark, folder, V2, escape=SPARK_DEFAULT_ESCAPE)
    x2 = df.filter(F.col("product_id") == "X2").select("product_name").distinct().count()
    assert x2 == 2


def test_empty_folder_and_header_only(spark):
    empty = tempfile.mkdtemp(prefix="orderflow-empty-")
    assert read_order_csv(spark, empty, V2).count() == 0
    _write(empty, "h.csv", A_CSV.split("\n")[0] + "\n")
    _same(_rows(R.total_sales(read_order_csv(spark, empty, V2), V2)), [(None, 0, None)])


def test_wrong_layout_fails_when_header_is_checked(spark):
    d = tempfile.mkdtemp(prefix="orderflow-v1-")
    _write(d, "v1.csv", V1_CSV)
    with pytest.raises(Exception):
        read_order_csv(spark, d, V2, require_header=True).collect()
    # Unchecked, the V1 file loads by position: the price lands in unit_price.
    assert read_order_csv(spark, d, V2).first()["product_name"] == "Kettle"


def test_unknown_layout_rejected():
    assert layout_for(1) is V1 and layout_for("v2") is V2
    with pytest.raises(ValueError):
        layout_for(3)


def test_app_restart_counts_each_file_once(spark):
    landing = tempfile.mkdtemp(prefix="orderflow-landing-")
    out = tempfile.mkdtemp(prefix="orderflow-app-")
    _write(landing, "a.csv", A_CSV)
    OrdersApp(spark, 2, landing, out).run_available()
    _write(landing, "b.csv", B_CSV)
    _write(landing, "_hidden.csv", B_CSV)
    app = OrdersApp(spark, 2, landing, out)
    app.run_available()
    _same(_rows(app.result("total_sales_v2")), [(570.02, 7, 570.02 / 6)])
    assert app.result("raw_orders_v2").count() == 8
    assert sorted(r[0] for r in _rows(app.result("high_value_orders_v2"))) == [2, 2, 3]
    _same(_rows(app.result("sales_by_client_v2"))[:2], [("K1", 350.0, 2, 175.0), ("K2", 200.02, 2, 100.01)])


def test_app_stops_all_queries_when_one_fails(spark):
    landing = tempfile.mkdtemp(prefix="orderflow-landing-")
    out = tempfile.mkdtemp(prefix="orderflow-app-")
    _write(landing, "a.csv", A_CSV)

    def fail(batch_id):
        raise RuntimeError("made-up sink failure")

    app = OrdersApp(spark, 2, landing, out, before_write={"orders_by_status_v2": fail})
    with pytest.raises(ReportFailed) as info:
        app.run_available()
    assert info.value.report == "orders_by_status_v2"
    assert not any(q.isActive for q in app.queries.values())
    again = OrdersApp(spark, 2, landing, out)
    again.run_available()
    assert again.result("orders_by_status_v2").count() == 3
    _same(_rows(again.result("total_sales_v2")), [(490.01, 3, 122.5025)])


def test_app_console_mode_runs(spark, capsys):
    landing = tempfile.mkdtemp(prefix="orderflow-landing-")
    out = tempfile.mkdtemp(prefix="orderflow-app-")
    _write(landing, "a.csv", A_CSV)
    app = OrdersApp(spark, 2, landing, out, console=True)
    app.run_available()
    assert set(app.queries) == set(R.report_names(V2))
    assert not any(q.isActive for q in app.queries.values())


def test_app_shared_parse_matches(spark):
    landing = tempfile.mkdtemp(prefix="orderflow-landing-")
    out = tempfile.mkdtemp(prefix="orderflow-app-")
    _write(landing, "a.csv", A_CSV)
    OrdersApp(spark, 2, landing, out, shared_parse=True).run_available()
    _write(landing, "b.csv", B_CSV)
    app = OrdersApp(spark, 2, landing, out, shared_parse=True)
    app.run_available()
    assert app.parse_name in app.queries
    _same(_rows(app.result("total_sales_v2")), [(570.02, 7, 570.02 / 6)])
    assert app.result("raw_orders_v2").count() == 8
    _same(_rows(app.result("top_products_v2")),
          [("X1", "Kettle", 3), ("X2", 'Pipe 3"', 2), ("X3", "Anvil", 2), ("X4", "Rope", 1)])


def test_missing_folder_fails_at_once(spark):
    from orderflow.sources.csv_files import stream_order_csv

    missing = os.path.join(tempfile.mkdtemp(prefix="orderflow-none-"), "not-there")
    with pytest.raises(Exception):
        stream_order_csv(spark, missing, V2)


def test_rewritten_path_is_not_read_again(spark):
    landing = tempfile.mkdtemp(prefix="orderflow-landing-")
    out = tempfile.mkdtemp(prefix="orderflow-app-")
    _write(landing, "a.csv", A_CSV)
    OrdersApp(spark, 2, landing, out).run_available()
    _write(landing, "a.csv", B_CSV)
    app = OrdersApp(spark, 2, landing, out)
    app.run_available()
    _same(_rows(app.result("total_sales_v2")), [(490.01, 3, 122.5025)])
    assert app.result("raw_orders_v2").count() == 4


def test_csv_reader_types_cells_like_the_line_parser(spark):
    # Made-up cells that Spark's own number parsing would accept.
    d = tempfile.mkdtemp(prefix="orderflow-cells-")
    _write(d, "c.csv", A_CSV.split("\n")[0] + "\n" + '9,K9,X9,"",1, 5.0,1d,2026-03-01,Infinity\n'
           + "10,K9,X9,Mug,2,Infinity,4.0,,Pending\n")
    rows = {r["order_id"]: r for r in read_order_csv(spark, d, V2).collect()}
    assert rows[9]["product_name"] == "" and rows[9]["unit_price"] is None and rows[9]["total_amount"] is None
    assert rows[9]["status"] == "Infinity"
    assert rows[10]["unit_price"] is None and rows[10]["total_amount"] == 4.0 and rows[10]["order_date"] is None
