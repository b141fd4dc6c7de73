"""Loading both landing folders: files without their folder's header stay out.  All rows are made up."""

from __future__ import annotations

from datetime import datetime

from orderflow import jobs
from orderflow.layouts import V1, V2
from orderflow.plans.checked_load import loaded_orders, rejected_files, write_checked_landing

V1_ROW = "7,C1,Ann,Lamp,2,5.0,2025-01-02,Pending,10.0"
V2_ROW = "8,C2,P1,Desk,1,80.0,x,2025-01-03,Completed"


def test_only_files_with_their_header_are_loaded(spark, tmp_path):
    names = [("landing1", "a.csv"), ("landing1", "b.csv"), ("landing2", "a.csv"), ("landing2", "c.csv"),
             ("landing1", "b.csv"), ("landing2", "_d.csv"), ("landing1", "e.csv")]
    files = spark.createDataFrame([(i, *n, datetime(2025, 1, 1, i)) for i, n in enumerate(names)],
                                  "file_id long, folder string, file_name string, arrived_at timestamp")
    texts = {0: ["﻿" + V1.header + "\r", V1_ROW + "\r", "\r"], 1: [V2.header, V2_ROW], 2: [V2.header, V2_ROW, V2_ROW],
             4: [V1.header, V1_ROW], 5: [V2.header, V2_ROW], 6: [V1.header + " ", V1_ROW]}
    lines = spark.createDataFrame([(i, n, t) for i, own in texts.items() for n, t in enumerate(own, 1)],
                                  "file_id long, line_no int, text string")
    out = str(tmp_path / "load")
    write_checked_landing(lines, files, out)
    rows = sorted(loaded_orders(spark, out).collect(), key=lambda r: (r.file_id, r.line_no))
    assert [tuple(r) for r in rows] == [
        ("v1", 7, "C1", "Ann", None, "Lamp", 2, 5.0, 10.0, "2025-01-02", "Pending", 0, 2),
        ("v2", 8, "C2", None, "P1", "Desk", 1, 80.0, None, "2025-01-03", "Completed", 2, 2),
        ("v2", 8, "C2", None, "P1", "Desk", 1, 80.0, None, "2025-01-03", "Completed", 2, 3)]
    assert {(r.file_id, r.reason) for r in rejected_files(spark, out).collect()} == {
        (1, "wrong_header"), (3, "empty"), (6, "wrong_header")}


def test_loaded_rows_are_those_of_the_two_readers(spark, sf001):
    got = jobs.load_checked_landing(spark, sf001)
    good = {r.file_id for r in jobs.landing_file_audit(spark, sf001).collect() if r.verdict == "read" and r.header_ok}
    place = lambda df: sorted((r.file_id, r.line_no) for r in df.select("file_id", "line_no").collect())
    both = place(jobs.read_orders_csv_v1(spark, sf001)) + place(jobs.read_orders_csv_v2(spark, sf001))
    assert place(got) == sorted(p for p in both if p[0] in good)
