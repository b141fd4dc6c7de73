"""Rescued landing orders and erased clients, against plain readings of the same rules.  Small rows are made up."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from pyspark.sql import functions as F

from orderflow import jobs
from orderflow.layouts import V1, V2
from orderflow.plans import erase
from orderflow.plans.erase import DEFAULT_CLIENTS, SOURCES, erasure_report, write_without_clients
from orderflow.plans.rescue import files_set_aside, lines_set_aside, rescued_orders, write_rescued
from orderflow.sources.multiline import record_texts
from orderflow.sources.tables import read_table, table_path
from tests import csv_rules


def landing(spark, names, texts):
    files = spark.createDataFrame([(i, *n, datetime(2025, 1, 1, i)) for i, n in enumerate(names)],
                                  "file_id long, folder string, file_name string, arrived_at timestamp")
    lines = spark.createDataFrame([(i, n, t) for i, own in texts.items() for n, t in enumerate(own, 1)],
                                  "file_id long, line_no int, text string")
    return lines, files


def test_files_in_the_wrong_folder_are_read_and_cells_are_mended(spark, tmp_path):
    names = [("landing1", "a.csv"), ("landing2", "a.csv"), ("landing1", "b.csv"), ("landing1", "a.csv"),
             ("landing2", ".h.csv"), ("landing2", "e.csv"), ("orders1", "z.csv")]
    v2 = ['"1e3", c1 ,P1,Desk,2.0,$80,"1234,5",01/31/2025,COMPLETED\r', "\r", 'x,C1,P1,Desk,1,1,1,2025-01-01,Pending',
          '8,"",,"  ","2,5","$1,234","NaN",02/30/2025, On Hold ', "9223372036854775808,C,P,D,1,1,1,x,y", '9,c,P,D,3000000000,1e999,"$-3,25"']
    texts = {0: ["﻿" + V2.header + "\r", *v2], 1: [V1.header, "7,C1,Ann,Lamp,2,5.0,2025-01-02,pending,10.0"],
             2: [V1.header.upper(), v2[0]], 3: [V1.header, v2[0]], 4: [V1.header, v2[0]], 6: [V1.header, v2[0]]}
    out = str(tmp_path / "rescued")
    write_rescued(*landing(spark, names, texts), out)
    rows = sorted(map(tuple, rescued_orders(spark, out).collect()), key=lambda r: r[-2:])
    assert rows == [
        (1000, "C1", None, "P1", "Desk", 2, 80.0, 1234.5, date(2025, 1, 31), "Completed", 0, 2),
        (8, None, None, None, None, None, None, None, None, "On Hold", 0, 5),
        (9, "C", None, "P", "D", None, None, -3.25, None, None, 0, 7),
        (7, "C1", "Ann", None, "Lamp", 2, 5.0, 10.0, date(2025, 1, 2), "Pending", 1, 2)]
    assert sorted(map(tuple, lines_set_aside(spark, out).collect())) == [(0, 4, v2[2]), (0, 6, v2[4])]
    assert {(r.file_id, r.reason) for r in files_set_aside(spark, out).collect()} == {
        (2, "unknown_header"), (3, "repeated_path"), (4, "hidden"), (5, "empty")}


def test_rescue_keeps_what_the_strict_load_reads(spark, tables):
    got = {(r.file_id, r.line_no): r for r in jobs.rescue_landing_orders(spark, tables).collect()}
    strict = [r for r in jobs.load_checked_landing(spark, tables).collect() if r.order_id is not None]
    assert strict
    for r in strict:
        mended = got[r.file_id, r.line_no]
        assert mended.order_id == r.order_id and r.quantity in (None, mended.quantity)
        assert r.unit_price in (None, mended.unit_price) or r.unit_price != r.unit_price


def owner(record):
    """(order_id, client) of a raw record or a row, by the plain rules."""
    order_id, client = csv_rules.parse(record, ["bigint", "string"]) if isinstance(record, str) else record
    return order_id, (client or "").strip(" ").upper()


def plain_split(text):
    """A file's records, cell by cell: only a cell that starts with a quote and closes it may hold line breaks."""
    records, start, i = [], 0, 0
    while i <= len(text):
        if text[i:i + 1] == '"':
            end = text.find('"', i + 1)
            while end >= 0 and text[end + 1:end + 2] == '"':
                end = text.find('"', end + 2)
            i = max(i, end)
        while i < len(text) and text[i] not in ",\n":
            i += 1
        if text[i:i + 1] != ",":
            records.append(text[start:i])
            start = i + 1
        i += 1
    return records


def plain_records(con_rows):
    """(source, file_id, record) from the collected tables."""
    for source, rows in con_rows.items():
        for r in rows:
            if source.startswith("orders"):
                yield source, r.file_id, (r.order_id, r.client_id)
            elif source == "file_lines":
                if r.line_no > 1 and csv_rules.strip_cr(r.text):
                    yield source, r.file_id, r.text
            else:
                yield from ((source, r.file_id, x) for x in plain_split(r.content)[1:] if x.strip("\r"))


def test_erased_clients_are_gone_everywhere_and_the_rest_is_unchanged(spark, tables, tmp_path):
    out, again = str(tmp_path / "once"), str(tmp_path / "twice")
    before = {s: read_table(spark, tables, s).collect() for s in SOURCES}
    records = [(s, f, *owner(x)) for s, f, x in plain_records(before)]
    theirs = {order for _, _, order, client in records if client in DEFAULT_CLIENTS} - {None}
    erased = Counter((s, f) for s, f, order, client in records if client in DEFAULT_CLIENTS or (not client and order in theirs))
    total = Counter((s, f) for s, f, _, _ in records)
    write_without_clients(spark, tables, out)
    got = erasure_report(spark, tables, out).collect()
    assert erased and {(r.source, r.file_id): (r.erased, r.kept) for r in got} == {k: (n, total[k] - n) for k, n in erased.items()}
    for s in SOURCES:
        old, new = read_table(spark, tables, s), read_table(spark, out, s)
        assert new.schema == old.schema
        if s != "multiline_files":
            assert new.exceptAll(old).isEmpty() and old.count() - new.count() == sum(n for (t, _), n in erased.items() if t == s)
    write_without_clients(spark, out, again)
    assert erasure_report(spark, out, again).isEmpty()


def test_a_file_keeps_its_text_around_erased_records(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    text = 'order_id,client_id\r\n1,"A\nB",x\r\n\n2, c9 ,"two\nlines"\n3,,lost\n4,,kept\n5,C9'
    row = "order_id long, client_id string, file_id long, line_no int"
    tables = {"orders_v1": spark.createDataFrame([(3, "C9", 1, 2), (None, None, 1, 3), (6, None, 1, 4)], row),
              "orders_v2": spark.createDataFrame([], row),
              "file_lines": spark.createDataFrame([(1, 1, "5,C9"), (1, 2, "\r"), (1, 3, "5,"), (1, 4, "6,,")], "file_id long, line_no int, text string"),
              "multiline_files": spark.createDataFrame([(1, text), (2, "h\n"), (3, None)], "file_id long, content string")}
    for name, table in tables.items():
        table.write.parquet(table_path(folder, name))
    write_without_clients(spark, folder, out, ["C9 "])
    left = {name: sorted(map(tuple, read_table(spark, out, name).collect()), key=str) for name in SOURCES}
    assert left["orders_v1"] == [(6, None, 1, 4), (None, None, 1, 3)]
    assert left["file_lines"] == [(1, 1, "5,C9"), (1, 2, "\r"), (1, 4, "6,,")]
    assert left["multiline_files"] == [(1, 'order_id,client_id\r\n1,"A\nB",x\r\n\n4,,kept\n'), (2, "h\n"), (3, None)]
    whole = tables["multiline_files"].select("content", F.array_join(record_texts(F.col("content")), "").alias("joined"))
    assert all(r.content == r.joined for r in whole.collect())


def test_records_are_split_once(spark, capsys):
    """The client and order of a record are used in several filters, but worked out once."""
    lines = spark.createDataFrame([("1,k1,Fan",), (",,Fan",)], "line string")  # made up for the test
    theirs = spark.createDataFrame([(1,)], "order_id long")
    kept = erase._split(erase._with_owner(lines), ["K1"], theirs, erased=False)
    assert [r["line"] for r in kept.collect()] == [",,Fan"]
    capsys.readouterr()
    erase._with_owner(lines).filter(erase._listed(["K1"])).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
