"""Landing lines parsed by Spark against a plain-Python reading of the same rules."""

from __future__ import annotations

import pytest

from orderflow import jobs
from orderflow.layouts import V1, V2
from orderflow.sources import landing as L
from orderflow.sources.tables import file_lines, order_files
from tests import csv_rules as rules
from tests.helpers import duck


def _kinds(layout):
    return [f.dataType.simpleString() for f in layout.schema.fields]


def _folder_lines(tables_dir, folder):
    """Lines of the files a stream reads: not hidden, first use of the path."""
    con = duck(tables_dir)
    return con.execute(f"""
        WITH f AS (SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY arrived_at, file_id) rn
                   FROM order_files WHERE folder = '{folder}')
        SELECT l.file_id, l.line_no, l.text FROM file_lines l JOIN f USING (file_id)
        WHERE rn = 1 AND NOT (file_name LIKE '.%' OR left(file_name, 1) = '_')""").fetchall()


def _data(rows):
    return [(fid, no, text) for fid, no, text in rows if no > 1 and rules.strip_cr(text) != ""]


@pytest.mark.parametrize("layout", [V1, V2], ids=["v1", "v2"])
def test_read_landing_matches_rules(spark, tables, layout):
    job = jobs.read_orders_csv_v1 if layout is V1 else jobs.read_orders_csv_v2
    got = {(r["file_id"], r["line_no"]): tuple(r[c] for c in layout.columns) for r in job(spark, tables).collect()}
    want = {(fid, no): rules.parse(text, _kinds(layout))
            for fid, no, text in _data(_folder_lines(tables, L.landing_folder(layout)))}
    assert got.keys() == want.keys()
    for k, w in want.items():
        assert all(rules.same(a, b) for a, b in zip(got[k], w)), (k, got[k], w)


@pytest.mark.parametrize("layout", [V1, V2], ids=["v1", "v2"])
def test_quarantine_matches_rules(spark, tables, layout, tmp_path):
    out = str(tmp_path / "judged")
    L.write_quarantine(file_lines(spark, tables), order_files(spark, tables), layout, out)
    bad, good = L.quarantined(spark, out), L.typed_rows(spark, out, layout)
    got = {(r["file_id"], r["line_no"]): (r["text"], r["reason"]) for r in bad.collect()}
    lines = _data(_folder_lines(tables, L.landing_folder(layout)))
    want = {}
    for fid, no, text in lines:
        reason = rules.judge(text, _kinds(layout))
        if reason:
            want[(fid, no)] = (text, reason)
    assert got == want
    assert good.count() == len(lines) - len(want)


def test_file_audit_counts(spark, tables):
    got = {r["file_id"]: r for r in jobs.landing_file_audit(spark, tables).collect()}
    con = duck(tables)
    files = con.execute("SELECT file_id, folder, file_name, arrived_at FROM order_files "
                        "WHERE folder IN ('landing1', 'landing2')").fetchall()
    lines = con.execute("SELECT file_id, line_no, text FROM file_lines").fetchall()
    by_file = {}
    for fid, no, text in lines:
        by_file.setdefault(fid, []).append((no, text))
    seen = set()
    assert set(got) == {f[0] for f in files}
    for fid, folder, name, arrived in sorted(files, key=lambda f: (f[3], f[0])):
        r = got[fid]
        if name.startswith(("_", ".")):
            verdict = "hidden"
        elif (folder, name) in seen:
            verdict = "repeated_path"
        else:
            verdict = "read"
        seen.add((folder, name))
        ls = by_file.get(fid, [])
        header = [t for no, t in ls if no == 1]
        expected = V1.header if folder == "landing1" else V2.header
        h = rules.strip_cr(header[0]) if header else None
        if h is not None and h.startswith("﻿"):
            h = h[1:]
        assert r["verdict"] == verdict, (fid, r["verdict"], verdict)
        assert r["lines"] == len(ls)
        assert r["data_lines"] == sum(1 for no, t in ls if no > 1 and rules.strip_cr(t) != "")
        assert r["header_ok"] == (h == expected)
