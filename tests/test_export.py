"""CSV export: the quoting rule on hand-written rows, headers per file, exact round trips of the archives."""

from __future__ import annotations

import glob
import math
import os
import tempfile

from orderflow.jobs import export_orders_csv_v2
from orderflow.layouts import V2
from orderflow.plans.export import read_orders_csv_export, write_orders_csv
from orderflow.sources.tables import orders

HEADER = ",".join(V2.columns)

# Made up for the test: cells that need quotes, empty strings next to nulls,
# line breaks inside cells and doubles that only survive an exact form.
ROWS = [
    (1, " lead", 'a"b', "x,y", 2, float("nan"), 1e300, "2024-01-01", "trail "),
    (2, "", None, "line\nbreak", None, 0.1, -0.0, None, "cr\rhere"),
    (None, "  ", "ok", "plain", 3, 1.0e-7, 123456789.123, "d", "é"),
    (4, "\tx", "a\r\nb", '"', 5, float("inf"), 5e-324, "x\n", ""),
    (5, "Ünïcode", "P 1", "Mixed Case", -1, -2.5, None, "2024-02-30", "Pending"),
]


def _norm(row):
    return tuple(("nan",) if isinstance(x, float) and math.isnan(x) else x for x in row)


def _same_rows(a, b):
    return sorted(map(_norm, a.collect()), key=repr) == sorted(map(_norm, b.collect()), key=repr)


def _files(folder):
    return sorted(p for p in glob.glob(os.path.join(folder, "*")) if not os.path.basename(p).startswith(("_", ".")))


def test_quoting_rule_and_header_per_file(spark):
    df = spark.createDataFrame(ROWS * 3, V2.schema).repartition(2)
    folder = os.path.join(tempfile.mkdtemp(prefix="orderflow-export-"), "csv")
    write_orders_csv(df, V2, folder, rows_per_file=2)
    files = _files(folder)
    assert len(files) >= 8
    text = ""
    for path in files:
        with open(path, newline="", encoding="utf-8") as f:
            body = f.read()
        assert body.startswith(HEADER + "\n")
        assert body.count(HEADER) == 1
        text += body
    assert '1," lead","a""b","x,y",2,NaN,1.0E300,2024-01-01,"trail "\n' in text
    assert '2,"",,"line\nbreak",,0.1,-0.0,,"cr\rhere"\n' in text
    assert ',"  ",ok,plain,3,1.0E-7,1.23456789123E8,d,é\n' in text
    assert '4,"\tx","a\r\nb","""",5,Infinity,4.9E-324,"x\n",""\n' in text
    assert "5,Ünïcode,P 1,Mixed Case,-1,-2.5,,2024-02-30,Pending\n" in text
    assert _same_rows(read_orders_csv_export(spark, folder, V2), df)


def test_archive_round_trip(spark, tables):
    src = orders(spark, tables, V2)
    folder = os.path.join(tempfile.mkdtemp(prefix="orderflow-export-"), "csv")
    write_orders_csv(src, V2, folder, rows_per_file=5000)
    for path in _files(folder):
        with open(path, encoding="utf-8", newline="") as f:
            assert f.readline() == HEADER + "\n"
    back = read_orders_csv_export(spark, folder, V2)
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_export_job(spark, sf0001):
    back = export_orders_csv_v2(spark, sf0001)
    assert back.columns == V2.columns
    assert _same_rows(back, orders(spark, sf0001, V2))
