"""The CSV line parser on made-up edge cases, against the plain-Python reading of the rules."""

from __future__ import annotations

import pytest

from orderflow.layouts import V2
from orderflow.sources.landing import judge_lines, parse_lines
from tests import csv_rules as rules

# Made-up order lines, each one odd in its own way.
LINES = [
    '1,K1,X1,Kettle,2,50.00,100.00,2026-03-01,Completed',
    '2,K2,X2,Pipe 3",1,100.01,100.01,2026-03-01,Pending',
    '3,K2,X2,"Pipe 3""",1,100.01,100.01,2026-03-01,Pending',
    '4,K3,X3,"Pan, pack of 3",1,5,5,2026-03-01,Completed',
    ',K3,X3,"",1,5,5,2026-03-01,Completed',
    '6,K4,X4,Rope',
    '7,K4,X4,Rope,1,2,2,2026-03-01,Completed,extra',
    '8, K5,X5,Mat,two,1,1,2026-03-01, completed\r',
    '9,K5,X5,Mat,2.0,$5.00,N/A,03/04/2026,COMPLETED',
    '10,K5,X5,Mat, 1,12.5,NaN,2026-02-30,Pending',
    '11,K5,X5,Mat,+3,1e2,-1.5E-1,,Pending',
    '99999999999999999999,K5,X5,Mat,2147483648,.5,5.,2026-03-01,Pending',
    '12,K6,X6,"a""b""c",1,1,1,2026-03-01,"Completed"',
    '13,K6,X6,"unclosed,1,1,1,2026-03-01,Pending',
    '14,K6,X6,x"y"z,1,Infinity,1,2026-03-01,Pending',
    'junk without commas',
    '"",,,,,,,,',
]


@pytest.fixture(scope="module")
def lines_df(spark):
    rows = [(1, i + 2, t) for i, t in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_id long, line_no int, text string")


def _kinds():
    return [f.dataType.simpleString() for f in V2.schema.fields]


def test_cells_match_rules(lines_df):
    got = {r["line_no"]: tuple(r[c] for c in V2.columns) for r in parse_lines(lines_df, V2).collect()}
    for i, text in enumerate(LINES):
        want = rules.parse(text, _kinds())
        assert all(rules.same(a, b) for a, b in zip(got[i + 2], want)), (text, got[i + 2], want)


def test_reasons_match_rules(lines_df):
    got = {r["line_no"]: r["reason"] for r in judge_lines(lines_df, V2).collect()}
    for i, text in enumerate(LINES):
        assert got[i + 2] == rules.judge(text, _kinds()), text


def test_specific_cells(lines_df):
    rows = {r["line_no"]: r for r in parse_lines(lines_df, V2).collect()}
    assert rows[3]["product_name"] == 'Pipe 3"' and rows[4]["product_name"] == 'Pipe 3"'
    assert rows[5]["product_name"] == "Pan, pack of 3"
    assert rows[6]["order_id"] is None and rows[6]["product_name"] == ""
    assert rows[7]["quantity"] is None and rows[7]["status"] is None
    assert rows[9]["client_id"] == " K5" and rows[9]["status"] == " completed"
    assert rows[10]["quantity"] is None and rows[10]["unit_price"] is None
    assert rows[11]["quantity"] is None and rows[11]["total_amount"] != rows[11]["total_amount"]
    assert rows[12]["quantity"] == 3 and rows[12]["unit_price"] == 100.0
    assert rows[13]["order_id"] is None and rows[13]["quantity"] is None
    assert rows[14]["product_name"] == 'a"b"c' and rows[14]["status"] == "Completed"
    assert rows[16]["unit_price"] is None
