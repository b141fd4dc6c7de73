"""Approximate queries checked against exact answers and their stated error bounds."""

from __future__ import annotations

import math

from orderflow import jobs
from orderflow.operators.approx import daily_distinct_clients
from tests.helpers import duck


def test_distinct_clients_within_five_percent(spark, sf001):
    got = jobs.approx_distinct_clients_v2(spark, sf001).collect()[0]["distinct_clients"]
    exact = duck(sf001).execute("SELECT COUNT(DISTINCT client_id) FROM orders_v2").fetchone()[0]
    assert abs(got - exact) <= 0.05 * exact


def test_quantiles_within_rank_error(spark, sf001):
    row = jobs.approx_amount_quantiles_v2(spark, sf001).collect()[0]
    values = sorted(v for (v,) in duck(sf001).execute(
        "SELECT total_amount FROM orders_v2 WHERE total_amount IS NOT NULL AND NOT isnan(total_amount)"
    ).fetchall())
    n = len(values)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
        assert ranks, f"{name} is not an input value"
        assert min(abs(r - target) for r in ranks) <= n / 100


def test_heavy_products_bounds(spark, sf001):
    got = {r["product_id"]: r["units"] for r in jobs.approx_top_products_v2(spark, sf001).collect()}
    con = duck(sf001)
    total = con.execute("SELECT SUM(quantity) FROM orders_v2").fetchone()[0]
    exact = dict(con.execute("SELECT product_id, SUM(quantity) FROM orders_v2 GROUP BY 1").fetchall())
    for p, u in exact.items():
        if u is not None and u >= total / 100:
            assert p in got
    for p, u in got.items():
        assert exact[p] >= total / 200
        assert abs(u - exact[p]) <= total / 200


def test_daily_distinct_clients(spark, sf001):
    got = {r["order_day"]: r["clients"] for r in jobs.approx_daily_distinct_clients_v2(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(
        "SELECT CAST(order_date AS DATE), COUNT(DISTINCT client_id) FROM orders_v2 "
        "WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(order_date AS DATE) "
        "IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.05 * n


def test_daily_distinct_clients_on_odd_rows(spark):
    rows = [("2025-01-01", "a"), ("2025-01-01", ""), ("2025-01-01", None), ("2025-01-01", "a"), ("2025-01-01", "A"),
            ("2025-01-02", None), ("soon", "a"), (None, "a")]
    rows += [("2025-01-03", f"c{i}") for i in range(99)]
    got = daily_distinct_clients(spark.createDataFrame(rows, "order_date string, client_id string")).collect()
    assert {str(r.order_day): r.clients for r in got} == {"2025-01-01": 3, "2025-01-02": 0, "2025-01-03": 99}
