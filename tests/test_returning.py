"""Chances of clients to order again, against one chance for all, on real and on made-up orders."""

from __future__ import annotations

import datetime as dt
import os

from orderflow import jobs
from orderflow.layouts import V2
from orderflow.operators.demand import FIRST_DAY
from orderflow.operators.returning import returning_clients
from tests.helpers import duck


def test_chances_beat_one_chance_for_all(spark, sf001):
    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    got = jobs.predict_returning_clients_v2(spark, folder).collect()
    share = sum(r.returned for r in got) / len(got)
    assert sum((r.chance - r.returned) ** 2 for r in got) / len(got) < share * (1 - share)
    day = "CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END"
    want = duck(folder).execute(
        f"WITH d AS (SELECT upper(trim(client_id)) AS c, {day} AS d FROM orders_v2 WHERE trim(client_id) <> '') "
        f"SELECT c, bool_or(d >= DATE '{FIRST_DAY}' AND d < DATE '{FIRST_DAY + dt.timedelta(days=28)}') FROM d "
        f"WHERE d IS NOT NULL GROUP BY c HAVING min(d) < DATE '{FIRST_DAY}'").fetchall()
    assert sorted((r.client_id, r.returned) for r in got) == sorted(want)


def made(spark, *orders):
    return spark.createDataFrame([(1, client, "P", "Lamp", 1, 1.0, 1.0, str(day), "Done") for client, day in orders], V2.schema)


def test_steady_clients_get_a_higher_chance_and_later_rows_do_not_count(spark):
    back = lambda days: FIRST_DAY - dt.timedelta(days=days)
    steady = [(f"S{i}", back(d)) for i in range(40) for d in range(5, 700, 14)]
    lost = [(f"L{i}", back(600 + i)) for i in range(40)]
    odd = [(None, back(3)), (" ", back(3)), ("X", "soon"), ("N", FIRST_DAY), (" s1 ", back(1))]
    plain = {r.client_id: r for r in returning_clients(made(spark, *steady, *lost, *odd)).collect()}
    later = [("L1", FIRST_DAY), ("L2", back(-27)), ("L3", back(-28))]
    more = {r.client_id: r for r in returning_clients(made(spark, *steady, *lost, *odd, *later)).collect()}
    assert plain.keys() == more.keys() == {f"{k}{i}" for k in "SL" for i in range(40)}
    assert plain["S0"].chance > 0.9 and plain["L0"].chance < 0.1
    assert all(plain[c].chance == more[c].chance for c in plain)
    assert {c for c in more if more[c].returned} == {"L1", "L2"}


def test_a_first_client_has_a_chance_and_no_orders_give_none(spark):
    assert [r.chance for r in returning_clients(made(spark, ("A", FIRST_DAY - dt.timedelta(days=1)))).collect()] == [0.5]
    assert returning_clients(made(spark)).collect() == []
