"""Demand forecasts against the simplest forecast, on real and on made-up orders."""

from __future__ import annotations

import datetime as dt
import os

from orderflow import jobs
from orderflow.layouts import V2
from orderflow.operators.demand import FIRST_DAY, forecast_demand, period_units


def test_forecasts_beat_the_last_four_weeks(spark, sf001):
    rows = jobs.orders(spark, os.path.join(os.path.dirname(sf001), "sf0.1"), V2)
    got = forecast_demand(rows).collect()
    last = {r.product_id: r.units[0] for r in period_units(rows, FIRST_DAY).collect()}
    error = lambda guess: sum((guess(r) - r.actual_units) ** 2 for r in got)
    assert error(lambda r: r.forecast_units) < 0.75 * error(lambda r: last[r.product_id])
    assert 0.75 < sum(r.forecast_units for r in got) / sum(r.actual_units for r in got) < 1.33


def test_steady_demand_is_forecast_and_later_rows_do_not_count(spark):
    def rows(later):
        days = [(p, u, FIRST_DAY - dt.timedelta(days=d)) for p, u in (("A", 2), ("B", 5)) for d in range(1, 500)]
        days += [("A", later, FIRST_DAY), ("C", 9, FIRST_DAY), (None, 9, FIRST_DAY - dt.timedelta(days=3)), ("A", None, FIRST_DAY)]
        made = [(1, "K", p, "Lamp", u, 1.0, 1.0, str(day), "Done") for p, u, day in days]
        return spark.createDataFrame([*made, (1, "K", "D", "Lamp", 1, 1.0, 1.0, "no day", "Done")], V2.schema)
    for later in (1, 70):
        got = {r.product_id: (round(r.forecast_units, 6), r.actual_units) for r in forecast_demand(rows(later)).collect()}
        assert got == {"A": (56.0, later), "B": (140.0, 0)}


def test_no_history_gives_no_forecast(spark):
    assert forecast_demand(spark.createDataFrame([], V2.schema)).collect() == []
