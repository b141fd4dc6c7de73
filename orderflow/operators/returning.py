"""Each client's chance of ordering again within the next four weeks.

Clients are alike when they last ordered about as long ago and ordered on
about as many days in the past year.  A client's chance is the share of
clients like it that came back in earlier periods of four weeks, each judged
by what was known at its start.  Groups with few clients lean towards the
share of all clients.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.clients import client_key
from orderflow.functions.dates import iso_day
from orderflow.operators.demand import FIRST_DAY, PERIOD_DAYS

YEAR_DAYS = 13 * PERIOD_DAYS
HELD_BACK = 13      # earlier periods that the shares are learned from: a year, since single ones vary a lot
LEAN = 20           # clients' worth of the overall share that every group starts with
RECENCY_STEPS = (3, 7, 14, 21, 28, 42, 56, 84, 126, 182, 273, 364)  # days since the last order
ORDER_DAY_STEPS = (1, 2, 3, 4, 6, 8, 12, 18, 26, 40, 70, 120)       # days with an order in a year
KINDS = (len(RECENCY_STEPS) + 1) * (len(ORDER_DAY_STEPS) + 1)


def _step(value: Column, steps: tuple[int, ...]) -> Column:
    """How many of the steps lie below the value."""
    return sum((F.when(value > s, 1).otherwise(0) for s in steps), F.lit(0))


def client_periods(orders: DataFrame, first_day: dt.date) -> DataFrame:
    """(client_id, periods): what was known of the client at the start of each period, and if it came back in it.

    The first period is the one to predict, the others are those before it.
    ``since`` (days since the last order) is null in periods that start
    before the client's first order.
    """
    days = (orders.select(client_key().alias("client_id"), iso_day().alias("day"))
            .filter(F.col("client_id").isNotNull() & F.col("day").isNotNull()).distinct())

    def period(i: int) -> Column:
        start = F.lit(first_day - dt.timedelta(days=i * PERIOD_DAYS))
        since = F.datediff(start, "day")  # above 0 before the period
        return F.struct(F.min(F.when(since > 0, since)).alias("since"),
                        F.count_if((since > 0) & (since <= YEAR_DAYS)).alias("order_days"),
                        F.coalesce(F.bool_or((since <= 0) & (since > -PERIOD_DAYS)), F.lit(False)).alias("returned"))

    return days.groupBy("client_id").agg(F.array(*[period(i) for i in range(HELD_BACK + 1)]).alias("periods"))


def _kinds(periods: DataFrame) -> DataFrame:
    """Periods whose start the client was known at, with the number of its ``kind``."""
    kind = _step(F.col("since"), RECENCY_STEPS) * (len(ORDER_DAY_STEPS) + 1) + _step(F.col("order_days"), ORDER_DAY_STEPS)
    return periods.filter(F.col("since").isNotNull()).withColumn("kind", kind)


def learned_chances(periods: DataFrame) -> list[float]:
    """The chance of each kind of client, from the periods held back.

    There are KINDS kinds, so only that many sums reach the driver.
    """
    past = _kinds(periods.select(F.explode(F.slice("periods", 2, HELD_BACK)).alias("p")).select("p.*"))
    sums = {k.kind: k for k in past.groupBy("kind").agg(F.count(F.lit(1)).alias("n"), F.count_if("returned").alias("back")).collect()}
    overall = (sum(k.back for k in sums.values()) + 1) / (sum(k.n for k in sums.values()) + 2)
    return [(sums[i].back + LEAN * overall) / (sums[i].n + LEAN) if i in sums else overall for i in range(KINDS)]


def returning_clients(orders: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """(client_id, chance, returned) of every client with an order before the day.

    ``chance`` depends only on rows before ``first_day``; ``returned`` says
    what happened in the four weeks from it.
    """
    periods = client_periods(orders, first_day)
    now = _kinds(periods.select("client_id", F.col("periods")[0].alias("now")).select("client_id", "now.*"))
    return now.select("client_id", F.get(F.lit(learned_chances(periods)), F.col("kind")).alias("chance"), "returned")
