"""Demand forecasts: units of each product over the next four weeks.

A product's history is cut into periods of 28 days that end at the day of the
forecast.  Its forecast mixes its last period with its means over a quarter
and over a year.  How much each of them tells is learned from periods held
back: the latest ones are forecast from what came before them, over all
products, and the shares with the smallest squared error are used.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.dates import iso_day

PERIOD_DAYS = 28
SPANS = (1, 3, 13)       # periods of the means that are mixed
HELD_BACK = 3            # latest periods that the weights are learned on
FIRST_DAY = dt.date(2026, 10, 1)


def period_units(orders: DataFrame, first_day: dt.date) -> DataFrame:
    """(product_id, units, actual): units per period before the day, the latest first, and in the period from it.

    Products without a dated row before the day are left out.
    """
    back = F.floor((F.datediff(F.lit(first_day), "day") - 1) / PERIOD_DAYS)  # -1 is the period to forecast
    rows = (orders.select("product_id", "quantity", iso_day().alias("day"))
            .filter(F.col("product_id").isNotNull() & F.col("day").isNotNull()).withColumn("back", back))
    units = lambda i: F.coalesce(F.sum(F.when(F.col("back") == i, F.col("quantity"))), F.lit(0)).cast(T.LongType())
    return (rows.groupBy("product_id").agg(
        F.array(*[units(i) for i in range(HELD_BACK + max(SPANS))]).alias("units"), units(-1).alias("actual"),
        F.max("back").alias("oldest")).filter(F.col("oldest") >= 0).drop("oldest"))


def _means(start: int) -> Column:
    """The product's mean units per period over each span, from period ``start`` back."""
    part = lambda span: F.aggregate(F.slice("units", start + 1, span), F.lit(0).cast("long"), lambda total, x: total + x) / span
    return F.array(*[part(span) for span in SPANS])


def learned_weights(periods: DataFrame) -> np.ndarray:
    """The shares in which to mix the means, learned from how well they forecast the held-back periods.

    The tasks add up products of the columns, so only a few sums reach the
    driver, however many products there are.
    """
    size = len(SPANS)
    held = F.explode(F.array(*[F.struct(_means(i + 1).alias("x"), F.get("units", F.lit(i)).cast("double").alias("y"))
                               for i in range(HELD_BACK)]))
    cases = periods.select(held.alias("case")).select(*[F.get("case.x", F.lit(i)).alias(f"x{i}") for i in range(size)],
                                                      F.col("case.y").alias(f"x{size}"))
    sums = cases.agg(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i in range(size) for j in range(size + 1)])
    table = np.array([x or 0.0 for x in sums.first()]).reshape(size, size + 1)
    table /= table.max() or 1
    best, least = np.eye(size)[-1], np.inf
    for used in (list(c) for n in range(1, size + 1) for c in combinations(range(size), n)):
        # The smallest squared error among shares that add up to one, for each choice of means.
        edge = np.ones((len(used), 1))
        equations = np.block([[table[np.ix_(used, used)], edge], [edge.T, np.zeros((1, 1))]])
        weights = np.zeros(size)
        weights[used] = np.linalg.lstsq(equations, np.append(table[used, size], 1), rcond=None)[0][:-1]
        error = weights @ table[:, :size] @ weights - 2 * weights @ table[:, size]
        if (weights >= 0).all() and error < least:
            best, least = weights, error
    return best


def forecast_demand(orders: DataFrame, first_day: dt.date = FIRST_DAY) -> DataFrame:
    """Each product's expected and true units in the 28 days from ``first_day``.

    The forecast depends only on rows before that day and is never negative.
    """
    periods = period_units(orders, first_day)
    weights = learned_weights(periods)
    mixed = sum((F.lit(float(w)) * F.get("means", F.lit(i)) for i, w in enumerate(weights)), F.lit(0.0))
    return periods.withColumn("means", _means(0)).select("product_id", F.greatest(mixed, F.lit(0.0)).alias("forecast_units"), F.col("actual").alias("actual_units"))
