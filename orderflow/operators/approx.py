"""Approximate answers that avoid an exact distinct count or a full sort.

* distinct clients: HyperLogLog++ (``approx_count_distinct``) at 1% relative
  standard error, so the 5% bound holds with a wide margin;
* amount quantiles: Greenwald-Khanna (``percentile_approx``) with accuracy
  10,000, a rank error of n/10,000;
* heavy-hitter products: units per product are summed map-side (the groups
  are products, not rows) and only products at or above one percent of all
  units are kept, the total coming from a scalar subquery;
* distinct clients per day: one theta sketch a day, which is exact until it is
  full and has a relative standard error of 0.8% from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.dates import iso_day

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.01
SKETCH_LOG_ENTRIES = 14


def approx_distinct_clients(rows: DataFrame) -> DataFrame:
    return rows.agg(F.approx_count_distinct("client_id", DISTINCT_RSD).cast(T.LongType())
                    .alias("distinct_clients"))


def approx_quantiles(rows: DataFrame, col: str) -> DataFrame:
    x = F.col(col)
    kept = rows.filter(x.isNotNull() & ~F.isnan(x))
    q = F.percentile_approx(x, list(QUANTILES), QUANTILE_ACCURACY)
    return kept.agg(q.alias("q")).select(*[F.col("q")[i].alias(f"p{round(p * 100)}")
                                           for i, p in enumerate(QUANTILES)])


def heavy_products(rows: DataFrame, key: str = "product_id", share: float = HEAVY_SHARE) -> DataFrame:
    """Products whose units are at least ``share`` of all units sold."""
    total = rows.select(F.sum("quantity")).scalar()
    units = rows.groupBy(key).agg(F.sum("quantity").cast(T.LongType()).alias("units"))
    return units.filter(F.col("units") >= total * F.lit(share))


def daily_distinct_clients(rows: DataFrame) -> DataFrame:
    """Estimated distinct non-null clients per ISO order day."""
    client = F.concat(F.lit("="), "client_id")  # a sketch skips empty strings
    return (rows.select(iso_day("order_date").alias("order_day"), client.alias("client"))
            .filter(F.col("order_day").isNotNull())
            .groupBy("order_day")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("client", SKETCH_LOG_ENTRIES)).alias("clients")))
