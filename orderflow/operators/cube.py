"""Sales by month, product and status in every combination, for a dashboard's drill-downs.

Each client counts once in a group however often it ordered.  For the levels
with products the rows are dealt to tasks by client and product, so that a very
large client is spread over many tasks; the levels without them need all rows
of a client together, and get them summed per product, month and status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.aggregates import exact_sum_parts, order_count, parts_to_double, sql_exact_sum, unit_sum
from orderflow.functions.dates import SQL_ISO_DAY, iso_day
from orderflow.functions.tasks import shuffle_tasks

CUBE_KEYS = ("month", "product_id", "status")
SUMS = ("_exact", "_other", "units", "n")
COPIES = 4  # of each row, for the subsets of month and status


def _levels(sums: DataFrame, products: bool) -> DataFrame:
    """The four levels with products, or the four without; all rows of a client (and product) must be in one task."""
    own = ["product_id"] if products else []
    of = [F.struct(F.lit(",".join(k for k in CUBE_KEYS if k in (*kept, *own))).alias("level"),
                   *[(F.col(k) if k in kept else F.lit(None)).alias(k) for k in ("month", "status")])
          for kept in (("month", "status"), ("month",), ("status",), ())]
    add = [F.sum(c).alias(c) for c in SUMS]
    groups = ["level", "month", "status", *own]
    copies = sums.select(F.explode(F.array(*of)).alias("of"), *own, "client_id", *SUMS).select("of.*", *own, "client_id", *SUMS)
    found = copies.groupBy(*groups, "client_id").agg(*add).groupBy(*groups).agg(*add, F.count("client_id").alias("clients"))
    return found if products else found.withColumn("product_id", F.lit(None).cast(T.StringType()))


def sales_cube(orders: DataFrame) -> DataFrame:
    """One row per subset of the keys (``level``) and their values; null is a value like any other within its level."""
    exact, other = exact_sum_parts("total_amount")
    tasks = shuffle_tasks(orders.sparkSession, COPIES * orders.count())
    fine = (orders.withColumn("month", F.trunc(iso_day(), "month")).repartition(tasks, "client_id", "product_id")
            .groupBy(*CUBE_KEYS, "client_id")
            .agg(exact.alias("_exact"), other.alias("_other"), unit_sum("quantity").alias("units"), order_count().alias("n")))
    cube = _levels(fine, products=True).unionByName(_levels(fine.repartition(tasks, "client_id"), products=False))
    return cube.select("level", *CUBE_KEYS, parts_to_double("_exact", "_other").alias("revenue"), F.col("units").cast(T.LongType()).alias("units"),
                       F.col("n").cast(T.LongType()).alias("order_count"), "clients")


SALES_CUBE_V2_SQL = (
    "SELECT concat_ws(',', " + ", ".join(f"CASE WHEN grouping({k}) = 0 THEN '{k}' END" for k in CUBE_KEYS) + ") AS level, "
    f"CAST(month AS DATE), product_id, status, {sql_exact_sum('total_amount')} AS revenue, CAST(SUM(quantity) AS BIGINT) AS units, "
    "COUNT(order_id) AS order_count, COUNT(DISTINCT client_id) AS clients FROM "
    f"(SELECT *, date_trunc('month', {SQL_ISO_DAY}) AS month FROM orders_v2) GROUP BY CUBE (month, product_id, status)")
