"""The stored table of current orders, brought up to date by each run's arrivals.

The table is kept between runs as a ``ReplacedTable``.  A run reduces the new
rows to the last one of each order and writes the next version: stored orders
that did not arrive again, and the arrived ones.  Only the ids of the arrivals
meet the stored table, so with few of them (below the broadcast threshold) it
is not shuffled.  Readers see the old version until the new one is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.functions.aggregates import exact_sum
from orderflow.functions.dates import iso_day
from orderflow.functions.tasks import ROWS_PER_TASK, dealt_by_key
from orderflow.layouts import Layout
from orderflow.operators.history import latest_by_version
from orderflow.plans.tables import ReplacedTable


class StoredOrders:
    """One row per order id in the columns of a layout."""

    def __init__(self, path: str, layout: Layout):
        self.table, self.layout = ReplacedTable(path), layout

    def read(self, spark: SparkSession) -> DataFrame:
        """The newest complete version; empty before the first run."""
        return self.table.read(spark, self.layout.schema)

    def merge(self, arrivals: DataFrame) -> None:
        """Insert or replace whole, nulls included, the order of every row with an order id.

        ``arrivals`` carry ``arrived_at``, ``file_id`` and ``line_no``; the
        last row of an order counts.  They replace stored orders whatever
        those came from, so merging the same files again changes nothing.
        """
        stored = self.read(arrivals.sparkSession)
        arrived = arrivals.count()
        if arrived > ROWS_PER_TASK:  # too many ids to send to all tasks, so both sides are dealt by order
            total = arrived + stored.count()
            arrivals, stored = (dealt_by_key(rows, "order_id", total=total) for rows in (arrivals, stored))
        last = latest_by_version(arrivals, "order_id").select(*self.layout.columns)
        self.table.replace(stored.join(last.select("order_id"), "order_id", "left_anti").select(*self.layout.columns)
                           .unionByName(last))


def daily_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue per order day before and after a refresh; null is the day of undated orders."""
    both = before.select("*", F.lit(False).alias("new")).unionByName(after.select("*", F.lit(True).alias("new")))

    def side(new: bool) -> tuple[Column, Column]:
        own = F.col("new") == new
        return F.count_if(own), exact_sum(F.when(own, F.col("total_amount")))

    (orders_before, revenue_before), (orders, revenue) = side(False), side(True)
    return both.groupBy(iso_day().alias("order_day")).agg(
        orders_before.alias("orders_before"), revenue_before.alias("revenue_before"),
        orders.alias("orders"), revenue.alias("revenue"))
