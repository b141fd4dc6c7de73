"""Revenue of each month as it was known at every month end, and how later files moved it.

An order counts at a closing as its last row among the files that had arrived.
What each month's files changed is summed first, as amounts that came and
amounts that went; the closings are running sums over these few numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.aggregates import exact_sum_parts, parts_to_double
from orderflow.functions.dates import SQL_ISO_DAY, iso_day
from orderflow.operators.history import ARRIVAL


def month_end_restatements(rows: DataFrame) -> DataFrame:
    """(closed_month, order_month, orders, revenue, revenue_change) for every month end from the first arrival on.

    ``rows`` carry their arrival.  Null is the month of undated orders; null
    and NaN amounts add nothing.  An order month is listed while orders of it
    are known at this month end or the one before.
    """
    closed = F.trunc(F.col("arrived_at").cast("date"), "month")
    known = rows.select("order_id", closed.alias("closed_month"), F.trunc(iso_day(), "month").alias("order_month"),
                        F.when(~F.isnan("total_amount"), F.col("total_amount")).alias("amount"), *ARRIVAL)
    last = known.filter(F.col("order_id").isNotNull()).groupBy("order_id", "closed_month").agg(
        F.max_by(F.struct("order_month", "amount"), F.struct(*ARRIVAL)).alias("now"))
    before = F.lag("now").over(Window.partitionBy("order_id").orderBy("closed_month"))
    moves = last.withColumn("before", before).select("closed_month", F.explode(F.array(
        F.struct(F.lit(1).alias("n"), F.col("now.order_month").alias("order_month"), F.col("now.amount").alias("amount")),
        F.struct(F.when(F.col("before").isNotNull(), F.lit(-1)).alias("n"), F.col("before.order_month").alias("order_month"),
                 (-F.col("before.amount")).alias("amount")))).alias("move")).select("closed_month", "move.*").filter("n is not null")
    exact, other = exact_sum_parts("amount")
    moved = moves.groupBy("closed_month", "order_month").agg(F.sum("n").alias("n"), exact.alias("exact"), other.alias("other"))

    months = rows.agg(F.min(closed).alias("first"), F.max(closed).alias("last")).first()
    if months["first"] is None:
        months = (None, None)
    closings = F.explode(F.sequence("closed_month", F.lit(months[1]).cast("date"), F.expr("interval 1 month")))
    revenue = F.round(F.coalesce(parts_to_double(F.sum("exact"), F.sum("other")), F.lit(0.0)), 2)
    state = (moved.select(closings.alias("closed_month"), "order_month", "n", "exact", "other")
             .groupBy("closed_month", "order_month").agg(F.sum("n").alias("orders"), revenue.alias("revenue")))
    earlier = Window.partitionBy("order_month").orderBy("closed_month")
    was = lambda c: F.coalesce(F.lag(c).over(earlier), F.lit(0))
    return (state.withColumn("revenue_change", F.round(F.col("revenue") - was("revenue"), 2)).withColumn("_had", was("orders"))
            .filter((F.col("orders") > 0) | (F.col("_had") > 0)).drop("_had"))


MONTH_END_RESTATEMENTS_V2_SQL = (
    f"WITH arrived AS (SELECT o.*, arrived_at, date_trunc('month', timezone('UTC', arrived_at)) AS came, "
    f"date_trunc('month', {SQL_ISO_DAY}) AS order_month FROM orders_v2 o JOIN order_files USING (file_id)), "
    "closings AS (SELECT unnest(generate_series(MIN(came), MAX(came), INTERVAL 1 MONTH)) AS closed FROM arrived), "
    "known AS (SELECT closed, order_month, total_amount FROM closings JOIN arrived ON came <= closed WHERE order_id IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY closed, order_id ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1), "
    "sums AS (SELECT closed, order_month, COUNT(*) AS orders, "
    "round(COALESCE(SUM(CASE WHEN NOT isnan(total_amount) THEN CAST(total_amount AS DECIMAL(25, 10)) END), 0), 2) AS revenue "
    "FROM known GROUP BY ALL), "
    "grid AS (SELECT closed, order_month FROM closings, (SELECT DISTINCT order_month FROM sums)), "
    "filled AS (SELECT g.*, COALESCE(orders, 0) AS orders, CAST(COALESCE(revenue, 0) AS DOUBLE) AS revenue FROM grid g LEFT JOIN sums s "
    "ON g.closed = s.closed AND g.order_month IS NOT DISTINCT FROM s.order_month), "
    "changed AS (SELECT *, lag(orders, 1, 0) OVER w AS had, round(revenue - lag(revenue, 1, 0) OVER w, 2) AS revenue_change "
    "FROM filled WINDOW w AS (PARTITION BY order_month ORDER BY closed)) "
    "SELECT CAST(closed AS DATE), CAST(order_month AS DATE), orders, revenue, revenue_change FROM changed WHERE orders > 0 OR had > 0")
