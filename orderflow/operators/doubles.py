"""Pending orders that a client probably placed twice by mistake, under another order id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.functions.clients import SQL_CLIENT_KEY, client_key
from orderflow.functions.dates import SQL_ISO_DAY, iso_day
from orderflow.functions.tasks import dealt_by_key
from orderflow.operators.history import UPSERT_ORDERS_V2_SQL

DEFAULT_DAYS = 2


def suspected_double_orders(current: DataFrame, days: int = DEFAULT_DAYS, total: int | None = None) -> DataFrame:
    """Each pending order with the earlier ones of the same client, product and quantity in the last ``days`` days.

    ``current`` holds each order once.  Earlier means an earlier day, or the
    same day and a smaller order id.  Cancelled orders and rows without a
    client, product, quantity or ISO date are left out.  ``total`` is about
    how many orders there are; without it they are counted.
    """
    rows = (current.select("order_id", client_key().alias("client_id"), "product_id", "quantity", "total_amount",
                           F.unix_date(iso_day()).alias("day"), F.lower(F.trim("status")).alias("status"))
            .filter(F.coalesce(F.col("status") != "cancelled", F.lit(True)))
            .dropna(subset=["client_id", "product_id", "quantity", "day"]))
    same = ["client_id", "product_id", "quantity"]
    rows = dealt_by_key(rows, *same, total=total)
    near = Window.partitionBy(*same).orderBy("day").rangeBetween(-int(days), 0)  # includes all orders of the day
    not_before = Window.partitionBy(*same, "day").orderBy(F.desc("order_id"))
    return (rows.withColumn("repeats", F.count(F.lit(1)).over(near) - F.row_number().over(not_before))
            .withColumn("first_order_id", F.min(F.struct("day", "order_id")).over(near)["order_id"])
            .filter((F.col("status") == "pending") & (F.col("repeats") > 0))
            .select("order_id", *same, "total_amount", "first_order_id", "repeats"))


SUSPECTED_DOUBLE_ORDERS_V2_SQL = (
    f"WITH kept AS (SELECT *, {SQL_CLIENT_KEY} AS client, {SQL_ISO_DAY} AS day, lower(trim(status)) AS state FROM ({UPSERT_ORDERS_V2_SQL}) "
    f"WHERE lower(trim(status)) IS DISTINCT FROM 'cancelled' AND {SQL_CLIENT_KEY} IS NOT NULL AND product_id IS NOT NULL "
    f"AND quantity IS NOT NULL AND ({SQL_ISO_DAY}) IS NOT NULL) "
    "SELECT a.order_id, a.client, a.product_id, a.quantity, any_value(a.total_amount), first(b.order_id ORDER BY b.day, b.order_id), COUNT(*) "
    "FROM kept a JOIN kept b ON a.client = b.client AND a.product_id = b.product_id AND a.quantity = b.quantity "
    f"AND (b.day < a.day OR b.day = a.day AND b.order_id < a.order_id) AND a.day - b.day <= {DEFAULT_DAYS} "
    "WHERE a.state = 'pending' GROUP BY ALL")
