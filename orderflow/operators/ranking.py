"""Rankings, per-day totals, threshold totals and status columns per client.

Top-k lists sort only the aggregated groups, and ``orderBy().limit(k)`` is
planned as a per-partition top-k merged at the end, so no full sort of the
groups is needed.  Ties are broken by the keys so the list is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.aggregates import above, exact_sum, order_count, sql_exact_sum, sql_unit_sum, unit_sum
from orderflow.functions.dates import SQL_ISO_DAY, iso_day
from orderflow.layouts import Layout

DEFAULT_K = 10
STATUS_COLUMNS = (("Completed", "completed_value"), ("Pending", "pending_value"),
                  ("Cancelled", "cancelled_value"))


def _ranked(groups: DataFrame, order: list, k: int) -> DataFrame:
    top = groups.orderBy(*order).limit(int(k))
    # The window sees at most k rows, after the limit.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))


def top_k_products(rows: DataFrame, layout: Layout, k: int = DEFAULT_K) -> DataFrame:
    keys = list(layout.product_keys)
    groups = (rows.groupBy(*keys).agg(unit_sum("quantity").alias("total_quantity_sold"))
              .filter(F.col("total_quantity_sold").isNotNull()))
    order = [F.col("total_quantity_sold").desc()] + [F.col(c).asc_nulls_first() for c in keys]
    return _ranked(groups, order, k).select("rank", *keys, "total_quantity_sold")


def top_k_clients(rows: DataFrame, layout: Layout, k: int = DEFAULT_K) -> DataFrame:
    groups = (rows.groupBy("client_id")
              .agg(exact_sum(layout.amount).alias("total_spent"), order_count().alias("order_count"))
              .filter(F.col("total_spent").isNotNull() & ~F.isnan("total_spent")))
    order = [F.col("total_spent").desc(), F.col("client_id").asc_nulls_first()]
    return _ranked(groups, order, k).select("rank", "client_id", "total_spent", "order_count")


def high_value_sales_by_client(rows: DataFrame, layout: Layout, threshold: float = 100) -> DataFrame:
    a = F.col(layout.amount)
    return (rows.filter(above(a, threshold))
            .groupBy("client_id")
            .agg(order_count().alias("high_value_orders"), exact_sum(a).alias("high_value_total"),
                 F.max(a).alias("max_amount")))


def status_pivot_by_client(rows: DataFrame, layout: Layout) -> DataFrame:
    """Per client, value by exact status: Completed, Pending, Cancelled and everything else.

    Conditional sums in one aggregation, not ``pivot()``, which would first
    scan for the distinct statuses.
    """
    a, s = F.col(layout.amount), F.col("status")
    named = [value for value, _ in STATUS_COLUMNS]
    cols = [exact_sum(F.when(s == F.lit(value), a)).alias(name) for value, name in STATUS_COLUMNS]
    other = F.when(s.isNull() | ~s.isin(*named), a)
    return rows.groupBy("client_id").agg(*cols, exact_sum(other).alias("other_value"))


def daily_sales(rows: DataFrame, layout: Layout) -> DataFrame:
    """Revenue, orders and units per ISO order day; rows without one share the null day."""
    return (rows.groupBy(iso_day("order_date").alias("order_day"))
            .agg(exact_sum(layout.amount).alias("revenue"), order_count().alias("order_count"),
                 unit_sum("quantity").alias("units")))


def refunds_by_client(rows: DataFrame, layout: Layout) -> DataFrame:
    """Per client, how many rows carry a negative amount (refunds) and their total.

    Clients without refunds are absent; keys are compared exactly as written.
    """
    a = F.col(layout.amount)
    return (rows.filter(a < F.lit(0.0))
            .groupBy("client_id")
            .agg(F.count(F.lit(1)).alias("refund_rows"), order_count().alias("refund_orders"),
                 exact_sum(a).alias("refund_total"), F.min(a).alias("largest_refund")))


def refund_rate_by_product(rows: DataFrame, layout: Layout) -> DataFrame:
    """Per product key, the share of its value and units that came back as refunds.

    A row with a negative amount is a refund, any other row with a usable
    amount a sale; rows whose amount is null or NaN take no side and are left
    out.  Refunded value and units are counted positive (units as the
    absolute quantity), zero when the product has no refunds.  A rate is null
    when the product sold nothing to compare with.  One grouping pass,
    combined map-side, so a product holding most rows still costs one partial
    row per task.
    """
    a, q = F.col(layout.amount), F.col("quantity")
    sale, refund = a >= F.lit(0.0), a < F.lit(0.0)
    groups = (rows.filter(a.isNotNull() & ~F.isnan(a))
              .groupBy(*layout.product_keys)
              .agg(exact_sum(F.when(sale, a)).alias("sales_value"),
                   F.coalesce(exact_sum(F.when(refund, -a)), F.lit(0.0)).alias("refund_value"),
                   unit_sum(F.when(sale, q)).alias("units_sold"),
                   F.coalesce(unit_sum(F.when(refund, F.abs(q.cast(T.LongType())))),
                              F.lit(0).cast(T.LongType())).alias("units_refunded"),
                   F.count(F.when(refund, F.lit(1))).alias("refund_rows")))
    return groups.select(
        "*",
        F.try_divide(F.col("refund_value"), F.col("sales_value")).alias("value_refund_rate"),
        F.try_divide(F.col("units_refunded").cast(T.DoubleType()),
                     F.col("units_sold").cast(T.DoubleType())).alias("unit_refund_rate"))


def daily_status_sales(rows: DataFrame, layout: Layout) -> DataFrame:
    """Revenue and orders per ISO order day and status as written: the cancellation trend."""
    return (rows.groupBy(iso_day("order_date").alias("order_day"), "status")
            .agg(exact_sum(layout.amount).alias("revenue"), order_count().alias("order_count")))


TOP_K_PRODUCTS_V2_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_quantity_sold DESC, product_id ASC NULLS FIRST, "
    f"product_name ASC NULLS FIRST) AS INTEGER) AS rank, product_id, product_name, total_quantity_sold "
    f"FROM (SELECT product_id, product_name, {sql_unit_sum('quantity')} AS total_quantity_sold "
    f"FROM orders_v2 GROUP BY ALL HAVING SUM(quantity) IS NOT NULL) QUALIFY rank <= {DEFAULT_K}")

TOP_K_CLIENTS_V2_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, client_id ASC NULLS FIRST) AS INTEGER) "
    f"AS rank, client_id, total_spent, order_count FROM (SELECT client_id, "
    f"{sql_exact_sum('total_amount')} AS total_spent, COUNT(order_id) AS order_count FROM orders_v2 "
    f"GROUP BY client_id) WHERE total_spent IS NOT NULL AND NOT isnan(total_spent) "
    f"QUALIFY rank <= {DEFAULT_K}")

HIGH_VALUE_SALES_BY_CLIENT_V2_SQL = (
    f"SELECT client_id, COUNT(order_id) AS high_value_orders, {sql_exact_sum('total_amount')} "
    f"AS high_value_total, MAX(total_amount) AS max_amount FROM orders_v2 WHERE total_amount > 100.0 "
    f"GROUP BY client_id")


def _sql_when_sum(cond: str) -> str:
    return sql_exact_sum(f"(CASE WHEN {cond} THEN total_amount END)")


_COMPLETED = _sql_when_sum("status = 'Completed'")
_PENDING = _sql_when_sum("status = 'Pending'")
_CANCELLED = _sql_when_sum("status = 'Cancelled'")
_OTHER = _sql_when_sum("status IS NULL OR status NOT IN ('Completed', 'Pending', 'Cancelled')")

STATUS_PIVOT_BY_CLIENT_V2_SQL = (
    f"SELECT client_id, {_COMPLETED} AS completed_value, {_PENDING} AS pending_value, "
    f"{_CANCELLED} AS cancelled_value, {_OTHER} AS other_value FROM orders_v2 GROUP BY client_id")

DAILY_SALES_V2_SQL = (
    f"SELECT ({SQL_ISO_DAY}) AS order_day, {sql_exact_sum('total_amount')} AS revenue, "
    f"COUNT(order_id) AS order_count, {sql_unit_sum('quantity')} AS units FROM orders_v2 GROUP BY 1")

DAILY_STATUS_SALES_V2_SQL = (
    f"SELECT ({SQL_ISO_DAY}) AS order_day, status, {sql_exact_sum('total_amount')} AS revenue, "
    f"COUNT(order_id) AS order_count FROM orders_v2 GROUP BY 1, 2")

REFUNDS_BY_CLIENT_V2_SQL = (
    f"SELECT client_id, COUNT(*) AS refund_rows, COUNT(order_id) AS refund_orders, "
    f"{sql_exact_sum('total_amount')} AS refund_total, MIN(total_amount) AS largest_refund "
    f"FROM orders_v2 WHERE total_amount < 0 GROUP BY client_id")

REFUND_RATE_BY_PRODUCT_V2_SQL = (
    f"SELECT *, refund_value / NULLIF(sales_value, 0) AS value_refund_rate, "
    f"CAST(units_refunded AS DOUBLE) / NULLIF(units_sold, 0) AS unit_refund_rate FROM ("
    f"SELECT product_id, product_name, "
    f"{sql_exact_sum('(CASE WHEN total_amount >= 0 THEN total_amount END)')} AS sales_value, "
    f"COALESCE({sql_exact_sum('(CASE WHEN total_amount < 0 THEN -total_amount END)')}, 0) AS refund_value, "
    f"{sql_unit_sum('CASE WHEN total_amount >= 0 THEN quantity END')} AS units_sold, "
    f"COALESCE({sql_unit_sum('CASE WHEN total_amount < 0 THEN abs(CAST(quantity AS BIGINT)) END')}, 0) "
    f"AS units_refunded, COUNT(CASE WHEN total_amount < 0 THEN 1 END) AS refund_rows "
    f"FROM orders_v2 WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) GROUP BY ALL)")
