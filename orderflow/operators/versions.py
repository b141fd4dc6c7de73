"""Every version of an order and when it was valid, and whether two archives agree on the latest ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.layouts import Layout
from orderflow.operators.combined import v1_as_common, v2_as_common
from orderflow.operators.history import ARRIVAL, latest_by_version

COMPARED = ("client_id", "product_name", "quantity", "unit_price", "total_amount", "order_date", "status")


def order_history(rows: DataFrame, layout: Layout) -> DataFrame:
    """One row per version of each order: the layout's columns, ``version``, ``valid_from``, ``valid_to``.

    ``rows`` carry their arrival (see ``with_arrival``).  A row starts a
    version when a value differs from the order's row before it, null being
    equal to null and NaN to NaN; other rows add nothing.  Versions from one
    file can begin at the same time; all but the last of them were valid for
    no time at all.  Rows without an order id are left out.
    """
    arrived = Window.partitionBy("order_id").orderBy(*ARRIVAL)
    values = F.struct(*[F.col(c) for c in layout.columns])
    changed = (rows.filter(F.col("order_id").isNotNull()).select(*layout.columns, *ARRIVAL)
               .withColumn("_new", ~values.eqNullSafe(F.lag(values).over(arrived))).filter("_new"))
    return changed.select(*layout.columns, F.row_number().over(arrived).cast(T.IntegerType()).alias("version"),
                          F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(arrived).alias("valid_to"))


def orders_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The orders as they stood at a moment: every report over them gives what it gave then."""
    at = F.lit(moment)
    return (history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .drop("version", "valid_from", "valid_to"))


def reconcile(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """One row per order of either archive: where it was found, both amounts, and the columns that differ.

    Both sides carry their arrival; an order's last row counts.  ``differing``
    is null for an order that only one archive holds.
    """
    def current(common: DataFrame, side: str) -> DataFrame:
        last = latest_by_version(common.select("order_id", *COMPARED, *ARRIVAL), "order_id")
        return last.select("order_id", F.struct(*COMPARED).alias(side))

    one, two = current(v1_as_common(v1, *ARRIVAL), "v1"), current(v2_as_common(v2, *ARRIVAL), "v2")
    both = F.col("v1").isNotNull() & F.col("v2").isNotNull()
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"v1.{c}").eqNullSafe(F.col(f"v2.{c}")), F.lit(c)) for c in COMPARED]))
    return one.join(two, "order_id", "full").select(
        "order_id", F.when(both, F.lit("both")).when(F.col("v1").isNotNull(), F.lit("v1")).otherwise(F.lit("v2")).alias("found"),
        F.col("v1.total_amount").alias("amount_v1"), F.col("v2.total_amount").alias("amount_v2"),
        F.when(both, differing).alias("differing"))


_V2_VALUES = "client_id, product_id, product_name, quantity, unit_price, total_amount, order_date, status"
_ORDER = "(PARTITION BY order_id ORDER BY arrived_at, file_id, line_no)"

ORDER_HISTORY_V2_SQL = (
    f"WITH arrived AS (SELECT o.*, arrived_at, row({_V2_VALUES}) AS vals FROM orders_v2 o "
    "LEFT JOIN order_files USING (file_id) WHERE order_id IS NOT NULL), "
    f"marked AS (SELECT *, lag(vals) OVER {_ORDER} AS old, row_number() OVER {_ORDER} AS n FROM arrived) "
    f"SELECT order_id, {_V2_VALUES}, CAST(row_number() OVER {_ORDER} AS INTEGER) AS version, arrived_at AS valid_from, "
    f"lead(arrived_at) OVER {_ORDER} AS valid_to FROM marked WHERE n = 1 OR vals IS DISTINCT FROM old")


def _current_sql(table: str) -> str:
    return (f"(SELECT * FROM (SELECT o.*, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at DESC, file_id DESC, "
            f"line_no DESC) AS n FROM {table} o LEFT JOIN order_files USING (file_id) WHERE order_id IS NOT NULL) WHERE n = 1)")


RECONCILE_LAYOUTS_SQL = (
    "SELECT order_id, CASE WHEN a.n IS NULL THEN 'v2' WHEN b.n IS NULL THEN 'v1' ELSE 'both' END AS found, "
    "a.total AS amount_v1, b.total_amount AS amount_v2, CASE WHEN a.n = 1 AND b.n = 1 THEN list_filter(["
    + ", ".join(f"CASE WHEN a.{one} IS DISTINCT FROM b.{two} THEN '{two}' END" for one, two in
                zip(("client_id", "product", "quantity", "price", "total", "order_date", "status"), COMPARED))
    + f"], lambda x: x IS NOT NULL) END AS differing FROM {_current_sql('orders_v1')} a "
    f"FULL JOIN {_current_sql('orders_v2')} b USING (order_id)")
