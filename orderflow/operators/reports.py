"""The seven order reports and the summary statistics, for either layout.

Each function takes an order DataFrame in the given layout -- a batch read of
an archive or a streaming read of a folder -- and returns the report.  All
rows count: every status, repeated rows and repeated order ids.  Group keys
are compared exactly as written and null is a key value.  Money is summed
with ``exact_sum`` so a report does not depend on partitioning or batching.

Output modes when streamed: the two row feeds (``raw_orders``,
``high_value_orders``) are append queries; the other reports are running
summaries for complete mode (or update mode with ``sort=False``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.aggregates import (above, exact_mean, exact_sum, order_count,
                                            sql_exact_mean, sql_exact_sum, sql_unit_sum, unit_sum)
from orderflow.layouts import V1, V2, Layout

DEFAULT_THRESHOLD = 100


def ranking_order(measure: str, keys) -> list:
    """Highest measure first, nulls last; ties broken by the keys so output repeats."""
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]


def _ordered(df: DataFrame, measure: str, keys, sort: bool) -> DataFrame:
    return df.orderBy(*ranking_order(measure, keys)) if sort else df


def raw_orders(df: DataFrame, layout: Layout) -> DataFrame:
    """The row feed: every order row in the nine layout columns, unchanged."""
    return df.select(*layout.columns)


def total_sales(df: DataFrame, layout: Layout) -> DataFrame:
    """One row: revenue, count of non-null order ids and mean order value."""
    a = layout.amount
    return df.agg(exact_sum(a).alias("total_sales"),
                  order_count().alias("total_orders"),
                  exact_mean(a).alias("avg_order_value"))


def sales_by_product(df: DataFrame, layout: Layout, sort: bool = True) -> DataFrame:
    """Revenue, units and orders per product key; V2 adds the plain mean unit price."""
    a = layout.amount
    aggs = [exact_sum(a).alias("product_sales"),
            unit_sum("quantity").alias("total_quantity"),
            order_count().alias("order_count")]
    if layout.mean_price_in_product_report:
        aggs.append(exact_mean(layout.price).alias("avg_unit_price"))
    out = df.groupBy(*layout.product_keys).agg(*aggs)
    return _ordered(out, "product_sales", layout.product_keys, sort)


def sales_by_client(df: DataFrame, layout: Layout, sort: bool = True) -> DataFrame:
    """Spend, orders and mean order value per client key (V1: id and name; V2: id)."""
    a = layout.amount
    out = df.groupBy(*layout.client_keys).agg(exact_sum(a).alias("total_spent"),
                                              order_count().alias("order_count"),
                                              exact_mean(a).alias("avg_order_value"))
    return _ordered(out, "total_spent", layout.client_keys, sort)


def orders_by_status(df: DataFrame, layout: Layout) -> DataFrame:
    """Order count and value per status exactly as written; row order is not defined."""
    return df.groupBy("status").agg(order_count().alias("order_count"),
                                    exact_sum(layout.amount).alias("total_value"))


def high_value_orders(df: DataFrame, layout: Layout, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Rows whose amount is strictly above the threshold (NaN counts as above)."""
    return (df.filter(above(layout.amount, threshold))
              .select(*layout.high_value_columns))


def top_products(df: DataFrame, layout: Layout, sort: bool = True) -> DataFrame:
    """Every product ranked by units sold; there is no limit."""
    out = df.groupBy(*layout.product_keys).agg(unit_sum("quantity").alias("total_quantity_sold"))
    return _ordered(out, "total_quantity_sold", layout.product_keys, sort)


def order_statistics(df: DataFrame, layout: Layout) -> DataFrame:
    """One row: min, max, mean and sum of quantities and of amounts."""
    q, a = F.col("quantity"), F.col(layout.amount)
    return df.agg(F.min(q).alias("min_quantity"),
                  F.max(q).alias("max_quantity"),
                  F.avg(q).cast(T.DoubleType()).alias("avg_quantity"),
                  unit_sum(q).alias("sum_quantity"),
                  F.min(a).alias("min_amount"),
                  F.max(a).alias("max_amount"),
                  exact_mean(a).alias("avg_amount"),
                  exact_sum(a).alias("sum_amount"))


# name -> (function, streaming output mode); the seven reports of one layout.
REPORTS = {
    "raw_orders": (raw_orders, "append"),
    "total_sales": (total_sales, "complete"),
    "sales_by_product": (sales_by_product, "complete"),
    "sales_by_client": (sales_by_client, "complete"),
    "orders_by_status": (orders_by_status, "complete"),
    "high_value_orders": (high_value_orders, "append"),
    "top_products": (top_products, "complete"),
}


def report_names(layout: Layout) -> list[str]:
    return [f"{name}_{layout.name}" for name in REPORTS]


def report_order(base: str, layout: Layout) -> list | None:
    """How a report's rows are ordered, or None when row order is not part of it.

    Live summaries are written unsorted and sorted when read, so no batch
    pays for a global sort of every key.
    """
    return {
        "sales_by_product": ranking_order("product_sales", layout.product_keys),
        "sales_by_client": ranking_order("total_spent", layout.client_keys),
        "top_products": ranking_order("total_quantity_sold", layout.product_keys),
    }.get(base)


def build_report(base: str, df: DataFrame, layout: Layout, threshold: float = DEFAULT_THRESHOLD,
                 sort: bool = True) -> DataFrame:
    """Report ``base`` (a key of ``REPORTS``) over ``df``; unsorted when ``sort`` is false."""
    if base == "high_value_orders":
        return high_value_orders(df, layout, threshold)
    if base in ("sales_by_product", "sales_by_client", "top_products"):
        return REPORTS[base][0](df, layout, sort=sort)
    return REPORTS[base][0](df, layout)


# ---------------------------------------------------------------------------
# The same reports as SQL over a view named orders_v1 / orders_v2 (DuckDB).

def _table(layout: Layout) -> str:
    return f"orders_{layout.name}"


def _keys(keys) -> str:
    return ", ".join(keys)


def _order_by(measure: str, keys) -> str:
    return f"ORDER BY {measure} DESC NULLS LAST, " + ", ".join(f"{k} ASC NULLS FIRST" for k in keys)


def raw_orders_sql(layout: Layout) -> str:
    return f"SELECT {_keys(layout.columns)} FROM {_table(layout)}"


def total_sales_sql(layout: Layout) -> str:
    a = layout.amount
    return (f"SELECT {sql_exact_sum(a)} AS total_sales, COUNT(order_id) AS total_orders, "
            f"{sql_exact_mean(a)} AS avg_order_value FROM {_table(layout)}")


def sales_by_product_sql(layout: Layout) -> str:
    a, k = layout.amount, layout.product_keys
    mean = f", {sql_exact_mean(layout.price)} AS avg_unit_price" if layout.mean_price_in_product_report else ""
    return (f"SELECT {_keys(k)}, {sql_exact_sum(a)} AS product_sales, "
            f"{sql_unit_sum('quantity')} AS total_quantity, COUNT(order_id) AS order_count{mean} "
            f"FROM {_table(layout)} GROUP BY {_keys(k)} {_order_by('product_sales', k)}")


def sales_by_client_sql(layout: Layout) -> str:
    a, k = layout.amount, layout.client_keys
    return (f"SELECT {_keys(k)}, {sql_exact_sum(a)} AS total_spent, COUNT(order_id) AS order_count, "
            f"{sql_exact_mean(a)} AS avg_order_value FROM {_table(layout)} GROUP BY {_keys(k)} "
            f"{_order_by('total_spent', k)}")


def orders_by_status_sql(layout: Layout) -> str:
    return (f"SELECT status, COUNT(order_id) AS order_count, {sql_exact_sum(layout.amount)} AS total_value "
            f"FROM {_table(layout)} GROUP BY status")


def high_value_orders_sql(layout: Layout, threshold: float = DEFAULT_THRESHOLD) -> str:
    return (f"SELECT {_keys(layout.high_value_columns)} FROM {_table(layout)} "
            f"WHERE {layout.amount} > {float(threshold)}")


def top_products_sql(layout: Layout) -> str:
    k = layout.product_keys
    return (f"SELECT {_keys(k)}, {sql_unit_sum('quantity')} AS total_quantity_sold FROM {_table(layout)} "
            f"GROUP BY {_keys(k)} {_order_by('total_quantity_sold', k)}")


def order_statistics_sql(layout: Layout) -> str:
    a = layout.amount
    return (f"SELECT MIN(quantity) AS min_quantity, MAX(quantity) AS max_quantity, "
            f"AVG(quantity) AS avg_quantity, {sql_unit_sum('quantity')} AS sum_quantity, "
            f"MIN({a}) AS min_amount, MAX({a}) AS max_amount, {sql_exact_mean(a)} AS avg_amount, "
            f"{sql_exact_sum(a)} AS sum_amount FROM {_table(layout)}")


RAW_ORDERS_V1_SQL = raw_orders_sql(V1)
RAW_ORDERS_V2_SQL = raw_orders_sql(V2)
TOTAL_SALES_V1_SQL = total_sales_sql(V1)
TOTAL_SALES_V2_SQL = total_sales_sql(V2)
SALES_BY_PRODUCT_V1_SQL = sales_by_product_sql(V1)
SALES_BY_PRODUCT_V2_SQL = sales_by_product_sql(V2)
SALES_BY_CLIENT_V1_SQL = sales_by_client_sql(V1)
SALES_BY_CLIENT_V2_SQL = sales_by_client_sql(V2)
ORDERS_BY_STATUS_V1_SQL = orders_by_status_sql(V1)
ORDERS_BY_STATUS_V2_SQL = orders_by_status_sql(V2)
HIGH_VALUE_ORDERS_V1_SQL = high_value_orders_sql(V1)
HIGH_VALUE_ORDERS_V2_SQL = high_value_orders_sql(V2)
TOP_PRODUCTS_V1_SQL = top_products_sql(V1)
TOP_PRODUCTS_V2_SQL = top_products_sql(V2)
ORDER_STATISTICS_V1_SQL = order_statistics_sql(V1)
ORDER_STATISTICS_V2_SQL = order_statistics_sql(V2)
