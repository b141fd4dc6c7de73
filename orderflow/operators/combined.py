"""Both layouts as one table, and the client and product reports over it.

The layouts are never merged row by row: an order present in both counts
twice.  V1 ``product``/``price``/``total`` map to ``product_name``/
``unit_price``/``total_amount``; the column a layout lacks is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.aggregates import (exact_mean, exact_sum, order_count, sql_exact_mean,
                                            sql_exact_sum, sql_unit_sum, unit_sum)

COMMON_COLUMNS = ["layout", "order_id", "client_id", "client_name", "product_id", "product_name",
                  "quantity", "unit_price", "total_amount", "order_date", "status"]


def v1_as_common(v1: DataFrame, *more: str) -> DataFrame:
    return v1.select(F.lit("v1").alias("layout"), "order_id", "client_id", "client_name",
                     F.lit(None).cast(T.StringType()).alias("product_id"),
                     F.col("product").alias("product_name"), "quantity",
                     F.col("price").alias("unit_price"), F.col("total").alias("total_amount"),
                     "order_date", "status", *more)


def v2_as_common(v2: DataFrame, *more: str) -> DataFrame:
    return v2.select(F.lit("v2").alias("layout"), "order_id", "client_id",
                     F.lit(None).cast(T.StringType()).alias("client_name"), "product_id",
                     "product_name", "quantity", "unit_price", "total_amount", "order_date", "status", *more)


def union_layouts(v1: DataFrame, v2: DataFrame, *more: str) -> DataFrame:
    """Every V1 and V2 row in the common layout, tagged with its layout; ``more`` names further columns of both."""
    return v1_as_common(v1, *more).unionByName(v2_as_common(v2, *more))


def sales_by_client_all_layouts(common: DataFrame, sort: bool = True) -> DataFrame:
    out = common.groupBy("client_id").agg(exact_sum("total_amount").alias("total_spent"),
                                          order_count().alias("order_count"),
                                          exact_mean("total_amount").alias("avg_order_value"))
    if sort:
        out = out.orderBy(F.col("total_spent").desc_nulls_last(), F.col("client_id").asc_nulls_first())
    return out


def sales_by_product_name_all_layouts(common: DataFrame) -> DataFrame:
    return (common.groupBy("product_name")
            .agg(exact_sum("total_amount").alias("product_sales"),
                 unit_sum("quantity").alias("total_quantity"),
                 order_count().alias("order_count"))
            .orderBy(F.col("product_sales").desc_nulls_last(), F.col("product_name").asc_nulls_first()))


_UNION_SQL = ("(SELECT 'v1' AS layout, order_id, client_id, client_name, CAST(NULL AS VARCHAR) AS product_id, "
              "product AS product_name, quantity, price AS unit_price, total AS total_amount, order_date, status "
              "FROM orders_v1 UNION ALL SELECT 'v2', order_id, client_id, CAST(NULL AS VARCHAR), product_id, "
              "product_name, quantity, unit_price, total_amount, order_date, status FROM orders_v2)")

UNION_ORDERS_LAYOUTS_SQL = f"SELECT * FROM {_UNION_SQL}"

SALES_BY_CLIENT_ALL_LAYOUTS_SQL = (
    f"SELECT client_id, {sql_exact_sum('total_amount')} AS total_spent, COUNT(order_id) AS order_count, "
    f"{sql_exact_mean('total_amount')} AS avg_order_value FROM {_UNION_SQL} GROUP BY client_id "
    f"ORDER BY total_spent DESC NULLS LAST, client_id ASC NULLS FIRST")

SALES_BY_PRODUCT_NAME_ALL_LAYOUTS_SQL = (
    f"SELECT product_name, {sql_exact_sum('total_amount')} AS product_sales, "
    f"{sql_unit_sum('quantity')} AS total_quantity, COUNT(order_id) AS order_count FROM {_UNION_SQL} "
    f"GROUP BY product_name ORDER BY product_sales DESC NULLS LAST, product_name ASC NULLS FIRST")
