"""Data-quality findings over the typed archives.

These explain why a report splits or drops rows: one client id under several
names, one product id under several names, repeated orders, amounts that do
not match quantity times price, null cells left by unparsable CSV cells, and
order dates that are not ISO dates.  Distinct counts are done as two grouped
aggregations (key and value first, then key), each combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.dates import SQL_ISO_DAY, iso_day

MISMATCH_TOLERANCE = 0.0099


def name_variants(rows: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Ids written with two or more distinct names (compared exactly), with their row count."""
    per_name = (rows.filter(F.col(id_col).isNotNull() & F.col(name_col).isNotNull())
                .groupBy(id_col, name_col).agg(F.count(F.lit(1)).alias("n")))
    return (per_name.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("names"), F.sum("n").cast(T.LongType()).alias("row_count"))
            .filter(F.col("names") >= 2))


def repeated_orders(rows: DataFrame, version_cols: list[str]) -> DataFrame:
    """Order ids found in two or more rows: copies, distinct files and distinct versions.

    A version is one combination of the other columns; nulls equal nulls and
    NaN equals NaN, as in any Spark grouping.  Ids are counted first, so only
    the rows of repeated ids go through the distinct counts.
    """
    again = rows.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n >= 2 and order_id is not null")
    return (rows.join(again, "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("file_id").alias("files"),
                 F.count_distinct(F.struct(*version_cols)).alias("versions")))


def amount_mismatch(rows: DataFrame, amount: str, price: str) -> DataFrame:
    """Rows whose amount differs from quantity times price by more than the tolerance."""
    q, p, a = F.col("quantity"), F.col(price), F.col(amount)
    product = q.cast(T.DoubleType()) * p
    ok = q.isNotNull() & p.isNotNull() & a.isNotNull() & ~F.isnan(p) & ~F.isnan(a)
    return (rows.filter(ok & (F.abs(a - product) > F.lit(MISMATCH_TOLERANCE)))
            .select("order_id", "file_id", "line_no", "quantity", p.alias(price), a.alias(amount),
                    F.round(product, 2).alias("expected")))


def null_profile(rows: DataFrame) -> DataFrame:
    """One row per column: how many of its cells are null, and the table's row count."""
    cols = rows.columns
    counts = rows.agg(F.count(F.lit(1)).alias("row_count"),
                      *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    stacked = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, nulls)", "row_count")


def unparsable_dates(rows: DataFrame) -> DataFrame:
    """Distinct non-null order dates that are not exact ISO calendar dates, with their frequency."""
    return (rows.filter(F.col("order_date").isNotNull() & iso_day("order_date").isNull())
            .groupBy("order_date").agg(F.count(F.lit(1)).alias("row_count")))


CLIENT_NAME_VARIANTS_V1_SQL = (
    "SELECT client_id, COUNT(DISTINCT client_name) AS names, COUNT(*) AS row_count FROM orders_v1 "
    "WHERE client_id IS NOT NULL AND client_name IS NOT NULL GROUP BY client_id "
    "HAVING COUNT(DISTINCT client_name) >= 2")

PRODUCT_NAME_VARIANTS_V2_SQL = (
    "SELECT product_id, COUNT(DISTINCT product_name) AS names, COUNT(*) AS row_count FROM orders_v2 "
    "WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_id "
    "HAVING COUNT(DISTINCT product_name) >= 2")

REPEATED_ORDERS_V2_SQL = (
    "SELECT order_id, COUNT(*) AS row_count, COUNT(DISTINCT file_id) AS files, "
    "COUNT(DISTINCT (client_id, product_id, product_name, quantity, unit_price, total_amount, "
    "order_date, status)) AS versions FROM orders_v2 WHERE order_id IS NOT NULL GROUP BY order_id "
    "HAVING COUNT(*) >= 2")

AMOUNT_MISMATCH_V2_SQL = (
    "SELECT order_id, file_id, line_no, quantity, unit_price, total_amount, "
    "round(quantity * unit_price, 2) AS expected FROM orders_v2 WHERE quantity IS NOT NULL "
    "AND unit_price IS NOT NULL AND total_amount IS NOT NULL AND NOT isnan(unit_price) "
    f"AND NOT isnan(total_amount) AND abs(total_amount - quantity * unit_price) > {MISMATCH_TOLERANCE}")

_V2_ALL = ["order_id", "client_id", "product_id", "product_name", "quantity", "unit_price",
           "total_amount", "order_date", "status", "file_id", "line_no"]

NULL_PROFILE_V2_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) - COUNT({c}) AS nulls, COUNT(*) AS row_count FROM orders_v2"
    for c in _V2_ALL)

UNPARSABLE_DATES_V2_SQL = (
    f"SELECT order_date, COUNT(*) AS row_count FROM orders_v2 WHERE order_date IS NOT NULL "
    f"AND ({SQL_ISO_DAY}) IS NULL GROUP BY order_date")
