"""The V1 archive in the V2 layout, with each order's product id looked up by its name and price.

The V2 archive is first reduced to one row per name and price, which says
whether these name one product, several or none.  A lookup therefore never
multiplies an order, however common its name, and a name that a third of all
orders share meets a single row.  What cannot be resolved is set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.layouts import V2

FOUND, AMBIGUOUS, UNKNOWN = "found", "ambiguous", "unknown"


def product_lookup(v2: DataFrame) -> DataFrame:
    """(name, price, product_id, resolution) for each name and price that V2 rows with a product id hold."""
    ids = (v2.filter(F.col("product_id").isNotNull() & F.col("product_name").isNotNull()
                     & F.col("unit_price").isNotNull() & ~F.isnan("unit_price"))
           .groupBy(F.col("product_name").alias("_name"), F.col("unit_price").alias("_price"))
           .agg(F.min("product_id").alias("least"), F.max("product_id").alias("most")))
    one = F.col("least") == F.col("most")
    return ids.select("_name", "_price", F.when(one, F.col("least")).alias("product_id"),
                      F.when(one, F.lit(FOUND)).otherwise(F.lit(AMBIGUOUS)).alias("resolution"))


def as_v2(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """Every V1 row in the V2 layout, with its ``resolution``, ``file_id`` and ``line_no``."""
    joined = v1.join(product_lookup(v2), (F.col("product") == F.col("_name")) & (F.col("price") == F.col("_price")), "left")
    return joined.select(
        "order_id", "client_id", "product_id", F.col("product").alias("product_name"), "quantity",
        F.col("price").alias("unit_price"), F.col("total").alias("total_amount"), "order_date", "status",
        F.coalesce("resolution", F.lit(UNKNOWN)).alias("resolution"), "file_id", "line_no")


def write_migrated(v1: DataFrame, v2: DataFrame, out_dir: str) -> None:
    """Write each row into the ``resolution`` it got, in one pass."""
    as_v2(v1, v2).write.partitionBy("resolution").parquet(out_dir)


def _written(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in V2.schema)
                             + ", resolution string, file_id long, line_no int").parquet(out_dir)


def migrated_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orders that got a product id, in the V2 layout."""
    return _written(spark, out_dir).filter(F.col("resolution") == FOUND).select(*V2.columns, "file_id", "line_no")


def set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    """The orders whose name and price fit several products or none."""
    return _written(spark, out_dir).filter(F.col("resolution") != FOUND)


def all_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return _written(spark, out_dir).select(*V2.columns, "resolution", "file_id", "line_no")


_ID = "product_id IS NOT NULL AND unit_price IS NOT NULL AND NOT isnan(unit_price)"

MIGRATE_V1_ARCHIVE_SQL = (
    "SELECT order_id, client_id, CASE WHEN n = 1 THEN one END AS product_id, product AS product_name, quantity, "
    "price AS unit_price, total AS total_amount, order_date, status, "
    "CASE WHEN n = 1 THEN 'found' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS resolution, file_id, line_no "
    "FROM orders_v1 LEFT JOIN (SELECT product_name, unit_price, COUNT(DISTINCT product_id) AS n, MIN(product_id) AS one "
    f"FROM orders_v2 WHERE {_ID} GROUP BY ALL) p ON product = p.product_name AND price = p.unit_price")
