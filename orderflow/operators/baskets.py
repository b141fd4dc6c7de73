"""What is bought together: pairs of products within baskets, and each product's best companions.

A basket is the set of products that one client ordered on one day.  Its
products are paired inside the tasks that hold it and counted there before
anything is shuffled.  A basket of n products gives n * n / 2 pairs, so a
large one is cut into parts that go to different tasks; each part pairs its
own products with all that follow them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.clients import SQL_CLIENT_KEY, client_key
from orderflow.functions.dates import SQL_ISO_DAY, iso_day

DEFAULT_COMPANIONS = 5
PART_PRODUCTS = 200  # products of a basket that one row pairs with the rest
PART_TASKS = 4  # tasks for the parts of large baskets, for each shuffle partition


def baskets(orders: DataFrame) -> DataFrame:
    """(client, day, products): the distinct products of each client and day, sorted.

    Rows without a client, product or ISO date are left out.  Repeated rows
    fall away before the shuffle, so a client with very many rows sends each
    product of a day once per task.
    """
    known = (orders.select(client_key().alias("client"), iso_day().alias("day"), "product_id")
             .filter(F.col("client").isNotNull() & F.col("day").isNotNull() & F.col("product_id").isNotNull()))
    return known.distinct().groupBy("client", "day").agg(F.sort_array(F.collect_set("product_id")).alias("products"))


def pair_counts(sets: DataFrame, items: str, part: int = PART_PRODUCTS) -> DataFrame:
    """(a, b, together): in how many sets two items a < b stand together.

    ``items`` names a column of sorted arrays without repeats.
    """
    size = F.size(items)
    small = sets.filter(size <= part).select(F.col(items).alias("own"), F.col(items).alias("rest"))
    starts = F.explode(F.sequence(F.lit(1), size, F.lit(int(part))))
    # The parts are short rows with very many pairs.  Without a number of partitions Spark
    # would put them together by their bytes, and one task would make all the pairs.
    tasks = PART_TASKS * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large = (sets.filter(size > part).select(items, starts.alias("start")).repartition(tasks, F.xxhash64(items, "start"))
             .select(F.slice(items, F.col("start"), F.lit(int(part))).alias("own"),
                     F.slice(items, F.col("start"), F.size(items)).alias("rest")))
    pairs = (small.unionByName(large).select(F.explode("own").alias("a"), "rest")
             .select("a", F.explode("rest").alias("b")).filter(F.col("a") < F.col("b")))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def also_bought(orders: DataFrame, k: int = DEFAULT_COMPANIONS, part: int = PART_PRODUCTS) -> DataFrame:
    """For each product the ``k`` others that share most baskets with it, ties by product id."""
    sets = baskets(orders)
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("also_bought")),
                                  F.struct(F.col("b").alias("product_id"), F.col("a").alias("also_bought"))))
    order = Window.partitionBy("product_id").orderBy(F.col("together").desc(), "also_bought")
    # A rank filter right above the window lets each task keep only its own first k before the shuffle.
    first = (pair_counts(sets, "products", part).select(both_ways.alias("pair"), "together").select("pair.*", "together")
             .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= int(k)))
    held = sets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))
    return first.join(held, "product_id").select(
        "product_id", F.col("rank").cast(T.IntegerType()).alias("rank"), "also_bought",
        F.col("together").alias("baskets_together"), (F.col("together") / F.col("held")).alias("share"))


ALSO_BOUGHT_V2_SQL = (
    f"WITH held AS (SELECT DISTINCT {SQL_CLIENT_KEY} AS client, {SQL_ISO_DAY} AS day, product_id FROM orders_v2 "
    f"WHERE {SQL_CLIENT_KEY} IS NOT NULL AND ({SQL_ISO_DAY}) IS NOT NULL AND product_id IS NOT NULL), "
    "pairs AS (SELECT a.product_id, b.product_id AS also_bought, COUNT(*) AS together FROM held a JOIN held b "
    "ON a.client = b.client AND a.day = b.day AND a.product_id <> b.product_id GROUP BY ALL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, also_bought) AS rank FROM pairs) "
    "SELECT product_id, CAST(rank AS INTEGER), also_bought, together, together / n FROM ranked "
    f"JOIN (SELECT product_id, COUNT(*) AS n FROM held GROUP BY 1) USING (product_id) WHERE rank <= {DEFAULT_COMPANIONS}")
