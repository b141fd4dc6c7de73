"""Clients over time and over both archives: value scores, retention, one directory of names.

A client is a client id without outer spaces, in upper case.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.aggregates import exact_sum, sql_exact_sum
from orderflow.functions.clients import SQL_CLIENT_KEY, client_key
from orderflow.functions.dates import SQL_ISO_DAY, iso_day
from orderflow.functions.ranks import smaller_counts
from orderflow.operators.history import UPSERT_ORDERS_V2_SQL

SCORES = {"recency_score": "last_order_day", "frequency_score": "orders", "monetary_score": "total_spent"}
BEST_SCORE = 5


def client_value_scores(current: DataFrame, best: int = BEST_SCORE) -> DataFrame:
    """Each client's last order day, orders and spend, each scored from 1 to ``best`` against all clients.

    ``current`` holds each order once.  A score is 1 + floor(best * w / n),
    with w of the n clients having a strictly smaller value, so equal values
    score alike; a client without a dated order is last in recency.
    """
    amount = F.col("total_amount")
    clients = (current.groupBy(client_key().alias("client_id")).agg(
        F.max(iso_day()).alias("last_order_day"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.round(exact_sum(F.when(~F.isnan(amount), amount)), 2), F.lit(0.0)).alias("total_spent"))
        .filter(F.col("client_id").isNotNull()))
    measures = {"last_order_day": F.unix_date("last_order_day"), "orders": F.col("orders"), "total_spent": F.col("total_spent")}
    ranks = smaller_counts(clients, measures)
    out = clients
    for score, measure in SCORES.items():
        own = ranks.filter(F.col("measure") == measure).select(F.col("value").alias("_value"), "smaller", "total")
        out = (out.join(own, measures[measure].cast("double").eqNullSafe(F.col("_value")))
               .withColumn(score, (F.floor(F.col("smaller") * best / F.col("total")) + 1).cast(T.IntegerType()))
               .drop("_value", "smaller", "total"))
    return out.select("client_id", "last_order_day", "orders", "total_spent", *SCORES)


def client_retention(orders: DataFrame) -> DataFrame:
    """How many clients of each month's cohort ordered again in each later month.

    A client belongs to the month of its first order.  Rows without a client
    or an ISO date are left out; repeated rows change nothing.
    """
    months = (orders.select(client_key().alias("client"), F.trunc(iso_day(), "month").alias("month"))
              .filter(F.col("client").isNotNull() & F.col("month").isNotNull()).distinct()
              .groupBy("client").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months")))
    since = F.months_between("month", "cohort_month").cast(T.IntegerType())
    active = (months.select("cohort_month", F.explode("months").alias("month"))
              .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("clients")))
    sizes = active.filter(F.col("months_since") == 0).select("cohort_month", F.col("clients").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "clients", "cohort_size", (F.col("clients") / F.col("cohort_size")).alias("retention"))


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form (NFC), for which Spark has no function."""
    return names.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def client_directory(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """One row per client of either archive: its name, the spellings of its id, and its rows.

    Names are compared without case, outer and repeated spaces, and in
    composed form.  The name with most rows wins, in its most frequent
    spelling; ties go to the one first by code point.  Rows are counted per
    written id and name before anything else, so a client with very many rows
    costs a row per spelling.
    """
    key = client_key()
    ids = v1.select("client_id").unionByName(v2.select("client_id")).groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    clients = ids.groupBy(key.alias("client")).agg(F.count("client_id").alias("id_spellings"), F.sum("n").alias("row_count"))
    written = v1.groupBy(key.alias("client"), "client_name").agg(F.count(F.lit(1)).alias("n"))
    spelled = F.trim(F.regexp_replace(composed("client_name"), " +", " "))
    spellings = (written.filter(F.col("client").isNotNull() & F.col("client_name").isNotNull())
                 .select("client", spelled.alias("spelling"), "n").filter(F.col("spelling") != "")
                 .groupBy("client", "spelling").agg(F.sum("n").alias("n")))
    names = spellings.groupBy("client", F.lower("spelling").alias("name")).agg(
        F.sum("n").alias("n"), F.min_by("spelling", F.struct(-F.col("n"), "spelling")).alias("spelling"))
    chosen = names.groupBy("client").agg(F.min_by("spelling", F.struct(-F.col("n"), "name")).alias("client_name"))
    return clients.filter(F.col("client").isNotNull()).join(chosen, "client", "left").select(
        F.col("client").alias("client_id"), "client_name", "id_spellings", "row_count")


_SPENT = "CASE WHEN NOT isnan(total_amount) THEN total_amount END"

CLIENT_VALUE_SCORES_V2_SQL = (
    f"WITH clients AS (SELECT {SQL_CLIENT_KEY} AS client, MAX({SQL_ISO_DAY}) AS last_order_day, COUNT(*) AS orders, "
    f"COALESCE(round({sql_exact_sum(f'({_SPENT})')}, 2), 0) AS total_spent FROM ({UPSERT_ORDERS_V2_SQL}) "
    "GROUP BY 1 HAVING client IS NOT NULL), n AS (SELECT COUNT(*) AS n FROM clients) "
    "SELECT client, last_order_day, orders, total_spent, " + ", ".join(
        f"CAST(1 + floor({BEST_SCORE} * (rank() OVER (ORDER BY {c} NULLS FIRST) - 1) / n) AS INTEGER) AS {score}"
        for score, c in SCORES.items()) + " FROM clients, n")

CLIENT_RETENTION_V2_SQL = (
    f"WITH active AS (SELECT DISTINCT {SQL_CLIENT_KEY} AS client, date_trunc('month', {SQL_ISO_DAY}) AS month FROM orders_v2 "
    f"WHERE {SQL_CLIENT_KEY} IS NOT NULL AND ({SQL_ISO_DAY}) IS NOT NULL), "
    "joined AS (SELECT *, MIN(month) OVER (PARTITION BY client) AS cohort FROM active), "
    "counts AS (SELECT cohort, date_diff('month', cohort, month) AS since, COUNT(*) AS clients FROM joined GROUP BY ALL) "
    "SELECT CAST(cohort AS DATE) AS cohort_month, CAST(since AS INTEGER) AS months_since, clients, size, clients / size FROM counts "
    "JOIN (SELECT cohort, clients AS size FROM counts WHERE since = 0) USING (cohort)")

_NAME = "trim(regexp_replace(nfc_normalize(client_name), ' +', ' ', 'g'))"

CLIENT_DIRECTORY_SQL = (
    "WITH ids AS (SELECT client_id FROM orders_v1 UNION ALL SELECT client_id FROM orders_v2), "
    f"spellings AS (SELECT {SQL_CLIENT_KEY} AS client, {_NAME} AS spelling, COUNT(*) AS n FROM orders_v1 "
    f"WHERE {_NAME} <> '' GROUP BY ALL), "
    "names AS (SELECT client, lower(spelling) AS name, SUM(n) AS n, first(spelling ORDER BY n DESC, spelling) AS spelling "
    "FROM spellings GROUP BY ALL), chosen AS (SELECT client, first(spelling ORDER BY n DESC, name) AS client_name FROM names GROUP BY ALL), "
    f"clients AS (SELECT {SQL_CLIENT_KEY} AS client, COUNT(DISTINCT client_id) AS id_spellings, COUNT(*) AS row_count FROM ids GROUP BY ALL) "
    "SELECT client, client_name, id_spellings, row_count FROM clients LEFT JOIN chosen USING (client) WHERE client IS NOT NULL")
