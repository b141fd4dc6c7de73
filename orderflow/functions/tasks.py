"""Tasks that grow in number with a table, not in size.

Spark makes as many tasks after a shuffle as the session's settings say,
however many rows there are, so what one task sorts or keeps would grow with
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000


def shuffle_tasks(spark: SparkSession, rows: int) -> int:
    """One task for every 500,000 rows, but no fewer than the session's settings say."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(rows) // ROWS_PER_TASK))


def dealt_by_key(rows: DataFrame, *keys: str, total: int | None = None) -> DataFrame:
    """The rows dealt by key to enough tasks for ``total`` rows (counted if not given).

    Tables for which the session's number of tasks will do are left as they
    are: Spark then combines rows with equal keys before it shuffles them.
    """
    spark = rows.sparkSession
    tasks = shuffle_tasks(spark, rows.count() if total is None else total)
    return rows.repartition(tasks, *keys) if tasks > shuffle_tasks(spark, 0) else rows
