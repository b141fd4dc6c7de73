"""Ranks over all rows of a table without sending them to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import work_dir


def smaller_counts(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """(measure, value, smaller, total): for each distinct value, how many rows have a smaller one, and all rows.

    All measures are cast to double and null is smaller than any number.
    Rows are counted per value first; the values are then dealt to tasks by
    range, each task adds up its own, and what all earlier tasks hold is added
    from one total per task and measure.  The ranges are written out in
    between, so that they stay the same when a lost task is run again.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
                                for name, value in measures.items()]))
    counts = rows.select(pairs.alias("pair")).groupBy("pair.measure", "pair.value").agg(F.count(F.lit(1)).alias("n"))
    path = work_dir(rows.sparkSession, "value-counts")
    (counts.repartitionByRange("measure", F.col("value").asc_nulls_first())
     .withColumn("part", F.spark_partition_id()).write.parquet(path))
    counts = rows.sparkSession.read.parquet(path)
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("measure", "part").agg(F.sum("n").alias("n")).select(
        "measure", "part", F.sum("n").over(before("measure").orderBy("part")).alias("earlier"),
        F.sum("n").over(Window.partitionBy("measure")).alias("total"))
    inside = F.sum("n").over(before("measure", "part").orderBy(F.col("value").asc_nulls_first()))
    return counts.withColumn("inside", inside).join(totals, ["measure", "part"]).select(
        "measure", "value", (F.coalesce("inside", F.lit(0)) + F.coalesce("earlier", F.lit(0))).alias("smaller"), "total")
