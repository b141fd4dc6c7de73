"""Streams of order rows: typed archive files as they arrive, and landing lines with positions.

``stream_archive`` follows a folder of Parquet files holding typed rows (the
layout's columns plus ``file_id``, ``line_no`` and ``arrived_at``); new files
are read in the order of their modification time.

``stream_landing_lines`` follows a landing folder of raw CSV files line by line.
Large files are split over tasks; ``numbered`` then gives every line of a
micro-batch its file name and 1-based line number, so the typed rows keep
their source position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.layouts import Layout, with_arrival_time
from orderflow.sources.csv_files import SEEN_PATHS_MAX_AGE


def stream_archive(spark: SparkSession, folder: str, layout: Layout,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(with_arrival_time(layout)).option("maxFileAge", SEEN_PATHS_MAX_AGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(folder)


def stream_typed(spark: SparkSession, folder: str, layout: Layout,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a Parquet table of typed rows in the layout (for example a file sink's output)."""
    r = spark.readStream.schema(layout.schema).option("maxFileAge", SEEN_PATHS_MAX_AGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.parquet(folder)


def file_name(path: str) -> Column:
    """The plain file name of a path as Spark reports it, URL-encoded (a ``+`` in it is a plus sign)."""
    return F.url_decode(F.replace(F.regexp_extract(path, r"([^/]*)$", 1), F.lit("+"), F.lit("%2B")))


def stream_landing_lines(spark: SparkSession, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """(text, file_path, block): the lines of a watched folder, read in blocks by many tasks.

    ``block`` is where the block starts in its file; ``numbered`` turns it
    into line numbers.
    """
    r = (spark.readStream.format("text").option("lineSep", "\n")
         .option("maxFileAge", SEEN_PATHS_MAX_AGE))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return r.load(folder).select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("file_path"),
                                 F.col("_metadata.file_block_start").alias("block"))


def numbered(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, text) for one batch of landing lines.

    Lines are numbered within their block, and what a file's earlier blocks
    hold is added.  The lines must come as the file scan gives them, a block's
    lines in order.
    """
    place = F.row_number().over(Window.partitionBy("file_path", "block").orderBy("_order"))
    counts = lines.groupBy("file_path", "block").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("file_path", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return (lines.withColumn("_order", F.monotonically_increasing_id()).withColumn("place", place)
            .join(before, ["file_path", "block"])
            .select(file_name("file_path").alias("file_name"), (F.col("before") + F.col("place")).cast(T.IntegerType()).alias("line_no"),
                    "text"))
