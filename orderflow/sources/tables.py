"""Typed tables kept by the order pipeline, read from a folder of Parquet files.

``<folder>/<name>.parquet`` holds one table each: ``orders_v1`` and
``orders_v2`` (typed rows with their ``file_id`` and ``line_no``),
``order_files`` (one row per file that arrived) and ``file_lines`` (raw text
of landing files).  Readers return lazy DataFrames, so column pruning and
filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderflow.layouts import Layout


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def archive_name(layout: Layout) -> str:
    return f"orders_{layout.name}"


def orders(spark: SparkSession, folder: str, layout: Layout, *, positions: bool = False) -> DataFrame:
    """The typed archive of one layout: its nine columns, plus file_id/line_no if asked."""
    df = read_table(spark, folder, archive_name(layout))
    cols = layout.columns + (["file_id", "line_no"] if positions else [])
    return df.select(*cols)


def order_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_files")


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "file_lines")
