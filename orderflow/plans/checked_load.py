"""Both landing folders loaded into one order table, after each file's header was checked.

A file without its folder's header is set aside whole: its cells would land in
the wrong columns.  The load folder holds two tables: ``files``, every file
that was looked at, with the reason if it was rejected, and ``orders``, the
rows of the others in the common layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.layouts import V1, V2
from orderflow.operators.combined import union_layouts
from orderflow.session import join_path
from orderflow.sources.landing import file_audit, landing_folder, parse_lines


def checked_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The files a stream would read, with ``reason``: empty, wrong_header, or null for a good file."""
    reason = F.when(F.col("lines") == 0, "empty").when(~F.col("header_ok"), "wrong_header")
    return (file_audit(lines, files).filter(F.col("verdict") == "read")
            .select("file_id", "folder", "file_name", reason.alias("reason")))


def write_checked_landing(lines: DataFrame, files: DataFrame, out_dir: str) -> None:
    """Check every file, then load those with the right header."""
    checked = join_path(out_dir, "files")
    checked_files(lines, files).write.parquet(checked)
    good = lines.sparkSession.read.parquet(checked).filter(F.col("reason").isNull())

    def rows(layout):
        own = good.filter(F.col("folder") == landing_folder(layout)).select("file_id")
        return parse_lines(lines.join(own, "file_id", "left_semi"), layout)

    union_layouts(rows(V1), rows(V2), "file_id", "line_no").write.parquet(join_path(out_dir, "orders"))


def loaded_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(out_dir, "orders"))


def rejected_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each rejected file once, with its reason."""
    return spark.read.parquet(join_path(out_dir, "files")).filter(F.col("reason").isNotNull())
