"""Every readable landed order in one table, whatever folder its file was put into.

A file's own header says how its columns are laid out, so a file in the wrong
folder is loaded like any other.  Cells that a strict load would turn into
nulls are mended where their meaning is plain: currency signs, decimal
commas, whole numbers written as decimals, American dates, the case of known
statuses.  What still can't be read is null.

The folder holds two tables: ``files``, every landing file with its layout,
or the reason why it was set aside, and ``lines``, split by outcome into
``order`` rows and lines ``aside`` that have no readable order id, with their
text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.clients import client_key
from orderflow.functions.csvline import DOUBLE_PATTERN, cell_column, strip_bom, strip_cr, with_cells
from orderflow.functions.dates import iso_day
from orderflow.layouts import V1, V2
from orderflow.session import join_path
from orderflow.sources.landing import LANDING_FOLDERS, data_lines, file_verdicts

KNOWN_STATUSES = ("Completed", "Pending", "Cancelled")
AMERICAN_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
WHOLE = T.DecimalType(38, 18)  # holds every bigint and tells whole numbers from others

# The rescued columns and the column of each layout that they come from.
SOURCES = {
    "order_id": ("order_id", "order_id"),
    "client_id": ("client_id", "client_id"),
    "client_name": ("client_name", None),
    "product_id": (None, "product_id"),
    "product_name": (V1.product_name, V2.product_name),
    "quantity": ("quantity", "quantity"),
    "unit_price": (V1.price, V2.price),
    "total_amount": (V1.amount, V2.amount),
    "order_date": ("order_date", "order_date"),
    "status": ("status", "status"),
}


def plain_number(text: Column) -> Column:
    """The number as plain text, without a leading $ and with a decimal point; null if it is none."""
    pointed = F.regexp_replace(F.regexp_replace(text, r"^\$", ""), r",([0-9]{1,2})\z", ".$1")
    return F.when(pointed.rlike(DOUBLE_PATTERN) & (pointed != F.lit("NaN")), pointed)


def mended_double(text: Column) -> Column:
    value = plain_number(text).try_cast(T.DoubleType())
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def mended_whole(text: Column, dtype: T.DataType) -> Column:
    """A whole number within the type's range, also when written like 2.0 or 1e3."""
    value = plain_number(text).try_cast(WHOLE)
    return F.when(value == F.floor(value), value.try_cast(dtype))


def mended_day(text: Column) -> Column:
    american = F.when(text.rlike(AMERICAN_DATE_PATTERN), F.try_to_date(text, "MM/dd/yyyy"))
    return F.coalesce(iso_day(text), american)


def mended_status(text: Column) -> Column:
    known = F.initcap(text)
    return F.when(known.isin(*KNOWN_STATUSES), known).otherwise(text)


def landing_layouts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each landing file once, with the ``layout`` of its header or the ``reason`` why it can't be read.

    Reasons: hidden, repeated_path, empty (no first line) and unknown_header.
    """
    first = strip_bom(strip_cr(F.col("text")))
    headers = (lines.filter(F.col("line_no") == 1).groupBy("file_id")
               .agg(F.max(F.when(first == F.lit(V1.header), V1.name).when(first == F.lit(V2.header), V2.name)
                          .otherwise("")).alias("header")))
    reason = (F.when(F.col("verdict") != "read", F.col("verdict")).when(F.col("header").isNull(), "empty")
              .when(F.col("header") == "", "unknown_header"))
    judged = file_verdicts(files.filter(F.col("folder").isin(*LANDING_FOLDERS))).join(headers, "file_id", "left")
    return (judged.withColumn("reason", reason)
            .select("file_id", "folder", "file_name", F.when(F.col("reason").isNull(), F.col("header")).alias("layout"), "reason"))


def rescued_lines(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every data line of the readable files, mended, with ``outcome`` order or aside."""
    readable = layouts.filter(F.col("layout").isNotNull()).select("file_id", "layout")
    cells = with_cells(data_lines(lines.select("file_id", "line_no", "text").join(readable, "file_id")))

    def cell_of(layout, column):
        text = F.trim(F.col(cell_column(layout.columns.index(column)))) if column else F.lit(None).cast("string")
        return F.when(text != F.lit(""), text)

    placed = cells.select("file_id", "line_no", "text", *[
        F.when(F.col("layout") == V1.name, cell_of(V1, first)).otherwise(cell_of(V2, second)).alias(name)
        for name, (first, second) in SOURCES.items()])
    order_id = mended_whole(F.col("order_id"), T.LongType())
    outcome = F.when(order_id.isNull(), "aside").otherwise("order")
    return placed.select(
        outcome.alias("outcome"), order_id.alias("order_id"), client_key().alias("client_id"), "client_name", "product_id",
        "product_name", mended_whole(F.col("quantity"), T.IntegerType()).alias("quantity"),
        mended_double(F.col("unit_price")).alias("unit_price"), mended_double(F.col("total_amount")).alias("total_amount"),
        mended_day(F.col("order_date")).alias("order_day"), mended_status(F.col("status")).alias("status"),
        "file_id", "line_no", F.when(order_id.isNull(), F.col("text")).alias("text"))


def write_rescued(lines: DataFrame, files: DataFrame, out_dir: str) -> None:
    """Judge every landing file, then load the lines of the readable ones in one pass."""
    judged = join_path(out_dir, "files")
    landing_layouts(lines, files).write.parquet(judged)
    rescued_lines(lines, lines.sparkSession.read.parquet(judged)).write.partitionBy("outcome").parquet(join_path(out_dir, "lines"))


def _lines(spark: SparkSession, out_dir: str, outcome: str) -> DataFrame:
    return spark.read.parquet(join_path(out_dir, "lines")).filter(F.col("outcome") == outcome)


def rescued_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return _lines(spark, out_dir, "order").drop("outcome", "text")


def lines_set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines without a readable order id, as they were written."""
    return _lines(spark, out_dir, "aside").select("file_id", "line_no", "text")


def files_set_aside(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(join_path(out_dir, "files")).filter(F.col("reason").isNotNull()).drop("layout")
