"""Write orders as headered CSV that reads back to exactly the same rows.

Each line is built with Spark expressions and written as text, so the quoting
rule is ours rather than the CSV writer's: a string cell is quoted, inner
quotes doubled, when it holds a comma, a quote, a carriage return or line
feed, or starts or ends with whitespace; an empty string is written as ``""``
and a null as an empty unquoted cell.  Numbers are never quoted; doubles use
Java's round-trip form (``NaN``, ``Infinity``, ``1.0E300``), which Spark's
CSV reader parses back to the same value.

Every file starts with the header line.  ``monotonically_increasing_id``
holds the record number within the task in its low 33 bits, and the text
writer starts a new file every ``rows_per_file`` records of a task, so the
records at multiples of ``rows_per_file`` are exactly the first line of each
file and carry the header in front of them.  Capping rows per file keeps the
read-back parallel: a multi-line CSV read, needed for quoted line breaks,
reads each file in one task.

Reading back uses a null marker that never occurs in the data, so an empty
quoted cell stays an empty string while an empty unquoted cell is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.layouts import Layout

ROWS_PER_FILE = 1_000_000
NULL_MARKER = "\u0000"
# A string cell needs quotes when it holds a separator, quote or line break,
# or has whitespace at either end.
NEEDS_QUOTES = r'[,"\r\n]|^\s|\s$'
RECORD_NUMBER_BITS = 33


def csv_cell(field: T.StructField) -> Column:
    text = F.col(field.name).cast("string")
    if not isinstance(field.dataType, T.StringType):
        return F.coalesce(text, F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return (F.when(text.isNull(), F.lit(""))
            .when(text.rlike(NEEDS_QUOTES) | (text == F.lit("")), quoted)
            .otherwise(text))


def csv_lines(orders: DataFrame, layout: Layout, rows_per_file: int) -> DataFrame:
    """One ``value`` column: the CSV line of each row, the header in front of each file's first row."""
    line = F.concat_ws(",", *[csv_cell(f) for f in layout.schema.fields])
    record = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << RECORD_NUMBER_BITS) - 1))
    first_in_file = record % F.lit(int(rows_per_file)) == 0
    header = F.lit(",".join(layout.columns) + "\n")
    return orders.select(F.when(first_in_file, F.concat(header, line)).otherwise(line).alias("value"))


def write_orders_csv(orders: DataFrame, layout: Layout, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """The rows as CSV files with a header each; no rows give one file with the header alone."""
    lines = csv_lines(orders, layout, rows_per_file)
    if orders.isEmpty():
        lines = orders.sparkSession.createDataFrame([(",".join(layout.columns),)], "value string").coalesce(1)
    (lines.write
     .option("maxRecordsPerFile", int(rows_per_file))
     .option("lineSep", "\n")
     .mode("errorifexists").text(folder))


def read_orders_csv_export(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    return (spark.read.schema(layout.schema)
            .option("header", "true").option("quote", '"').option("escape", '"')
            .option("nullValue", NULL_MARKER).option("multiLine", "true")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .csv(folder))
