"""Order CSV files read with Spark's CSV source, in batch or as a file stream.

This is the reader the live reports use: a fixed nine-column layout, one
header line per file skipped, bad cells null and the row kept.  Our defaults
differ from Spark's in one place: ``escape='"'``, so a doubled quote inside a
quoted field reads as one quote (Spark's default backslash escape keeps both
and splits a product into two groups).  ``escape='\\\\'`` restores Spark's
default for comparison.

Cells are read as text and typed with the same expressions as the landing
line parser (``functions.csvline.typed_cell``), so a file read here gives
exactly the rows the line parser gives: a numeric cell must be a plain number
of its type (``1d``, ``Infinity`` or `` 5`` become null, where Spark's own
number parsing would accept them), an empty unquoted cell is null and a quoted
empty cell stays an empty string.

The file stream skips names starting with ``_`` or ``.`` and reads every path
once.  ``maxFileAge`` is set far out so a path rewritten long after it was
first read is still recognised as seen; the source's list of seen paths then
grows with the number of files, which is the price of that guarantee.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.csvline import typed_cell
from orderflow.layouts import Layout

QUOTE_ESCAPE = '"'
SPARK_DEFAULT_ESCAPE = "\\"
SEEN_PATHS_MAX_AGE = "36500d"
# Read as the null marker, so only an empty unquoted cell is null and "" stays "".
NULL_MARKER = "\u0000"


def text_schema(layout: Layout) -> T.StructType:
    """The layout's column names, every column read as text."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in layout.schema.fields])


def typed(cells: DataFrame, layout: Layout) -> DataFrame:
    """Type text cells by the layout's rules; a cell that is not a plain number becomes null."""
    return cells.select(*[typed_cell(F.col(f.name), f.dataType).alias(f.name) for f in layout.schema.fields])


def csv_options(escape: str = QUOTE_ESCAPE, require_header: bool = False) -> dict:
    return {
        "header": "true",
        "escape": escape,
        "mode": "PERMISSIVE",
        # Header names are checked only when asked; by default line 1 is skipped unchecked.
        "enforceSchema": "false" if require_header else "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": NULL_MARKER,
    }


def read_order_csv(spark: SparkSession, path: str, layout: Layout, *, escape: str = QUOTE_ESCAPE,
                   require_header: bool = False) -> DataFrame:
    """Batch read of a folder (or files) of order CSV in the layout."""
    cells = spark.read.schema(text_schema(layout)).options(**csv_options(escape, require_header)).csv(path)
    return typed(cells, layout)


def stream_order_csv(spark: SparkSession, path: str, layout: Layout, *, escape: str = QUOTE_ESCAPE,
                     require_header: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream of a watched folder of order CSV in the layout."""
    r = (spark.readStream.schema(text_schema(layout)).options(**csv_options(escape, require_header))
         .option("maxFileAge", SEEN_PATHS_MAX_AGE))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return typed(r.csv(path), layout)
