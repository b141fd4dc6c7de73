"""Order files whose quoted cells hold line breaks, given as whole texts.

A line break ends a record only outside a quoted cell, so a file is first cut
into records by the state of its quotes and each record then into cells, with
the rules of ``functions.csvline``.  Both steps are regular expressions whose
loops never go back, so neither long cells nor long files deepen the stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.functions.csvline import layout_cells, strip_cr, with_cells
from orderflow.layouts import Layout

# A cell: a quoted part with what follows it, or else anything without a comma or line feed.
# The quotes of a cell that never closes are ordinary characters.
CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,\n]*+|[^,\n]*+)'
RECORD_PATTERN = rf"({CELL}(?:,{CELL})*+)(?:\n|\z)"


def split_records(content: Column) -> Column:
    """The records of a file's text, as an array; the last may be an empty one after the final line feed."""
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1)


def record_texts(content: Column) -> Column:
    """The same records with their line feeds: joined, they are the file's text again."""
    return F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 0)


def read_multiline(files: DataFrame, layout: Layout, content: str = "content", source: str = "file_id") -> DataFrame:
    """Typed order rows from whole files, with the column that names their file.

    The first record is the header and is skipped unchecked; empty records
    give nothing.  Cells bind by position: missing, empty and malformed ones
    are null, extra ones are dropped.
    """
    records = files.select(source, F.posexplode(split_records(F.col(content))).alias("place", "record"))
    records = records.select(source, "place", strip_cr(F.col("record")).alias("line"))
    data = records.filter((F.col("place") > 0) & (F.col("line") != F.lit("")))
    return with_cells(data).select(*layout_cells(layout), source)
