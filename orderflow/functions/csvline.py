"""One CSV line to typed cells, as Spark column expressions.

The rules are those of the order files: fields are split on commas outside
double quotes; inside quotes a doubled quote stands for one quote; a quote in
an unquoted field is kept; a trailing carriage return is not data.  An empty
unquoted cell is null, a quoted empty cell is the empty string.  A numeric
cell is typed only when it is a plain number of its column's type: for
integers a sign and digits within range, for doubles decimal or exponent
form, or ``NaN``; anything else becomes null.

Everything here is a built-in expression (regular expressions and casts), so
parsing runs inside whole-stage code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.layouts import Layout

# One field after its leading comma (the line is read with a comma put in
# front, so no match is empty): a quoted part with what follows it up to the
# next comma, or else any run of characters up to the next comma.  Possessive quantifiers
# match whole runs without backtracking, so long fields do not deepen the
# regex engine's recursion.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"\z'
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
BYTE_ORDER_MARK = "﻿"


def strip_cr(text: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(text, r"\r\z", "")


def strip_bom(text: Column) -> Column:
    return F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")


def split_fields(line: Column) -> Column:
    """The raw fields of a line (quotes still on), as an array of strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def cell_text(raw: Column) -> Column:
    """A raw field's value: quotes removed and doubled quotes undone; empty unquoted is null."""
    inner = F.substring(raw, 2, F.length(raw) - 2)
    return (F.when(raw.rlike(QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(raw == F.lit(""), F.lit(None).cast(T.StringType()))
            .otherwise(raw))


def is_number_for(value: Column, dtype: T.DataType) -> Column:
    """True when the value is a plain number for the type (range checked for integers)."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return value.rlike(INTEGER_PATTERN) & value.try_cast(dtype).isNotNull()
    if isinstance(dtype, T.DoubleType):
        return value.rlike(DOUBLE_PATTERN)
    return F.lit(True)


def typed_cell(value: Column, dtype: T.DataType) -> Column:
    """The value cast to the column type, or null when it is not a plain number."""
    if isinstance(dtype, T.StringType):
        return value
    return F.when(is_number_for(value, dtype), value.try_cast(dtype))


def cell(fields: Column, position: int) -> Column:
    """The text of field ``position`` (0-based), null when the line is shorter."""
    return cell_text(F.get(fields, position))


def cell_column(position: int) -> str:
    return f"_cell{position}"


def with_cells(lines, line_col: str = "line", width: int = 9):
    """Add the field count and the first ``width`` cell texts as columns.

    The line is split once, in its own projection: Spark keeps a costly
    expression that is used many times as one column instead of inlining it
    into every cell, so the regular expression runs once per line.
    """
    split = lines.withColumn("_fields", split_fields(F.col(line_col)))
    return split.select(*[c for c in lines.columns], F.size("_fields").alias("_field_count"),
                        *[cell(F.col("_fields"), i).alias(cell_column(i)) for i in range(width)])


def layout_cells(layout: Layout) -> list[Column]:
    """The layout's typed columns from the cell columns, bound by position; extras ignored."""
    return [typed_cell(F.col(cell_column(i)), f.dataType).alias(f.name)
            for i, f in enumerate(layout.schema.fields)]


def bad_number_check(layout: Layout) -> Column:
    """True when a non-empty numeric cell is not a plain number of its column's type."""
    checks = []
    for i, f in enumerate(layout.schema.fields):
        if f.name in layout.numeric_columns:
            v = F.col(cell_column(i))
            checks.append(v.isNotNull() & (v != F.lit("")) & ~is_number_for(v, f.dataType))
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return out
