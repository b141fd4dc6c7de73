"""Aggregates whose result does not depend on the order rows are added in.

A plain double sum changes in its last digits with partitioning and with how
files were split into micro-batches, so a streamed report would not equal the
batch one.  ``exact_sum`` adds every finite amount below 1e15 as a
DECIMAL(25,10), which is exact for amounts written with up to ten decimals,
and adds what lies beyond the tenth decimal and all other values (NaN,
infinities, larger amounts) as doubles.  No digit is dropped, and NaN still
makes the sum NaN; only those doubles can change a last digit with the order.  Both halves are plain
Spark aggregates, so they take part in partial (map-side) aggregation and in
streaming state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT_TYPE = T.DecimalType(25, 10)
EXACT_LIMIT = 1e15


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum_parts(c) -> tuple[Column, Column]:
    """The two halves of ``exact_sum``: (decimal sum of exact values, double sum of the rest).

    Partial sums can be stored and added later (per-batch increments) and
    still give the same total as one pass.
    """
    x = _col(c)
    exact = F.abs(x) < F.lit(EXACT_LIMIT)
    decimal_part = F.sum(F.when(exact, x).when(x.isNotNull(), F.lit(0.0)).cast(EXACT_TYPE))
    double_part = F.sum(F.when(exact, x - x.cast(EXACT_TYPE).cast(T.DoubleType())).otherwise(x))
    return decimal_part, double_part


def parts_to_double(decimal_part, double_part) -> Column:
    return _col(decimal_part).cast(T.DoubleType()) + _col(double_part)


def exact_sum(c) -> Column:
    """Sum of the non-null values of a double column.

    Null when every value is null; NaN when any value is NaN; otherwise the
    sum of the values, whatever their order if they have up to ten decimals
    and are below 1e15.
    """
    return parts_to_double(*exact_sum_parts(c))


def exact_mean(c) -> Column:
    """Mean of the non-null values: ``exact_sum`` over their count, null if none."""
    x = _col(c)
    return F.try_divide(exact_sum(x), F.count(x).cast(T.DoubleType()))


def order_count(c="order_id") -> Column:
    """Rows with a non-null order id; repeated ids count every time."""
    return F.count(_col(c))


def unit_sum(c="quantity") -> Column:
    """Sum of an integer column as bigint, null over no values."""
    return F.sum(_col(c)).cast(T.LongType())


# The same sums written as DuckDB SQL text, for the SQL statements that state
# what a report returns.
def sql_exact_sum(x: str) -> str:
    exact = f"isfinite({x}) AND abs({x}) < 1e15"
    return (f"(CAST(SUM(CAST(CASE WHEN {exact} THEN {x} "
            f"WHEN {x} IS NOT NULL THEN 0 END AS DECIMAL(25,10))) AS DOUBLE) + "
            f"SUM(CASE WHEN {exact} THEN {x} - CAST(CAST(CASE WHEN {exact} THEN {x} END AS DECIMAL(25,10)) AS DOUBLE) "
            f"ELSE {x} END))")


def sql_exact_mean(x: str) -> str:
    return f"({sql_exact_sum(x)} / NULLIF(COUNT({x}), 0))"


def sql_unit_sum(x: str) -> str:
    return f"CAST(SUM({x}) AS BIGINT)"


def above(c, threshold: float) -> Column:
    """``c > threshold`` with NaN counted as above every number.

    Spark already orders NaN above all numbers, but Parquet min/max
    statistics written by some writers leave NaN out, so a pushed-down
    ``c > t`` can skip a row group whose only large value is NaN.  The
    explicit ``isnan`` keeps the predicate out of row-group pruning.
    """
    x = _col(c)
    return (x > F.lit(float(threshold))) | F.isnan(x)
