"""Erasing clients who ask for it: from the typed archives and from every raw file.

A record goes if it names a listed client.  It also goes if it names nobody
but bears the order id of a record, in any table, that does: such a row is
the same order with its client lost.  Everything else is written as it was,
headers, blank lines and line endings included.

The erased rows are stored nowhere.  The report compares the records of the
tables before with those of the written ones, so it says what was really done.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.clients import client_key
from orderflow.functions.csvline import cell_column, strip_cr, typed_cell, with_cells
from orderflow.sources.landing import is_data_line
from orderflow.sources.multiline import record_texts
from orderflow.sources.tables import read_table, table_path

ARCHIVES = ("orders_v1", "orders_v2")
LINES, WHOLE_FILES = "file_lines", "multiline_files"
SOURCES = (*ARCHIVES, LINES, WHOLE_FILES)
DEFAULT_CLIENTS = ("C000000011", "C000000023")


def _with_owner(records: DataFrame) -> DataFrame:
    """Add order_id and client_id to raw records, which hold them in their first two cells in both layouts.

    The two are unpacked from an array of one, so that Spark works them out
    once per record; else it splits the line again for every use in a filter.
    """
    columns = records.columns
    owner = F.struct(typed_cell(F.col(cell_column(0)), T.LongType()).alias("order_id"), F.col(cell_column(1)).alias("client_id"))
    return with_cells(records, width=2).select(*columns, F.inline(F.array(owner)))


def _file_records(files: DataFrame) -> DataFrame:
    """The records of whole files with their place; the header and empty records are none."""
    records = files.select("file_id", F.posexplode(record_texts(F.col("content"))).alias("place", "record"))
    line = strip_cr(F.regexp_replace("record", r"\n\z", ""))
    return records.select("file_id", "place", line.alias("line")).filter((F.col("place") > 0) & (F.col("line") != ""))


def _owned_records(tables: dict[str, DataFrame], source: str) -> DataFrame:
    """The source's records with at least order_id and client_id."""
    if source in ARCHIVES:
        return tables[source]
    if source == LINES:
        return _with_owner(tables[LINES].filter(is_data_line()).withColumn("line", strip_cr(F.col("text"))))
    return _with_owner(_file_records(tables[WHOLE_FILES]))


def _listed(clients: Sequence[str]) -> Column:
    wanted = F.array(*[client_key(F.lit(c)) for c in clients]) if clients else F.array().cast("array<string>")
    return F.coalesce(F.array_contains(wanted, client_key()), F.lit(False))


def _orders_of(tables: dict[str, DataFrame], clients: Sequence[str]) -> DataFrame:
    """The order ids of the listed clients over all sources."""
    owned = [_owned_records(tables, s).filter(_listed(clients) & F.col("order_id").isNotNull()).select("order_id") for s in SOURCES]
    return reduce(DataFrame.union, owned).distinct()


def _split(records: DataFrame, clients: Sequence[str], theirs: DataFrame, erased: bool) -> DataFrame:
    """The records that go, or those that stay.

    Only records with an order id but no client have to be looked up, so the
    others are judged where they are read and never shuffled.
    """
    nameless = client_key().isNull() & F.col("order_id").isNotNull()
    judged = records.filter(~nameless & (_listed(clients) if erased else ~_listed(clients)))
    return judged.union(records.filter(nameless).join(theirs, "order_id", "left_semi" if erased else "left_anti").select(*records.columns))


def _kept_lines(lines: DataFrame, owned: DataFrame, clients: Sequence[str], theirs: DataFrame) -> DataFrame:
    return _split(owned, clients, theirs, erased=False).select(*lines.columns).union(lines.filter(~is_data_line()))


def _kept_files(files: DataFrame, owned: DataFrame, clients: Sequence[str], theirs: DataFrame) -> DataFrame:
    """The files without their erased records: only the places of those travel, the texts stay whole."""
    places = _split(owned, clients, theirs, erased=True).groupBy("file_id").agg(F.collect_set("place").alias("_places"))
    left = F.filter(record_texts(F.col("content")), lambda _, place: ~F.array_contains("_places", place))
    content = F.when(F.col("_places").isNull(), F.col("content")).otherwise(F.array_join(left, ""))
    return files.join(places, "file_id", "left").withColumn("content", content).select(*files.columns)


def write_without_clients(spark: SparkSession, tables_dir: str, out_dir: str, clients: Sequence[str] = DEFAULT_CLIENTS) -> None:
    """Write the four tables below ``out_dir`` under their own names, without the clients' records."""
    tables = {s: read_table(spark, tables_dir, s) for s in SOURCES}
    theirs = _orders_of(tables, clients).persist()
    try:
        for source, table in tables.items():
            owned = _owned_records(tables, source)
            if source in ARCHIVES:
                kept = _split(owned, clients, theirs, erased=False)
            else:
                kept = (_kept_lines if source == LINES else _kept_files)(table, owned, clients, theirs)
            kept.write.parquet(table_path(out_dir, source))
    finally:
        theirs.unpersist()


def _record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, file_id, records) of the four tables in a folder."""
    def records(source):
        table = read_table(spark, tables_dir, source)
        if source == LINES:
            return table.filter(is_data_line())
        return _file_records(table) if source == WHOLE_FILES else table
    counts = [records(s).groupBy("file_id").agg(F.count(F.lit(1)).alias("records")).select(F.lit(s).alias("source"), "file_id", "records")
              for s in SOURCES]
    return reduce(DataFrame.union, counts)


def erasure_report(spark: SparkSession, before_dir: str, after_dir: str) -> DataFrame:
    """Per source and file with erased records, how many were erased and how many are left."""
    before = _record_counts(spark, before_dir).withColumn("kept", F.lit(0).cast("long"))
    after = _record_counts(spark, after_dir).select("source", "file_id", (-F.col("records")).alias("records"), F.col("records").alias("kept"))
    return (before.union(after).groupBy("source", "file_id").agg(F.sum("records").alias("erased"), F.sum("kept").alias("kept"))
            .filter(F.col("erased") > 0))
