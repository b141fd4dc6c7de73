"""Live reports over a stream of order rows, each with its output mode and durable sink.

A ``LiveReport`` pairs a transformation of the order stream with the way its
result is kept:

* ``feed``       append mode into a Parquet folder (row feeds);
* ``snapshot``   complete mode, one finished snapshot per batch (summaries);
* ``changes``    update mode, only changed keys per batch, read back as a
                 keyed table (summaries over very many keys, event-time
                 windows);
* ``increments`` per-batch aggregates, summed when read; with ``follow`` a
                 batch also sees what the one before it wrote;
* ``table``      the same, but each batch writes a whole table and the last
                 one is the result.

``start`` runs the report with a checkpoint under ``out_dir``; calling it
again with the same ``out_dir`` resumes from the checkpoint.  ``result``
reads the durable output back as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.aggregates import exact_sum_parts, order_count, parts_to_double
from orderflow.functions.dates import iso_day
from orderflow.layouts import Layout
from orderflow.operators import combined as C
from orderflow.operators import ranking as K
from orderflow.operators import reports as R
from orderflow.operators.history import ARRIVAL, latest_by_version
from orderflow.session import join_path
from orderflow.streaming.queries import (no_listing_tasks, query_conf, start_changes, start_feed, start_increments,
                                         start_snapshots, state_partitions)
from orderflow.streaming.sinks import BatchLog, KeyedTable

WATERMARK_DELAY = "3 days"
# For state that grows with every order: by default Spark keeps all of it in memory.
STATE_ON_DISK = {"spark.sql.streaming.stateStore.providerClass":
                 "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


@dataclass
class LiveReport:
    name: str
    build: Callable[[DataFrame], DataFrame]
    sink: str
    keys: list[str] = field(default_factory=list)
    finish: Callable[[DataFrame], DataFrame] | None = None
    per_batch: Callable[[DataFrame], DataFrame] | None = None
    follow: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    order: list | None = None
    version: Sequence[str] = ("batch_id",)
    conf: dict[str, str] = field(default_factory=dict)

    def data_dir(self, out_dir: str) -> str:
        return join_path(out_dir, "data")

    def checkpoint_dir(self, out_dir: str) -> str:
        return join_path(out_dir, "checkpoint")

    def _table(self, data: str) -> KeyedTable:
        return KeyedTable(data, self.keys, version=self.version)

    def start(self, stream: DataFrame, out_dir: str, trigger: dict | None = None,
              partitions: int | None = None) -> StreamingQuery:
        """Start the query; ``partitions`` sets its state partitions on first start."""
        spark = stream.sparkSession
        with state_partitions(spark, partitions), query_conf(spark, self.conf):
            return self._start(stream, out_dir, trigger)

    def _start(self, stream: DataFrame, out_dir: str, trigger: dict | None) -> StreamingQuery:
        df = self.build(stream)
        data, cp = self.data_dir(out_dir), self.checkpoint_dir(out_dir)
        if self.sink == "feed":
            return start_feed(df, data, cp, self.name, trigger)
        if self.sink == "snapshot":
            return start_snapshots(df, BatchLog(data), cp, self.name, trigger, finish=self.finish)
        if self.sink == "changes":
            return start_changes(df, self._table(data), cp, self.name, trigger, per_batch=self.per_batch)
        if self.sink in ("increments", "table"):
            return start_increments(df, BatchLog(data), self.per_batch, cp, self.name, trigger, follow=self.follow)
        raise ValueError(f"unknown sink {self.sink!r}")

    def run(self, stream: DataFrame, out_dir: str, trigger: dict | None = None,
            partitions: int | None = None) -> None:
        """Start, wait until the query stops, and re-raise its failure if it failed."""
        with no_listing_tasks(stream.sparkSession):
            self.start(stream, out_dir, trigger, partitions).awaitTermination()

    def _schema(self, spark: SparkSession, input_schema: T.StructType) -> T.StructType:
        out = self.build(spark.createDataFrame([], input_schema))
        if self.finish is not None:
            out = self.finish(out)
        if self.per_batch is not None:
            out = self.per_batch(out)
        if self.follow is not None:
            out = self.follow(out, None)
        return out.schema

    def result(self, spark: SparkSession, out_dir: str, input_schema: T.StructType) -> DataFrame:
        schema = self._schema(spark, input_schema)
        data = self.data_dir(out_dir)
        if self.sink == "feed":
            return spark.read.schema(schema).parquet(data)
        if self.sink in ("snapshot", "table"):
            snapshot = BatchLog(data).latest_snapshot(spark, schema)
            return snapshot.orderBy(*self.order) if self.order else snapshot
        if self.sink == "changes":
            rows = self._table(data).current(spark, schema)
            return self.combine(rows) if self.combine else rows
        rows = BatchLog(data).all_batches(spark, schema).drop("batch_id")
        return self.combine(rows) if self.combine else rows


# -- the live versions of the reports -------------------------------------------

def high_value_feed(layout: Layout, threshold: float = R.DEFAULT_THRESHOLD) -> LiveReport:
    return LiveReport(f"stream_high_value_orders_{layout.name}",
                      lambda s: R.high_value_orders(s, layout, threshold), "feed")


def product_summary(layout: Layout) -> LiveReport:
    return LiveReport(f"stream_sales_by_product_{layout.name}",
                      lambda s: R.sales_by_product(s, layout, sort=False), "snapshot",
                      order=R.report_order("sales_by_product", layout))


def client_summary(layout: Layout) -> LiveReport:
    return LiveReport(f"stream_sales_by_client_{layout.name}",
                      lambda s: R.sales_by_client(s, layout, sort=False), "snapshot",
                      order=R.report_order("sales_by_client", layout))


def total_sales(layout: Layout) -> LiveReport:
    return LiveReport(f"stream_total_sales_{layout.name}", lambda s: R.total_sales(s, layout), "snapshot")


def statistics(layout: Layout) -> LiveReport:
    return LiveReport(f"stream_order_statistics_{layout.name}",
                      lambda s: R.order_statistics(s, layout), "snapshot")


def status_snapshots(layout: Layout) -> LiveReport:
    return LiveReport(f"durable_report_snapshots_{layout.name}",
                      lambda s: R.orders_by_status(s, layout), "snapshot")


def top_k_products(layout: Layout, k: int = K.DEFAULT_K) -> LiveReport:
    """Complete mode with a limit: the k best-selling products, numbered after each batch."""
    keys = list(layout.product_keys)
    order = [F.col("total_quantity_sold").desc()] + [F.col(c).asc_nulls_first() for c in keys]

    def build(s: DataFrame) -> DataFrame:
        groups = (s.groupBy(*keys).agg(F.sum("quantity").cast(T.LongType()).alias("total_quantity_sold"))
                  .filter(F.col("total_quantity_sold").isNotNull()))
        return groups.orderBy(*order).limit(int(k))

    def finish(df: DataFrame) -> DataFrame:
        ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
        return ranked.select("rank", *keys, "total_quantity_sold")

    return LiveReport(f"stream_top_k_products_{layout.name}", build, "snapshot", finish=finish,
                      order=[F.col("rank")])


def client_changes(layout: Layout) -> LiveReport:
    """Per-client totals in update mode; the durable table is keyed by client."""
    return LiveReport(f"stream_sales_by_client_update_{layout.name}",
                      lambda s: R.sales_by_client(s, layout, sort=False), "changes",
                      keys=list(layout.client_keys))


def first_arrivals(layout: Layout) -> LiveReport:
    """The first row of every order id (null is one id), whatever the batching.

    State per order id holds its earliest row by arrival (``min_by`` over
    arrival time, file id and line), so a repeat inside one batch or in a
    later batch never replaces it; update mode writes the ids a batch touched.
    """
    def build(s: DataFrame) -> DataFrame:
        key = F.struct(*[F.col(c) for c in ARRIVAL])
        return (s.groupBy("order_id").agg(F.min_by(F.struct(*layout.columns), key).alias("row"))
                .select("row.*"))

    return LiveReport(f"stream_dedup_orders_{layout.name}", build, "changes", keys=["order_id"], conf=STATE_ON_DISK)


def current_orders(layout: Layout) -> LiveReport:
    """The table of current orders, kept live: each arriving version of an order id replaces the last.

    Each batch adds the last version it holds of every order, with its
    arrival, and the table keeps the latest arrival.  So a file applied again,
    or split over batches, leaves the table unchanged, and no order has to be
    kept in the query's state.  Rows without an order id are not merged.
    """
    return LiveReport(f"stream_upsert_orders_{layout.name}", lambda s: s.select(*layout.columns, *ARRIVAL), "changes", keys=["order_id"],
                      per_batch=lambda batch: latest_by_version(batch, "order_id"), version=ARRIVAL,
                      combine=lambda rows: rows.select(*layout.columns))


def daily_sales_watermarked(layout: Layout, delay: str = WATERMARK_DELAY) -> LiveReport:
    """Revenue per order day behind a watermark that moves with every file.

    A row is late, and dropped, when its day is before its file's watermark:
    the latest day seen in all earlier files less ``delay``.  Spark's own
    watermark moves once per batch, so it would need a batch for each file.
    Here a batch of any size works out the watermark of each of its files and
    writes what it adds per day, with the latest day seen so far for the next
    batch.  Files must be read in the order they arrived.
    """
    def per_batch(batch: DataFrame) -> DataFrame:
        dec, dbl = exact_sum_parts(layout.amount)
        return (batch.withColumn("order_day", iso_day("order_date")).filter(F.col("order_day").isNotNull())
                .groupBy("file_id", "order_day").agg(F.min("arrived_at").alias("arrived_at"), dec.alias("revenue_exact"),
                                                     dbl.alias("revenue_other"), order_count().alias("order_count")))

    def follow(days: DataFrame, before: DataFrame | None) -> DataFrame:
        latest = before and before.agg(F.max("latest_day")).first()[0]
        earlier = Window.orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
        files = days.groupBy("file_id").agg(F.min("arrived_at").alias("arrived_at"), F.max("order_day").alias("newest"))
        seen = F.greatest(F.max("newest").over(earlier), F.lit(latest).cast("date"))
        marks = files.select("file_id", (seen - F.expr(f"INTERVAL {delay}")).alias("watermark"))
        kept = days.join(marks, "file_id").filter(F.coalesce(F.col("order_day") >= F.col("watermark"), F.lit(True)))
        sums = kept.groupBy("order_day").agg(*[F.sum(c).alias(c) for c in ("revenue_exact", "revenue_other", "order_count")])
        newest = days.agg(F.greatest(F.max("order_day"), F.lit(latest).cast("date")).alias("latest_day"))
        return sums.unionByName(newest, allowMissingColumns=True)

    def combine(rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("order_day").isNotNull()).groupBy("order_day").agg(
            parts_to_double(F.sum("revenue_exact"), F.sum("revenue_other")).alias("revenue"),
            F.sum("order_count").cast(T.LongType()).alias("order_count"))

    return LiveReport(f"stream_daily_sales_{layout.name}", lambda s: s, "increments",
                      per_batch=per_batch, follow=follow, combine=combine)


def per_file_increments(layout: Layout) -> LiveReport:
    """Rows, orders and revenue each batch added per file; summed per file when read."""
    def per_batch(batch: DataFrame) -> DataFrame:
        dec, dbl = exact_sum_parts(layout.amount)
        return batch.groupBy("file_id", "arrived_at").agg(
            F.count(F.lit(1)).alias("row_count"), order_count().alias("order_count"),
            dec.alias("revenue_exact"), dbl.alias("revenue_other"))

    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("file_id", "arrived_at").agg(
            F.sum("row_count").cast(T.LongType()).alias("row_count"),
            F.sum("order_count").cast(T.LongType()).alias("order_count"),
            parts_to_double(F.sum("revenue_exact"), F.sum("revenue_other")).alias("revenue"))

    return LiveReport(f"stream_sales_per_file_{layout.name}", lambda s: s, "increments",
                      per_batch=per_batch, combine=combine)


def clients_both_layouts() -> LiveReport:
    """Client spend over a stream of V1 and V2 rows in the common layout."""
    return LiveReport("stream_sales_by_client_both_layouts",
                      lambda s: C.sales_by_client_all_layouts(s, sort=False), "snapshot",
                      order=R.ranking_order("total_spent", ["client_id"]))
