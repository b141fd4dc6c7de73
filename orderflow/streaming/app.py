"""The live order job: one watched folder, seven named report queries, durable results.

``OrdersApp(spark, layout, landing_dir, output_dir)`` reads the folder as a
file stream in the fixed layout and runs the layout's seven reports as
separate named queries: the raw feed and the high-value feed append to
Parquet folders; the five summaries write a snapshot per batch.  Each query
has its own checkpoint under ``output_dir``; building the app again over the
same ``output_dir`` resumes every query where it stopped.

When any query stops or fails, the app stops all the others and raises
``ReportFailed`` naming the query -- the job ends with its first failure, as
``awaitAnyTermination`` would, but without leaving the other queries running.

With ``shared_parse=True`` the CSV is listed and parsed once: an eighth query
(``parse_<layout>``) appends the typed rows to a Parquet table through Spark's
file sink, and the seven reports follow that table (a file stream over a file
sink's output reads its commit log, so only committed files are seen).  Each
report then reads only its own columns from Parquet instead of parsing every
CSV file again.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.layouts import Layout, layout_for
from orderflow.operators import reports as R
from orderflow.session import build_session, join_path
from orderflow.sources.csv_files import QUOTE_ESCAPE, stream_order_csv
from orderflow.sources.streams import stream_typed
from orderflow.streaming.queries import BatchHook, no_listing_tasks, start_feed, start_snapshots, state_partitions
from orderflow.streaming.sinks import BatchLog

POLL_SECONDS = 0.25


class ReportFailed(RuntimeError):
    def __init__(self, report: str, cause: Exception):
        super().__init__(f"report query {report} failed: {cause}")
        self.report = report
        self.cause = cause


class OrdersApp:
    def __init__(self, spark: SparkSession, layout, landing_dir: str, output_dir: str, *,
                 threshold: float = R.DEFAULT_THRESHOLD, escape: str = QUOTE_ESCAPE,
                 max_files_per_trigger: int | None = None,
                 before_write: dict[str, BatchHook] | None = None, console: bool = False,
                 state_partitions: int | None = None, shared_parse: bool = False):
        self.spark = spark
        self.layout: Layout = layout if isinstance(layout, Layout) else layout_for(layout)
        self.landing_dir = landing_dir
        self.output_dir = output_dir.rstrip("/")
        self.threshold = threshold
        self.escape = escape
        self.max_files_per_trigger = max_files_per_trigger
        self.before_write = before_write or {}
        self.console = console
        self.state_partitions = state_partitions
        self.shared_parse = shared_parse
        self.queries: dict[str, StreamingQuery] = {}

    # -- layout of the output folder -----------------------------------------
    def report_dir(self, report: str) -> str:
        return join_path(self.output_dir, "reports", report)

    def checkpoint_dir(self, report: str) -> str:
        return join_path(self.output_dir, "checkpoints", report)

    def names(self) -> list[str]:
        return R.report_names(self.layout)

    @property
    def parse_name(self) -> str:
        return f"parse_{self.layout.name}"

    def typed_dir(self) -> str:
        return join_path(self.output_dir, "typed")

    def _start_parse(self, trigger: dict | None) -> StreamingQuery:
        rows = stream_order_csv(self.spark, self.landing_dir, self.layout, escape=self.escape,
                                max_files_per_trigger=self.max_files_per_trigger)
        return start_feed(rows, self.typed_dir(), self.checkpoint_dir(self.parse_name), self.parse_name, trigger)

    def _orders_stream(self) -> DataFrame:
        if self.shared_parse:
            return stream_typed(self.spark, self.typed_dir(), self.layout, self.max_files_per_trigger)
        return stream_order_csv(self.spark, self.landing_dir, self.layout, escape=self.escape,
                                max_files_per_trigger=self.max_files_per_trigger)

    def _report_frames(self) -> dict[str, tuple[DataFrame, str]]:
        orders = self._orders_stream()
        out = {}
        for base, (_, mode) in R.REPORTS.items():
            df = R.build_report(base, orders, self.layout, self.threshold, sort=False)
            out[f"{base}_{self.layout.name}"] = (df, mode)
        return out

    # -- running ------------------------------------------------------------------
    def start(self, trigger: dict | None = None) -> dict[str, StreamingQuery]:
        """Start the seven queries, or none if one cannot start.

        ``state_partitions`` applies to a first start only.
        """
        try:
            with state_partitions(self.spark, self.state_partitions):
                if self.shared_parse:
                    # Started first: its sink creates the typed table the reports follow.
                    self.queries[self.parse_name] = self._start_parse(trigger)
                return self._start_all(trigger)
        except Exception:
            self.stop()
            raise

    def _start_all(self, trigger: dict | None) -> dict[str, StreamingQuery]:
        for name, (df, mode) in self._report_frames().items():
            if self.console:
                self.queries[name] = self._start_console(name, df, mode, trigger)
                continue
            if mode == "append":
                q = start_feed(df, self.report_dir(name), self.checkpoint_dir(name), name, trigger)
            else:
                q = start_snapshots(df, BatchLog(self.report_dir(name)), self.checkpoint_dir(name), name,
                                    trigger, before_write=self.before_write.get(name))
            self.queries[name] = q
        return self.queries

    def _start_console(self, name: str, df: DataFrame, mode: str, trigger: dict | None) -> StreamingQuery:
        """Print each batch on the driver's console, for demonstrations on small folders.

        The raw feed prints whole cells; the others cut cells at 20 characters.
        Summaries are sorted per batch here, since the console has no reader.
        """
        order = R.report_order(name.rsplit("_", 1)[0], self.layout)
        if order and mode == "complete":
            df = df.orderBy(*order)
        w = (df.writeStream.queryName(name).outputMode(mode).format("console")
             .option("truncate", "false" if name.startswith("raw_orders") else "true")
             .option("checkpointLocation", self.checkpoint_dir(name)))
        return w.trigger(**(trigger or {"processingTime": "0 seconds"})).start()

    def stop(self) -> None:
        for q in self.queries.values():
            if q.isActive:
                q.stop()

    def await_any(self, finish_all: bool = False) -> None:
        """Block until a query stops (or, with ``finish_all``, until all have finished).

        A failed query stops every other query and raises ``ReportFailed``.
        """
        try:
            with no_listing_tasks(self.spark):
                while True:
                    ended = {name: q for name, q in self.queries.items() if not q.isActive}
                    for name, q in ended.items():
                        if q.exception() is not None:
                            raise ReportFailed(name, q.exception())
                    if len(ended) == len(self.queries) or (ended and not finish_all):
                        return
                    time.sleep(POLL_SECONDS)
        finally:
            self.stop()

    def run_available(self) -> None:
        """Process every file waiting in the folder with all seven queries, then stop.

        With ``shared_parse`` the parse runs to the end first, so the reports
        see every file it committed.
        """
        once = {"availableNow": True}
        with no_listing_tasks(self.spark):
            if self.shared_parse:
                self.queries = {self.parse_name: self._start_parse(once)}
                self.await_any(finish_all=True)
                try:
                    with state_partitions(self.spark, self.state_partitions):
                        self._start_all(once)
                except Exception:
                    self.stop()
                    raise
            else:
                self.start(once)
            self.await_any(finish_all=True)

    # -- results ------------------------------------------------------------------
    def result(self, name: str) -> DataFrame:
        """A report's final result: every row a feed emitted, or a summary's last snapshot."""
        base = name.rsplit("_", 1)[0]
        _, mode = R.REPORTS[base]
        empty = self.spark.createDataFrame([], self.layout.schema)
        schema = R.build_report(base, empty, self.layout, self.threshold, sort=False).schema
        if mode == "append":
            return self.spark.read.schema(schema).parquet(self.report_dir(name))
        snapshot = BatchLog(self.report_dir(name)).latest_snapshot(self.spark, schema)
        order = R.report_order(base, self.layout)
        return snapshot.orderBy(*order) if order else snapshot

    def row_counts(self) -> DataFrame:
        """(report, row_count) of every report's final result."""
        rows = [(name, self.result(name).count()) for name in self.names()]
        return self.spark.createDataFrame(rows, "report string, row_count bigint")


def run_orders_app(spark: SparkSession, layout, landing_dir: str, output_dir: str, **kwargs) -> DataFrame:
    """Catch up on the folder with the layout's seven reports; return their row counts."""
    app = OrdersApp(spark, layout, landing_dir, output_dir, **kwargs)
    app.run_available()
    return app.row_counts()


def main(argv: list[str] | None = None) -> None:
    """``python -m orderflow.streaming.app LAYOUT LANDING_DIR OUTPUT_DIR [--console] [--once]``.

    Runs the live job until any report query stops or fails; ``--once``
    processes the files waiting now and exits.
    """
    import argparse

    p = argparse.ArgumentParser(prog="orderflow.streaming.app")
    p.add_argument("layout", help="1 or 2")
    p.add_argument("landing_dir")
    p.add_argument("output_dir")
    p.add_argument("--console", action="store_true", help="print reports instead of writing them")
    p.add_argument("--once", action="store_true", help="process waiting files, then stop")
    p.add_argument("--trigger", default="10 seconds", help="processing-time trigger interval")
    a = p.parse_args(argv)
    spark = build_session(app_name=f"orderflow-app-{a.layout}")
    app = OrdersApp(spark, layout_for(a.layout), a.landing_dir, a.output_dir, console=a.console, shared_parse=True)
    if a.once:
        app.run_available()
    else:
        app.start({"processingTime": a.trigger})
        app.await_any()


if __name__ == "__main__":
    main()
