"""Recompute a layout's seven reports from the whole archive and publish each as a table."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from orderflow.layouts import Layout
from orderflow.operators import reports as R
from orderflow.plans.tables import ReplacedTable
from orderflow.session import join_path


def write_reports(orders: DataFrame, layout: Layout, out_dir: str,
                  threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Write the seven reports under ``out_dir/<report>``; return (report, row_count).

    Each table is replaced whole (see ``ReplacedTable``); row_count is read
    from the written table.  The seven writes are submitted from separate
    threads, so Spark schedules their jobs side by side instead of one small
    job after another.
    """
    spark: SparkSession = orders.sparkSession

    def publish(base: str) -> tuple[str, int]:
        name = f"{base}_{layout.name}"
        df = R.build_report(base, orders, layout, threshold)
        table = ReplacedTable(join_path(out_dir, name))
        table.replace(df)
        return name, table.read(spark, df.schema).count()

    with ThreadPoolExecutor(max_workers=len(R.REPORTS)) as pool:
        counts = list(pool.map(publish, R.REPORTS))
    return spark.createDataFrame(counts, "report string, row_count bigint")
