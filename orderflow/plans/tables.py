"""Tables replaced whole: a reader sees the old version or the new one, never a mix.

Each write goes to a fresh version folder; only after it has finished is the
version recorded in the table's manifest.  Reading takes the newest recorded
version, so a failed or running rewrite is invisible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderflow.streaming.sinks import BatchLog


class ReplacedTable:
    def __init__(self, path: str):
        self.log = BatchLog(path)

    def replace(self, df: DataFrame) -> str:
        last = self.log.newest(df.sparkSession)
        return self.log.write(df, last[0] + 1 if last else 0)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return self.log.latest_snapshot(spark, schema)
