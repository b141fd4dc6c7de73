"""Durable sinks for streaming results.

``BatchLog`` keeps one folder per micro-batch output plus a manifest that
names the finished folders.  A batch is written to a fresh folder first and
recorded in the manifest only after the write succeeded, so a reader that
goes through the manifest never sees a half-written batch; a replayed batch
(after a failure) writes a new folder and its newer manifest entry wins.

On top of it:

* ``latest_snapshot`` -- the whole result of the last finished batch, for
  complete-mode summaries (the Parquet file sink rejects complete mode);
* ``KeyedTable`` -- each batch holds only the keys that changed (update
  mode); the table is, per key, the row from the newest batch;
* ``all_batches`` -- every batch's rows, for per-batch increments.

Append-only row feeds use Spark's own file sink, whose metadata log gives
exactly-once output across restarts.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.tasks import dealt_by_key
from orderflow.session import join_path

MANIFEST_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                                T.StructField("folder", T.StringType()),
                                T.StructField("written_at", T.TimestampType()),
                                T.StructField("merged", T.BooleanType())])
MERGE_EVERY = 100  # batches of changes between two merged copies of a keyed table


class BatchLog:
    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.manifest = join_path(self.path, "manifest")

    def write(self, df: DataFrame, batch_id: int, merged: bool = False) -> str:
        """Write a batch, or with ``merged`` what all batches up to it come to."""
        spark = df.sparkSession
        folder = join_path(self.path, "merged" if merged else "batches",
                           f"batch-{int(batch_id):012d}-{uuid.uuid4().hex[:12]}")
        df.write.mode("errorifexists").parquet(folder)
        self._entry(spark, int(batch_id), folder, merged).write.mode("append").parquet(self.manifest)
        return folder

    def _entry(self, spark: SparkSession, batch_id: int, folder: str, merged: bool) -> DataFrame:
        """One manifest row, made by Spark: rows made in Python would need a Python worker for every batch."""
        values = (batch_id, folder, _dt.datetime.now(_dt.timezone.utc), merged)
        return spark.range(0, 1, 1, 1).select(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, MANIFEST_SCHEMA)])

    def _entries(self, spark: SparkSession, merged: bool = False) -> DataFrame:
        """The manifest: (batch_id, folder, written_at) of every finished write."""
        try:
            m = spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":  # else no batch has finished yet
                raise
            m = spark.createDataFrame([], MANIFEST_SCHEMA)
        return m.filter(F.coalesce("merged", F.lit(False)) == merged).drop("merged")

    def _finished(self, spark: SparkSession) -> DataFrame:
        """(batch_id, folder): the newest attempt of each batch."""
        return self._entries(spark).groupBy("batch_id").agg(F.max_by("folder", "written_at").alias("folder"))

    def newest(self, spark: SparkSession, merged: bool = False, before: int | None = None) -> tuple[int, str] | None:
        """(batch_id, folder) of the last finished batch (before the given one), or of the last merged copy."""
        entries = self._entries(spark, merged)
        if before is not None:
            entries = entries.filter(F.col("batch_id") < before)
        last = entries.agg(F.max(F.struct("batch_id", "written_at", "folder")).alias("last")).first()["last"]
        return last and (last["batch_id"], last["folder"])

    def committed(self, spark: SparkSession, after: int = -1) -> list[tuple[int, str]]:
        """(batch_id, folder) of the finished batches after the given one."""
        return sorted((r["batch_id"], r["folder"]) for r in self._finished(spark).filter(F.col("batch_id") > after).collect())

    def latest_snapshot(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        last = self.newest(spark)
        return spark.read.schema(schema).parquet(last[1]) if last else spark.createDataFrame([], schema)

    def all_batches(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Every finished batch's rows with a ``batch_id`` column.

        All batch folders are read with one glob; a join with the manifest's
        finished folders drops unfinished and superseded attempts.
        """
        if self.newest(spark) is None:
            return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
        return self._with_batch(spark.read.schema(schema).parquet(join_path(self.path, "batches", "batch-*")),
                                self._finished(spark), schema)

    def _with_batch(self, rows: DataFrame, finished: DataFrame, schema: T.StructType) -> DataFrame:
        """The list of batches goes to the rows; shuffled by folder, all rows of a batch would meet in one task."""
        name = lambda path: F.regexp_extract(path, r"/(batch-[^/]+)(?:/[^/]*)?$", 1).alias("folder_name")
        return (rows.select(*schema.fieldNames(), name("_metadata.file_path"))
                .join(F.broadcast(finished.select("batch_id", name("folder"))), "folder_name").select(*schema.fieldNames(), "batch_id"))


class KeyedTable:
    """A table keyed by some columns, kept as a log of per-batch changed rows.

    Of the rows of a key the one from the newest batch counts, or the one with
    the highest ``version`` if such columns are named: then a batch need not
    know the rows before it.

    Every ``merge_every`` batches the log is merged into one copy of the whole
    table, so a read touches the newest copy and the few batches after it.
    """

    def __init__(self, path: str, keys: list[str], merge_every: int = MERGE_EVERY, version: Sequence[str] = ("batch_id",)):
        self.log = BatchLog(path)
        self.keys, self.merge_every, self.version = list(keys), merge_every, list(version)

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        self.log.write(changes, batch_id)
        merged = self.log.newest(changes.sparkSession, merged=True)
        if batch_id - (merged[0] if merged else -1) >= self.merge_every:
            self.log.write(self.current(changes.sparkSession, changes.schema), batch_id, merged=True)

    def current(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Per key, its newest row (null keys included)."""
        merged, cols = self.log.newest(spark, merged=True), schema.fieldNames()
        later = self.log.committed(spark, merged[0] if merged else -1)
        rows = [spark.read.schema(schema).parquet(merged[1]).withColumn("batch_id", F.lit(merged[0]).cast("long"))] if merged else []
        if later:
            finished = spark.createDataFrame(later, "batch_id long, folder string")
            rows.append(self.log._with_batch(spark.read.schema(schema).parquet(*[f for _, f in later]), finished, schema))
        if not rows:
            return spark.createDataFrame([], schema)
        both = rows[0].unionByName(rows[1]) if len(rows) > 1 else rows[0]
        total = spark.read.schema(schema).parquet(*[f for _, f in ([merged] if merged else []) + later]).count()
        return (dealt_by_key(both, *self.keys, total=total).groupBy(*self.keys)
                .agg(F.max_by(F.struct(*cols), F.struct(*self.version)).alias("row")).select("row.*"))
