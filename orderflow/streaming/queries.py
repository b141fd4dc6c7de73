"""Starting streaming queries with a checkpoint and a durable sink.

Every query gets its own checkpoint folder, so a restart resumes where it
stopped: files already committed are not read again and running totals are
restored from the state store.  ``trigger`` is passed to
``DataStreamWriter.trigger`` (``{"availableNow": True}`` processes what is
waiting and stops; ``{"processingTime": "30 seconds"}`` keeps running).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.streaming.sinks import BatchLog, KeyedTable

BatchHook = Callable[[int], None]
AVAILABLE_NOW = {"availableNow": True}
# Before it reads a batch of more than 32 files, Spark looks them up in a job whose tasks
# send the driver a status of each file, at every batch of every query.  The driver knows
# the files already, so it looks them up itself, however many they are.
NO_LISTING_TASKS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": str(2**31 - 1)}


@contextmanager
def query_conf(spark: SparkSession, settings: dict[str, str] | None) -> Iterator[None]:
    """Start queries inside this block to give them these session settings.

    A streaming query copies the session's settings when it starts, so they
    are set only around ``start()`` and restored after.
    """
    if not settings:
        yield
        return
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def state_partitions(spark: SparkSession, n: int | None):
    """Give the state of queries started in this block ``n`` partitions.

    A stateful query keeps its shuffle partition count in its checkpoint for
    good, so this matters on a query's first start only.
    """
    return query_conf(spark, {"spark.sql.shuffle.partitions": str(int(n))} if n else None)


def no_listing_tasks(spark: SparkSession):
    """Let queries that run inside this block look up the files of a batch without a job.

    File streams look this setting up at every batch, in the session that
    made them, so the block has to last until the queries stop.
    """
    return query_conf(spark, NO_LISTING_TASKS)


def _writer(df: DataFrame, name: str, checkpoint: str, mode: str, trigger: dict | None):
    w = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint).outputMode(mode))
    return w.trigger(**(trigger or AVAILABLE_NOW))


def start_feed(df: DataFrame, path: str, checkpoint: str, name: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Append new rows to a Parquet folder, exactly once across restarts."""
    return _writer(df, name, checkpoint, "append", trigger).format("parquet").start(path)


def start_snapshots(df: DataFrame, log: BatchLog, checkpoint: str, name: str,
                    trigger: dict | None = None,
                    finish: Callable[[DataFrame], DataFrame] | None = None,
                    before_write: BatchHook | None = None) -> StreamingQuery:
    """Complete mode: after each batch write the whole result as that batch's snapshot.

    ``finish`` runs on each snapshot before it is written (for example to
    number a top-k list).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if before_write:
            before_write(batch_id)
        log.write(finish(batch) if finish else batch, batch_id)

    return _writer(df, name, checkpoint, "complete", trigger).foreachBatch(write).start()


def start_changes(df: DataFrame, table: KeyedTable, checkpoint: str, name: str,
                  trigger: dict | None = None, before_write: BatchHook | None = None,
                  per_batch: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Update mode: after each batch write only the keys whose values changed.

    With ``per_batch`` the changes are worked out from the batch's new rows,
    for tables that need no running state.  A batch that changed nothing writes nothing.  The changed rows are kept
    for the length of the batch, so the emptiness check and the write do not
    run the stateful step twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if before_write:
            before_write(batch_id)
        batch = per_batch(batch) if per_batch else batch
        batch.persist()
        try:
            if not batch.isEmpty():
                table.write_changes(batch, batch_id)
        finally:
            batch.unpersist()

    return _writer(df, name, checkpoint, "update", trigger).foreachBatch(write).start()


def start_increments(df: DataFrame, log: BatchLog, per_batch: Callable[[DataFrame], DataFrame],
                     checkpoint: str, name: str, trigger: dict | None = None,
                     follow: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None) -> StreamingQuery:
    """Write ``per_batch`` of each micro-batch's new rows, or of what it changed in a stateful query.

    With ``follow`` its result is first completed from what the batch before
    wrote (None for the first), which is the same when a batch is repeated.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        own = per_batch(batch)
        if follow is None:
            log.write(own, batch_id)
            return
        last = log.newest(batch.sparkSession, before=batch_id)
        own.persist()
        try:
            log.write(follow(own, batch.sparkSession.read.parquet(last[1]) if last else None), batch_id)
        finally:
            own.unpersist()

    return _writer(df, name, checkpoint, "update", trigger).foreachBatch(write).start()
