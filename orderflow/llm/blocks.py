"""Corpora in blocks, and key lookups between blocks.

Documents are packed into compressed blocks of a few megabytes and written to
the shared work folder, so a block keeps its members when a task is repeated.
What documents share is then found block by block: each block sends its
distinct keys to buckets, a bucket compares the keys it was sent, and each
block gets back an answer to its own keys.  A key that a third of all
documents hold costs one entry per block, and nothing is gathered beyond one
bucket, whose number grows with the corpus.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import work_dir

BLOCK_BYTES = 4 << 20
PIECE_BYTES = 2 << 20   # text that a task works on at a time
KEYS = "block long, bucket long, keys binary, ids binary"
NO_ID = np.iinfo(np.int64).max


def stored(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """The DataFrame written to the shared work folder and read back, which cuts its lineage.

    With ``by`` the files are bucketed on that column, so a later join on it
    reads this side in place and shuffles only the other.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, purpose)
    if by is None:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    name = path.rpartition("/")[2].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, by).option("path", path).saveAsTable(name)
    return spark.table(name)


def squeeze(values: np.ndarray) -> bytes:
    """The numbers compressed with like bytes side by side."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def expand(data: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], count * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).reshape(count)


def squeeze_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, as the steps between them."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)))


def expand_keys(data: bytes) -> np.ndarray:
    return np.cumsum(expand(data, np.uint64), dtype=np.uint64)


def pack(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def give_back() -> None:
    """Return freed memory to the system, since Python workers live on into later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def pieces(batch: pa.RecordBatch, column: int, limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, int]]:
    """The batch cut so that each piece holds about ``limit`` bytes of text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start, done = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start), int(ends[stop - 1]) - done
        start, done = stop, int(ends[stop - 1])
    give_back()


def each_block(batches: Iterator[pa.RecordBatch], column: int,
               limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Table]]:
    """The task's rows as tables of about ``limit`` bytes of text, numbered without repeats over all tasks."""
    held, size, number = [], 0, TaskContext.get().partitionId() << 32
    for batch in batches:
        for piece, length in pieces(batch, column, limit):
            held.append(piece)
            size += length
            if size >= limit:
                yield number, pa.Table.from_batches(held)
                held, size, number = [], 0, number + 1
    if held:
        yield number, pa.Table.from_batches(held)


def in_blocks(docs: DataFrame, text: str, limit: int = BLOCK_BYTES) -> DataFrame:
    """The rows as stored blocks: ``block``, ``payload`` (see ``unpack``)."""
    column = docs.columns.index(text)

    def apply(batches):
        for number, table in each_block(batches, column, limit):
            yield pa.RecordBatch.from_pydict({"block": [number], "payload": [pack(table)]})

    return stored(docs.mapInArrow(apply, "block long, payload binary"), "blocks", by="block")


def bucket_count(blocks: DataFrame) -> int:
    """Buckets for lookups between the blocks: each gets about as many keys as eight blocks hold."""
    return blocks.count() // 8 + 8


def key_rows(block: int, keys: np.ndarray, ids: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Lookup rows for a block: for each distinct key its smallest and largest document id."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    edge = np.ones(len(keys) + 1, bool)
    edge[1:-1] = keys[1:] != keys[:-1]
    least = ids[edge[:-1]][np.cumsum(edge[:-1]) - 1]
    end = edge[:-1] | (edge[1:] & (ids != least))
    keys, ids = keys[end], ids[end]
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.append(np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))), len(keys)) if len(keys) else [0]
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([block] * len(spans), pa.int64()), pa.array([int(bucket[a]) for a, _ in spans], pa.int64()),
         pa.array([squeeze_keys(keys[a:b]) for a, b in spans], pa.binary()),
         pa.array([squeeze(ids[a:b]) for a, b in spans], pa.binary())], names=["block", "bucket", "keys", "ids"])


def _shared(table: pa.Table) -> pa.Table:
    """For one bucket: the keys that two or more documents hold, with the smallest id, by block."""
    lists = [expand_keys(data) for data in table["keys"].to_pylist()]
    keys, ids = np.concatenate(lists), np.concatenate([expand(data, np.int64) for data in table["ids"].to_pylist()])
    row = np.repeat(np.arange(table.num_rows), [len(x) for x in lists])
    order = np.lexsort((ids, keys))
    keys, ids, row = keys[order], ids[order], row[order]
    new = np.concatenate(([True], keys[1:] != keys[:-1]))
    run = np.cumsum(new) - 1
    first, last = ids[new], ids[np.append(np.flatnonzero(new)[1:], len(ids)) - 1]
    hit = (first != last)[run]
    keys, least, row = keys[hit], first[run[hit]], row[hit]
    order = np.argsort(row, kind="stable")
    keys, least, row = keys[order], least[order], row[order]
    again = np.zeros(len(keys), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (row[1:] == row[:-1])
    keys, least, row = keys[~again], least[~again], row[~again]
    cuts = np.searchsorted(row, np.arange(table.num_rows + 1))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table([table["block"].take(pa.array(full)), table["bucket"].take(pa.array(full)),
                     pa.array([squeeze_keys(keys[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()),
                     pa.array([squeeze(least[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())],
                    names=["block", "bucket", "keys", "ids"])


def shared_keys(blocks: DataFrame, keys_of: Callable[[int, pa.Table, dict], pa.RecordBatch],
                seeded: DataFrame | None = None) -> DataFrame:
    """``blocks`` with ``found``: for each block, which of its keys several documents hold.

    ``keys_of(block, table, row)`` gives a block's lookup rows (``key_rows``)
    from its row in ``seeded`` (default: ``blocks``); ``answers`` reads ``found``.
    """
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield keys_of(row["block"], unpack(row["payload"]), row)
        give_back()

    replies = ((blocks if seeded is None else seeded).mapInArrow(ask, KEYS).groupBy("bucket").applyInArrow(_shared, KEYS)
               .groupBy("block").agg(F.collect_list(F.struct("keys", "ids")).alias("found")))
    return blocks.join(replies, "block", "left")


def answers(found: list[dict] | None) -> tuple[np.ndarray, np.ndarray]:
    """A block's shared keys, sorted, and the smallest id that holds each."""
    found = found or []
    keys = np.concatenate([np.zeros(0, np.uint64), *(expand_keys(f["keys"]) for f in found)])
    ids = np.concatenate([np.zeros(0, np.int64), *(expand(f["ids"], np.int64) for f in found)])
    order = np.argsort(keys)
    return keys[order], ids[order]


def look_up(wanted: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The id of each wanted key, or the largest integer where the key is not shared."""
    if not len(keys):
        return np.full(len(wanted), NO_ID)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, ids[at], NO_ID)
