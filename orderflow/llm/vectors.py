"""Near duplicates among the vectors of each label, by p-stable hashing.

A hash is a vector's place along a random Gaussian line, cut into steps; near
vectors mostly fall on the same step.  Several such hashes make a bucket, and
several tables of buckets find a close pair with the stated recall.  The
cosine of every pair that shares a bucket is then computed.  Equal vectors are
one class with a count, and a large bucket is compared tile against tile in
separate tasks, which return counts and a few connecting links, never pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderflow.llm.blocks import stored
from orderflow.llm.components import components
from orderflow.llm.text import mix

COSINE, RECALL = 0.98, 0.999
STEP = 2.0            # of the quantised projections of unit vectors
STRANGERS = 0.1       # unrelated vectors that a bucket may hold on average
TILE = 2048           # members of a bucket compared with each other in one task
GROUP_ROWS = 20_000   # vectors sent to a task at a time
SEED = 11


def same_step(distance: float) -> float:
    """How likely two vectors at this distance fall on the same step of a random line."""
    r = STEP / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_shape(count: int, cosine: float = COSINE, recall: float = RECALL) -> tuple[int, int]:
    """(tables, hashes per bucket) that find a pair at the cosine with the recall among so many vectors.

    More hashes keep unrelated (orthogonal) vectors apart as their number
    grows; more tables make up for the pairs that this splits.
    """
    size = max(1, math.ceil(math.log(max(count, 1) / STRANGERS) / -math.log(same_step(math.sqrt(2)))))
    near = same_step(math.sqrt(max(2 - 2 * cosine, 1e-12))) ** size
    return (1 if near >= recall else math.ceil(math.log(1 - recall) / math.log(1 - near))), size


def usable(vector: Column) -> Column:
    """Whether every component is a finite number; null or without components is not usable."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))), F.lit(False))


def by_length(vectors: pa.ListArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The vectors as matrices, one for each length: (row numbers, matrix)."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = [np.flatnonzero(lengths == n) for n in np.unique(lengths)]
    return [(at, vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(at), -1))
            for at in rows]


def _units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaling by a power of two first keeps squares in range and digits as they are."""
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


@lru_cache(maxsize=8)
def _lines(dimensions: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng((SEED, dimensions))
    return random.standard_normal((count, dimensions)).T, np.random.default_rng(SEED).uniform(0, STEP, count)


def _buckets(units: np.ndarray, tables: int, size: int) -> np.ndarray:
    """Each vector's bucket in each of the tables, as a 64-bit number."""
    lines, shift = _lines(units.shape[1], tables * size)
    steps = np.floor((units @ lines + shift) / STEP).astype(np.int64).view(np.uint64).reshape(-1, tables, size)
    out = np.broadcast_to(np.arange(tables, dtype=np.uint64) + np.uint64(units.shape[1] << 20), steps.shape[:2])
    for i in range(size):
        out = mix(mix(out) ^ steps[:, :, i])
    return out


def _parts(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (member, first member of its part) that connect what the symmetric matrix connects."""
    left, right = [], []
    open_ = near.any(axis=1)
    while open_.any():
        first = int(np.argmax(open_))
        open_[first] = False
        edge = np.array([first])
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & open_)
            open_[edge] = False
            left.append(edge)
            right.append(np.full(len(edge), first))
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def _compare(cosine: float, tables: int, size: int):
    """For each tile: how many rows each class is linked with, and links that connect them.

    A pair that shares buckets in several tables counts in the first of them.
    """
    def links(table: pa.Table) -> pa.Table:
        tile, side, number, key, node, copies = (
            table[c].to_numpy() for c in ("tile", "side", "number", "key", "node", "copies"))
        inner = table["inner"].to_numpy(zero_copy_only=False)
        order = np.argsort(tile, kind="stable")
        cuts = np.append(np.flatnonzero(np.diff(tile[order], prepend=tile[order[0]] - 1)), len(order))
        vectors, out = table["vector"].combine_chunks(), []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a < 2:
                continue
            at = order[a:b]
            units = _units(by_length(vectors.take(pa.array(at)))[0][1])
            near = np.concatenate([units[i:i + 256] @ units.T >= cosine for i in range(0, len(at), 256)])
            np.fill_diagonal(near, False)
            if not inner[at[0]]:
                near &= side[at][:, None] != side[at]
            if not near.any():
                continue
            buckets = _buckets(units, tables, size)
            for earlier in buckets.T[:number[at[0]]]:
                near &= earlier[:, None] != earlier
            near |= near.T
            found = near @ copies[at].astype(float)
            hit = np.flatnonzero(found)
            left, right = _parts(near)
            out += [(key[at[hit]], found[hit].astype(np.int64), node[at[hit]], node[at[hit]]),
                    (key[at[left]], np.zeros(len(left), np.int64), node[at[left]], node[at[right]])]
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("key", "n", "a", "b"), columns)))
    return links


def near_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = COSINE, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Two rows are linked when their labels are equal and their vectors'
    cosine, in double precision, is at least ``cosine``; a pair exactly at it
    is found with the probability ``recall``, closer ones more often, equal
    vectors always.  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the row with that id.  Null labels, null, empty and zero vectors,
    those with null or non-finite components and those of another length link
    with nothing.  Rows that repeat an id are all returned and share its
    component; a null id stays null.  Equal vectors are told by 64-bit hashes.
    """
    known = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    source = rows.select(rows[vec_id].cast("long").alias("id"), rows[label].alias("label"), rows[vector].alias("vector"))
    source = source.withColumn("key", F.when(known, F.xxhash64("label", "vector")))
    classes = stored(source.where("key is not null").groupBy("key", "label", "vector").agg(
        F.count("*").alias("copies"), F.min("id").alias("node")).where("node is not null"), "vector-classes")
    tables, size = table_shape(classes.count(), cosine, recall)

    def apply(batches):
        for batch in batches:
            for at, vectors in by_length(batch.column(1)):
                buckets = _buckets(_units(vectors), tables, size)
                yield pa.RecordBatch.from_pydict({
                    "key": np.repeat(batch.column(0).to_numpy()[at], tables),
                    "number": np.tile(np.arange(tables, dtype=np.int32), len(at)),
                    "hash": buckets.reshape(-1).view(np.int64)})

    hashed = classes.select("key", "vector").mapInArrow(apply, "key long, number int, hash long")
    keys = stored(hashed.join(classes.select("key", F.xxhash64("label").alias("kind")), "key").select(
        "key", "number", F.xxhash64("kind", "hash").alias("bucket")), "vector-buckets")
    full = stored(keys.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "vector-bucket-sizes")
    tiles = F.ceil(F.col("members") / TILE)
    sent = full.agg(F.sum(F.col("members") * tiles)).first()[0] or 0
    own = F.pmod(F.xxhash64("key"), tiles)
    members = keys.join(full, "bucket").select(
        "key", "number", "bucket", own.alias("side"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    members = members.select("key", "number", "side", (F.col("side") == F.col("other")).alias("inner"), F.xxhash64(
        "bucket", F.least("side", "other"), F.greatest("side", "other")).alias("tile"))
    links = stored(members.join(classes.drop("label"), "key")
                   .withColumn("part", F.pmod("tile", F.lit(sent // GROUP_ROWS + 1)))
                   .groupBy("part").applyInArrow(_compare(cosine, tables, size), "key long, n long, a long, b long"),
                   "vector-links")

    counts = links.groupBy("key").agg(F.sum("n").alias("n"))
    found = (classes.select("key", "node", "copies").join(counts, "key", "left")
             .join(components(links.select("a", "b")), "node", "left")
             .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    return source.select("id", "key").join(found, "key", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
