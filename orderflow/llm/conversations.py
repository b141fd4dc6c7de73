"""The prefix trie of a set of conversations: what they share from the first turn on.

Conversations are sorted as sequences of turn ids and dealt to shards by
range, so those with a common beginning are neighbours.  A shard holds its ids
as matrices, one strip of turns at a time, padded to the longest row.  Where a
row first differs from the one above it, and from there on, new nodes start;
sums between these starts give all nodes of all depths.  Only nodes on a
shard's first or last row can go on in the next shard, and these are
recombined afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.blocks import stored
from orderflow.llm.text import mix
from orderflow.session import work_dir

STRIP = 64               # turns that a matrix is wide
SHARD_TURNS = 1_000_000  # turns that a shard holds on average
PAD = np.iinfo(np.int64).min
EMPTY = hashlib.sha256(b"").hexdigest()
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
CLOSED, WAITING, OPEN = 0, 1, 2  # a node that is whole; one whose parent is open; one that other shards may share
NODES = ("state int, name long, parent long, depth long, conv_id long, parent_conv_id long, "
         + ", ".join(f"{name} long" for name in SUMS)
         + ", ends_sha256 string, ends string, shard int, first array<long>, sizes array<long>, last array<long>")


def prefix_names(ids: np.ndarray) -> np.ndarray:
    """A 64-bit name for each prefix of a sequence, from the empty one on."""
    places = np.arange(1, len(ids) + 1, dtype=np.uint64)
    steps = mix(mix(ids.view(np.uint64)) + places)
    return np.cumsum(np.concatenate((np.ones(1, np.uint64), steps)), dtype=np.uint64).view(np.int64)


class Turns:
    """Conversations of one shard: the ids and sizes of their turns, one conversation after another."""

    def __init__(self, lengths: np.ndarray, ids: np.ndarray, sizes: np.ndarray):
        self.lengths, self.begins, self.ids, self.sizes = lengths, np.cumsum(lengths) - lengths, ids, sizes

    def matrix(self, rows: np.ndarray, at: int, values: np.ndarray, pad: int) -> np.ndarray:
        """A strip of the rows' values from turn ``at`` on, padded to the longest row."""
        left = np.minimum(self.lengths[rows] - at, STRIP)
        inside = np.arange(left.max()) < left[:, None]
        out = np.full(inside.shape, pad)
        out[inside] = values[(self.begins[rows, None] + at + np.arange(left.max()))[inside]]
        return out

    def sorted(self, order: np.ndarray) -> np.ndarray:
        """The rows sorted by their turns; equal ones stay in the given order."""
        for at in range((self.lengths.max(initial=1) - 1) // STRIP * STRIP, -1, -STRIP):
            longer = self.lengths[order] > at
            if longer.any():
                rows = order[longer]
                order = np.concatenate((order[~longer], rows[np.lexsort(self.matrix(rows, at, self.ids, PAD).T[::-1])]))
        return order

    def one(self, row: int) -> slice:
        return slice(self.begins[row], self.begins[row] + self.lengths[row])


def build(turns: Turns, order: np.ndarray, conv: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """All nodes of the sorted rows, the root first, and the node where each row ends.

    ``first`` and ``last`` are a node's first and last row, ``parent`` is the
    number of its parent.
    """
    ends, count, strips, at = np.zeros(len(order), np.int64), 1, [], 0
    above = ends.copy()  # the node each row has reached
    rows = order[turns.lengths[order] > 0]
    while len(rows):
        ids = turns.matrix(rows, at, turns.ids, PAD)
        change = np.ones((len(rows), ids.shape[1] + 1), bool)
        change[1:, 0] = above[rows[1:]] != above[rows[:-1]]
        change[1:, 1:] = ids[1:] != ids[:-1]
        starts = np.logical_or.accumulate(change, axis=1)[:, 1:] & (ids != PAD)
        cells = np.flatnonzero(ids.T != PAD)  # turn by turn, so the rows of a node lie side by side
        begins = np.flatnonzero(starts.T.ravel()[cells])
        stops = np.append(begins[1:], len(cells))
        number = np.zeros(ids.size, np.int64)
        number[cells] = np.repeat(np.arange(count, count + len(begins)), stops - begins)
        number = number.reshape(ids.shape[::-1]).T
        parents = np.concatenate((above[rows, None], number[:, :-1]), axis=1)
        strips.append((at, rows, starts, cells, begins, {
            "depth": at + 1 + cells[begins] // len(rows), "parent": parents.T.ravel()[cells[begins]],
            "first": rows[cells[begins] % len(rows)], "last": rows[cells[stops - 1] % len(rows)],
            "conv_id": np.minimum.reduceat(conv[rows[cells % len(rows)]], begins), "n_convs": stops - begins}))
        count += len(begins)
        reached = np.minimum(turns.lengths[rows] - at, STRIP) - 1
        above[rows] = ends[rows] = number[np.arange(len(rows)), reached]
        at += STRIP
        rows = rows[turns.lengths[rows] > at]

    children, leaves, saved = (np.zeros(len(order), np.int64) for _ in range(3))  # of each row, below the strip
    for at, rows, starts, cells, begins, nodes in reversed(strips):
        total = lambda values: np.add.reduceat(values.T.ravel()[cells], begins)
        below = lambda values, carried: np.cumsum(values[:, ::-1], axis=1)[:, ::-1] + carried[rows, None]
        nodes["n_children"] = total(np.concatenate((starts[:, 1:], children[rows, None]), axis=1).astype(np.int64))
        leaf = np.zeros(starts.size, np.int64)
        leaf[cells[begins]] = nodes["n_children"] == 0
        leaf = below(leaf.reshape(starts.shape[::-1]).T, leaves)
        worth = below(turns.matrix(rows, at, turns.sizes, 0) * ~starts, saved)  # a turn is paid for where its node starts
        nodes["n_leaves"], nodes["saved_tokens"] = total(leaf), total(worth)
        children[:] = 0
        children[rows], leaves[rows], saved[rows] = starts[:, 0], leaf[:, 0], worth[:, 0]
    root = {"depth": 0, "parent": 0, "first": order[0], "last": order[-1], "conv_id": conv.min(), "n_convs": len(order),
            "n_children": children.sum(), "n_leaves": max(leaves.sum(), 1), "saved_tokens": saved.sum()}
    return {k: np.concatenate([[v], *(strip[-1][k] for strip in strips)]).astype(np.int64) for k, v in root.items()}, ends


def shard_nodes(conv: np.ndarray, turns: Turns, shard: int) -> pa.Table:
    """A shard's part of the trie, with what is needed to join it to its neighbours."""
    order = turns.sorted(np.argsort(conv, kind="stable"))
    nodes, ends = build(turns, order, conv)
    size, first, last = len(nodes["depth"]), order[0], order[-1]
    top, bottom = (prefix_names(turns.ids[turns.one(row)]) for row in (first, last))
    on_top, on_bottom = nodes["first"] == first, nodes["last"] == last
    name = np.zeros(size, np.int64)
    name[on_bottom], name[on_top] = bottom[nodes["depth"][on_bottom]], top[nodes["depth"][on_top]]
    is_open, parent = on_top | on_bottom, nodes["parent"]

    text, digest = np.full(size, None, object), np.full(size, EMPTY, object)
    reached = ends[order]
    cuts = np.flatnonzero(np.diff(reached, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        members, node = ",".join(map(str, conv[order[a:b]].tolist())), reached[a]
        if is_open[node]:
            text[node] = members
        else:
            digest[node] = hashlib.sha256(members.encode()).hexdigest()
    edge = lambda values: pa.array([values, *[None] * (size - 1)], pa.list_(pa.int64()))
    return pa.table({
        "state": pa.array(np.where(is_open, OPEN, np.where(is_open[parent], WAITING, CLOSED)), pa.int32()),
        "name": name, "parent": name[parent], "depth": nodes["depth"], "conv_id": nodes["conv_id"],
        "parent_conv_id": nodes["conv_id"][parent], **{k: nodes[k] for k in SUMS},
        "ends_sha256": pa.array(digest, pa.string()), "ends": pa.array(text, pa.string()),
        "shard": pa.array([shard] * size, pa.int32()), "first": edge(turns.ids[turns.one(first)]),
        "sizes": edge(turns.sizes[turns.one(first)]), "last": edge(turns.ids[turns.one(last)])})


def counted_twice(last: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """What two neighbouring shards both count for the nodes they share, as amounts to add.

    ``last`` is the last row of the one, ``first`` that of the other, with the
    sizes of its turns.  Each shared node below another was counted twice as
    its child and paid for twice; where ``last`` ends on the way, its end was
    taken for a leaf.
    """
    width = min(len(last), len(first))
    shared = int(np.argmin(np.append(last[:width] == first[:width], False)))
    below = np.cumsum(sizes[:shared][::-1])[::-1]
    return {"name": prefix_names(first[:shared]), "n_convs": np.zeros(shared + 1, np.int64),
            "n_children": np.append(np.full(shared, -1), 0), "n_leaves": np.full(shared + 1, -int(len(last) == shared)),
            "saved_tokens": np.concatenate((below[:1] if shared else [0], below)).astype(np.int64)}


def _row_values(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.int64)


def _nodes_of_shard(batches):
    held = [batch for batch in batches if batch.num_rows]
    if held:
        table = pa.Table.from_batches(held)
        lengths = table["ids"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
        turns = Turns(lengths, _row_values(table["ids"]), _row_values(table["sizes"]))
        yield from shard_nodes(table["conv"].to_numpy(), turns, TaskContext.get().partitionId()).to_batches(10_000)


def _corrections(batches):
    for batch in batches:
        for row in batch.to_pylist():
            arrays = (np.array(row[k], np.int64) for k in ("last", "first", "sizes"))
            yield pa.RecordBatch.from_pydict(counted_twice(*arrays))


def _digests(batches):
    """(name, ends_sha256) from sorted parts of each node's list, one part in memory at a time."""
    name, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["name"] != name:
                done += [] if name is None else [(name, digest.hexdigest())]
                name, digest = row["name"], hashlib.sha256(row["ends"].encode())
            else:
                digest.update(b"," + row["ends"].encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["name", "ends_sha256"])
    if name is not None:
        yield pa.RecordBatch.from_pydict({"name": [name], "ends_sha256": [digest.hexdigest()]})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id",
                      turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one (depth 0) on.

    ``turns`` has a row per turn; ``conversations`` may name further ids, which
    count as conversations without turns.  A turn is its role and text, null
    being empty; turns are ordered by number, null first, and equal numbers by
    a hash of the turn.  Rows without a conversation id are left out, repeated
    rows are turns of their own, and an empty table gives no nodes.

    A node is named by ``depth`` and ``conv_id``, its smallest member;
    ``parent_conv_id`` names its parent.  ``n_convs`` counts the conversations
    that begin with it, ``n_children`` and ``n_leaves`` the nodes right below
    it and the childless ones at or below it.  ``saved_tokens`` is what storing
    each shared turn once saves at or below it, in bytes of text;
    ``ends_sha256`` digests the ids of the conversations that end there.

    Turns are compared by 64-bit hashes.  A conversation is handled whole, at
    about 20 bytes a turn, however long its texts are.
    """
    spark = turns.sparkSession
    known = turns.select(turns[conv_id].cast("long").alias("conv"), F.struct(
        turns[turn].alias("turn"), F.greatest(F.xxhash64(*[F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role, text)]),
                                              F.lit(PAD + 1)).alias("id"),
        F.coalesce(F.octet_length(turns[text]), F.lit(0)).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        known = known.unionByName(conversations.select(conversations[conv_id].cast("long").alias("conv")).distinct(),
                                  allowMissingColumns=True)
    rows = (known.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv", F.col("turns.id").alias("ids"), F.col("turns.size").alias("sizes")))
    rows = stored(rows, "conversations")
    total = rows.agg(F.sum(F.size("ids"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // SHARD_TURNS)
    path = work_dir(spark, "trie")
    (rows.repartitionByRange(shards, "ids", "conv").mapInArrow(_nodes_of_shard, NODES)
     .write.partitionBy("state").parquet(path))
    nodes = spark.read.schema(NODES).parquet(path)

    parts = nodes.where(F.col("state") == OPEN)
    edges = parts.where("depth = 0").select("shard", "first", "sizes", "last")
    order = sorted(row.shard for row in edges.select("shard").collect())
    following = spark.createDataFrame(list(zip(order, order[1:])), "shard int, next int")
    pairs = (edges.select("shard", "last").join(following, "shard")
             .join(edges.select(F.col("shard").alias("next"), "first", "sizes"), "next").select("last", "first", "sizes"))
    twice = pairs.mapInArrow(_corrections, "name long, " + ", ".join(f"{c} long" for c in SUMS))
    ends = (parts.where("ends is not null").select("name", "shard", "ends").repartition("name")
            .sortWithinPartitions("name", "shard").mapInArrow(_digests, "name long, ends_sha256 string"))
    whole = (parts.select("name", "parent", "depth", "conv_id", *SUMS).unionByName(twice, allowMissingColumns=True)
             .groupBy("name").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
                                  *[F.sum(c).alias(c) for c in SUMS]))
    whole = stored(whole.join(ends, "name", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY))), "trie-edges")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    parents = whole.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below_open = nodes.where(F.col("state") == WAITING).drop("parent_conv_id").unionByName(whole, allowMissingColumns=True)
    return nodes.where(F.col("state") == CLOSED).select(*columns).unionByName(
        below_open.join(parents, "parent", "left")
        .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id"))).select(*columns))
