"""Near duplicates by SimHash, found with covering locality-sensitive hashing.

Every bit position gets a vector of radius + 1 random bits.  Each nonzero
vector v makes one table, whose mask keeps the positions with an odd inner
product with v.  Any set of up to ``radius`` differing positions is orthogonal
to some v, so every pair within the radius agrees in at least one table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.blocks import pieces, stored
from orderflow.llm.components import components, forest
from orderflow.llm.text import IS_SPACE, split_words

SHINGLE_WORDS, RADIUS, SEED = 4, 4, 42
TILE = 4096          # members of a bucket compared with each other in one task
PAIRS_HELD = 1 << 20


def covering_masks(radius: int, bits: int = 64, seed: int = 7) -> list[int]:
    """The 2 ** (radius + 1) - 1 masks as signed 64-bit integers."""
    vectors = np.random.default_rng(seed).integers(0, 2 ** (radius + 1), bits)
    masks = [sum(1 << i for i, a in enumerate(vectors) if int(a & v).bit_count() & 1)
             for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit SimHash of each text's word shingles, as signed integers; 0 without words."""
    words = split_words(texts, lower=True)
    size = int(words.bounds[-1])
    flat = words.data[:size + 1].copy()
    keep = ~IS_SPACE[flat]
    gap = words.ends[IS_SPACE[flat[words.ends]]]  # one space after each word that is not the text's last byte
    keep[gap], keep[size], flat[gap] = True, False, 0x20
    at = np.concatenate(([0], np.cumsum(keep)))
    data = memoryview(flat[keep].tobytes())
    starts, stops, first = at[words.starts], at[words.ends], words.first
    out = np.zeros(len(texts), np.uint64)
    for i in np.flatnonzero(np.diff(first)):
        a, b = int(first[i]), int(first[i + 1])
        n = min(shingle, b - a)
        count, ones = b - a - n + 1, np.zeros(64, np.int64)
        for c in range(a, a + count, 1 << 16):
            d = min(c + (1 << 16), a + count)
            hashes = np.array([xxhash.xxh64_intdigest(data[x:y], SEED) for x, y in
                               zip(starts[c:d].tolist(), stops[c + n - 1:d + n - 1].tolist())], np.uint64)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
                axis=0, dtype=np.int64)
        out[i] = np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0]
    return out.view(np.int64)


def _near(radius: int):
    def link(table: pa.Table) -> pa.Table:
        """Links between the members of each tile that differ in at most ``radius`` bits, as a forest."""
        tile, prints, node = (table[c].to_numpy() for c in ("tile", "print", "node"))
        order = np.lexsort((node, tile))
        tile, prints, node = tile[order], prints[order].view(np.uint64), node[order]
        left, right, held, live, step = [], [], 0, np.arange(len(tile)), 1
        while True:
            live = live[live + step < len(tile)]
            live = live[tile[live] == tile[live + step]]
            if not len(live):
                break
            near = live[np.bitwise_count(prints[live] ^ prints[live + step]) <= radius]
            left.append(node[near])
            right.append(node[near + step])
            held, step = held + len(near), step + 1
            if held > PAIRS_HELD:
                a, b = forest(np.concatenate(left), np.concatenate(right))
                left, right, held = [a], [b], len(a) // 2
        a, b = forest(np.concatenate(left), np.concatenate(right)) if left else (node[:0], node[:0])
        return pa.table({"a": a, "b": b})
    return link


def near_links(nodes: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that connect all nodes whose prints are within the radius, directly or through others.

    ``nodes`` has distinct long ``print`` values and a long ``node`` each.
    Buckets above ``TILE`` members are compared tile against tile in separate
    tasks, so no task gets more than two tiles of one bucket.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("k"))
                      for i, m in enumerate(covering_masks(radius))])
    keyed = nodes.select("node", "print", F.explode(masks).alias("m")).select(
        "node", "print", F.xxhash64("m.t", "m.k").alias("bucket"))
    full = keyed.groupBy("bucket").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE)
    own = F.pmod(F.xxhash64("print"), tiles)
    # Each node stands here once per table; the planner takes them for no more than the nodes' own file and would broadcast them.
    members = keyed.join(full.hint("merge"), "bucket").select(
        "node", "print", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0), tiles - 1)).alias("other"))
    members = members.select("node", "print", F.xxhash64(
        "bucket", F.least("own", "other"), F.greatest("own", "other")).alias("tile"))
    groups = max(1, nodes.count() // 20_000)
    return (members.withColumn("part", F.pmod("tile", F.lit(groups)))
            .groupBy("part").applyInArrow(_near(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, print, component) for every row with an id.

    Texts are compared in lower case (A-Z).  ``component`` is the smallest
    document id reachable over links of at most ``radius`` differing bits.
    Null and blank texts have print 0; repeated rows are all returned; rows
    without an id cannot be linked and are left out.
    """
    def apply(batches):
        for batch in batches:
            for part, _ in pieces(batch, 1):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(fingerprints(part.column(1), shingle))], names=["doc_id", "print"])

    prints = stored(docs.where(docs[doc_id].isNotNull()).select(docs[doc_id].cast("long"), docs[text])
                    .mapInArrow(apply, "doc_id long, print long"), "prints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "nodes")
    parts = components(near_links(nodes, radius))
    named = nodes.join(parts, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return prints.join(named, "print").select("doc_id", "print", "component")
