"""Removal of lines that repeat an earlier line, exactly or nearly.

An exact set-similarity join over the lines' word sets.  Words are ordered by
rarity over the whole corpus, so two lines above the similarity threshold
share one of their first, rarest words.  Lines meet on those words; length,
position and a 64-bit summary of the words that follow rule out most pairs,
and the Jaccard similarity of the rest is computed exactly.  Blocks send each
distinct word set once, and get back only which of their lines to remove.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.blocks import (BLOCK_BYTES, NO_ID, bucket_count, expand, expand_keys, in_blocks, squeeze, squeeze_keys,
                                  stored, unpack)
from orderflow.llm.text import flat_bytes, hash_spans, mix, split_words, sums

SIMILARITY = 0.8
CELLS, SLICES = 1 << 20, 16   # counters that estimate how often a word occurs, in parts
TOP = np.uint64(44)           # leaves the counter's number of a word's hash
REST = np.uint64(24)          # bits left out where whole sets are compared with each other
SLACK = 1e-9


def needed(size: np.ndarray, similarity: float) -> np.ndarray:
    """Words that a set has in common with any set at least that similar to it."""
    return np.ceil(similarity * size - SLACK).astype(np.int64)


@dataclass
class LineSets:
    """A block's lines as word sets, rarest word first; line i has ``words[first[i]:first[i + 1]]``."""

    doc: np.ndarray      # row of each line
    ids: np.ndarray      # document id of each line
    words: np.ndarray
    first: np.ndarray
    marks: np.ndarray    # parity of the hashes of all words before each place, by bit
    wholes: np.ndarray   # a hash of the whole set
    repeat: np.ndarray   # whether an earlier line of the block has the same set

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def marks_from(self, line: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Parity of the hashes of the lines' words from the place on, by bit."""
        return self.marks[self.first[line + 1]] ^ self.marks[self.first[line] + place]


def line_sets(table: pa.Table, counts: np.ndarray, only: np.ndarray | None = None) -> LineSets:
    """The block's lines; with ``only``, lines that are not in it get no words."""
    words = split_words(table["__text"], lower=True)
    breaks = np.concatenate(([0], np.cumsum(words.data[:int(words.bounds[-1])] == 0x0A)))
    line, starts, ends = words.owner() + breaks[words.starts], words.starts, words.ends
    if only is not None:
        wanted = np.zeros(table.num_rows + int(breaks[-1]), bool)
        wanted[only] = True
        inside = wanted[line]
        line, starts, ends = line[inside], starts[inside], ends[inside]
    hashes = hash_spans(words.data, starts, ends)
    doc = np.repeat(np.arange(table.num_rows), np.diff(breaks[words.bounds]) + 1)
    ids = pc.fill_null(table["__id"], NO_ID).to_numpy()[doc]
    if len(doc) < 1 << 24:  # line, rarity and hash fit in one number
        order = np.argsort(line.astype(np.uint64) << np.uint64(40) | counts[hashes >> TOP] | hashes >> np.uint64(32))
    else:
        order = np.lexsort((hashes >> np.uint64(32), counts[hashes >> TOP], line))
    line, hashes = line[order], hashes[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])
    line, hashes = line[new], hashes[new]
    first = np.searchsorted(line, np.arange(len(doc) + 1))
    full = np.flatnonzero(np.diff(first))
    marks = np.concatenate((np.zeros(1, np.uint64), np.bitwise_xor.accumulate(np.uint64(1) << (hashes & np.uint64(63)))))
    whole, repeat = np.zeros(len(doc), np.uint64), np.zeros(len(doc), bool)
    if len(full):
        whole[full] = np.add.reduceat(mix(hashes), first[full])
        order = full[np.lexsort((full, ids[full], whole[full]))]
        repeat[order[1:]] = whole[order[1:]] == whole[order[:-1]]
    return LineSets(doc, ids, hashes, first, marks, whole, repeat)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(int(counts.sum())) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _rows(block: int, buckets: int, keys: np.ndarray, columns: dict[str, np.ndarray], flat: tuple | None = None):
    """Rows for the buckets of the sorted keys; ``flat`` is (words, starts, sizes) of a set for each key."""
    bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    out = []
    for i in np.flatnonzero(np.diff(cuts)).tolist():
        part = slice(cuts[i], cuts[i + 1])
        row = {"block": block, "bucket": i, "keys": squeeze_keys(keys[part])}
        row |= {name: squeeze(np.ascontiguousarray(values[part])) for name, values in columns.items()}
        if flat:
            row["words"] = squeeze(flat[0][_ranges(flat[1][part], flat[2][part])] >> REST)
        out.append(row)
    return out


def _joined(table: pa.Table) -> tuple[np.ndarray, ...]:
    """A bucket's entries by key and then in document order: order, row, key, line, size, mark, place, whole."""
    keys = [expand_keys(x) for x in table["keys"].to_pylist()]
    row = np.repeat(np.arange(table.num_rows), [len(k) for k in keys])
    of = lambda name, kind: np.concatenate([expand(x, kind) for x in table[name].to_pylist()])
    keys, ids, line = np.concatenate(keys), of("ids", np.int64), of("lines", np.int32)
    size, mark, place = of("sizes", np.int32).astype(np.int64), of("marks", np.uint64), of("places", np.int32)
    whole = of("wholes", np.uint32)
    order = np.lexsort((line, table["block"].to_numpy()[row], ids, keys))
    return order, row[order], keys[order], line[order], size[order], mark[order], place[order], whole[order]


def _possible(a, b, size, mark, place, similarity: float) -> np.ndarray:
    """Whether the entries' sets can reach the similarity if this is their first common word.

    Then they share no word before it: all those words count as differences,
    and their lengths from here on bound what they share.  The marks bound in
    how many words they differ from here on.
    """
    low, high = np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
    common = np.ceil(similarity / (1 + similarity) * (low + high) - SLACK).astype(np.int64)
    rest = np.minimum(size[a] - place[a], size[b] - place[b])
    return ((low >= similarity * high - SLACK) & (rest >= common)
            & (np.bitwise_count(mark[a] ^ mark[b]) <= low + high - 2 * common - place[a] - place[b]))


def _replies(table: pa.Table, row: np.ndarray, keys: np.ndarray, line: np.ndarray, gone: np.ndarray,
             hit: np.ndarray) -> pa.Table:
    """For each of the table's rows its entries in ``hit``, by key, and its lines in ``gone`` or known as repeats."""
    order = np.lexsort((keys, row))
    row, keys, line, gone, hit = row[order], keys[order], line[order], gone[order], hit[order]
    cuts = np.searchsorted(row, np.arange(table.num_rows + 1))
    parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
    known = table["repeats"].to_pylist() if "repeats" in table.column_names else [None] * len(parts)
    known = [expand(x, np.int32) if x else line[:0] for x in known]
    return pa.table({"block": table["block"],
                     "keys": pa.array([squeeze_keys(keys[p][hit[p]]) for p in parts], pa.binary()),
                     "lines": pa.array([squeeze(line[p][hit[p]]) for p in parts], pa.binary()),
                     "gone": pa.array([squeeze(np.union1d(line[p][gone[p]], x)) for p, x in zip(parts, known)], pa.binary())})


def _candidates(similarity: float):
    def find(table: pa.Table) -> pa.Table:
        """Lines whose set an earlier line has; of the rest, entries that another one of the same word may match."""
        _, row, keys, line, size, mark, place, whole = _joined(table)
        order = np.lexsort((mark, whole, size, keys))
        same = [x[order][1:] == x[order][:-1] for x in (mark, whole, size, keys)]
        gone = np.zeros(len(keys), bool)
        gone[order[1:][np.logical_and.reduce(same)]] = True
        rest = np.flatnonzero(~gone)
        entries, (keys, size, mark, place) = (row, keys, line), (x[rest] for x in (keys, size, mark, place))
        hit, live, step = np.zeros(len(keys), bool), np.arange(len(keys)), 1
        while len(live := live[live + step < len(keys)]) and len(live := live[keys[live] == keys[live + step]]):
            near = live[_possible(live, live + step, size, mark, place, similarity)]
            hit[near] = hit[near + step] = True
            step += 1
        near = np.zeros(len(gone), bool)
        near[rest[hit]] = True
        return _replies(table, *entries, gone, near)
    return find


def _confirmed(similarity: float):
    def find(table: pa.Table) -> pa.Table:
        """Entries whose set is similar enough to that of an earlier entry of the same word."""
        order, row, keys, line, size, mark, place, _ = _joined(table)
        words = np.concatenate([expand(x, np.uint64) for x in table["words"].to_pylist()])
        sent, sizes = size - place, np.empty(len(order), np.int64)
        sizes[order] = sent
        begin = (np.cumsum(sizes) - sizes)[order]
        gone, live, step = np.zeros(len(keys), bool), np.arange(len(keys)), 1
        while len(live := live[(live >= step) & ~gone[live]]) and len(live := live[keys[live] == keys[live - step]]):
            pair = live[_possible(live - step, live, size, mark, place, similarity)]
            for part in np.array_split(pair, len(pair) // 20_000 + 1):
                salt = mix(np.arange(len(part), dtype=np.uint64))
                own, other = sent[part], sent[part - step]
                left = words[_ranges(begin[part], own)] ^ np.repeat(salt, own)
                right = words[_ranges(begin[part - step], other)] ^ np.repeat(salt, other)
                common = np.bincount(np.repeat(np.arange(len(part)), own)[np.isin(left, right)], minlength=len(part))
                gone[part[common >= similarity * (size[part] + size[part - step] - common) - SLACK]] = True
            step += 1
        return _replies(table, row, keys, line, gone, np.zeros(len(keys), bool))
    return find


def _rarity(blocks: DataFrame) -> np.ndarray:
    """A level from 0 to 255, shifted above a 32-bit hash, for each counter that words fall on.

    The levels follow the logarithm of how many words of the corpus share the
    counter; their number does not depend on the corpus.
    """
    def count(batches):
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for payload in batch.column(0).to_pylist():
                hashes = split_words(unpack(payload)["__text"], lower=True).hashes()
                total += np.bincount((hashes >> TOP).astype(np.int64), minlength=CELLS)
        if total.any():
            yield pa.RecordBatch.from_pydict({"slice": list(range(SLICES)),
                                              "counts": [squeeze(x) for x in np.split(total, SLICES)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(expand(x, np.int64) for x in table["counts"].to_pylist())
        return pa.table({"slice": table["slice"].slice(0, 1), "counts": pa.array([squeeze(total)], pa.binary())})

    shape = "slice long, counts binary"
    parts = blocks.select("payload").mapInArrow(count, shape).groupBy("slice").applyInArrow(add, shape).collect()
    out = np.zeros((SLICES, CELLS // SLICES))
    for number, data in parts:
        out[number] = expand(data, np.int64)
    return np.minimum(6 * np.log2(1 + out.ravel()), 255).astype(np.uint64) << np.uint64(32)


def unrepeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     similarity: float = SIMILARITY) -> DataFrame:
    """All rows with their columns, ``text`` without repeated lines, plus ``n_lines`` and ``n_removed``.

    Lines are cut at line feeds and compared as sets of words in lower case
    (A-Z).  A line goes if a line before it, by document id and then by place,
    reaches the Jaccard similarity, whether or not that line itself stays.
    Lines without a word stay; a null text stays null and has no lines; a null
    id counts as larger than any other.  Words are compared by hashes of 40 bits or more.
    """
    added = ["n_lines", "n_removed"]
    kept = [c for c in docs.columns if c not in (text, *added)]
    source = docs.select(*kept, docs[doc_id].cast("long").alias("__id"), docs[text].alias("__text"))
    blocks = in_blocks(source, "__text", BLOCK_BYTES // 2)
    counts, buckets = _rarity(blocks), bucket_count(blocks)

    def columns(sets: LineSets, line: np.ndarray, place: np.ndarray) -> dict[str, np.ndarray]:
        return {"ids": sets.ids[line], "lines": line.astype(np.int32), "sizes": sets.sizes[line].astype(np.int32),
                "marks": sets.marks_from(line, place), "places": place.astype(np.int32),
                "wholes": sets.wholes[line].astype(np.uint32)}

    shape = ("block long, bucket long, keys binary, ids binary, lines binary, sizes binary, marks binary, "
             "places binary, wholes binary")
    answer = "block long, keys binary, lines binary, gone binary"

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                sets = line_sets(unpack(row["payload"]), counts)
                lines = np.flatnonzero((sets.sizes > 0) & ~sets.repeat)
                prefix = sets.sizes[lines] - needed(sets.sizes[lines], similarity) + 1
                at, line = _ranges(sets.first[lines], prefix), np.repeat(lines, prefix)
                order = np.argsort(sets.words[at], kind="stable")
                at, line = at[order], line[order]
                rows = _rows(row["block"], buckets, sets.words[at], columns(sets, line, at - sets.first[line]))
                if rows:  # a block with a repeat has a line that it repeats, and so a row
                    rows[0]["repeats"] = squeeze(np.flatnonzero(sets.repeat).astype(np.int32))
                    yield pa.RecordBatch.from_pylist(rows)

    def send(batches):
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.concatenate([expand_keys(x["keys"]) for x in row["found"]])
                line = np.concatenate([expand(x["lines"], np.int32) for x in row["found"]]).astype(np.int64)
                if not len(keys):
                    continue
                order = np.argsort(keys, kind="stable")
                keys, line = keys[order], line[order]
                sets = line_sets(unpack(row["payload"]), counts, line)
                sizes = sets.sizes[line]
                at = _ranges(sets.first[line], sizes)
                place = (at - np.repeat(sets.first[line], sizes))[sets.words[at] == np.repeat(keys, sizes)]
                yield pa.RecordBatch.from_pylist(_rows(
                    row["block"], buckets, keys, columns(sets, line, place),
                    (sets.words, sets.first[line] + place, sizes - place)))  # a pair has its first common word as key

    def remove(batches):
        for batch in batches:
            for row in batch.to_pylist():
                table = unpack(row["payload"])
                texts = table["__text"].combine_chunks()
                data, bounds = flat_bytes(texts)
                first = np.arange(len(bounds)) + np.searchsorted(np.flatnonzero(data[:bounds[-1]] == 0x0A), bounds)
                gone = np.zeros(first[-1], bool)
                for x in row["found"] or []:
                    gone[expand(x["gone"], np.int32)] = True
                removed = sums(gone, first)
                n_lines = np.where(texts.is_null().to_numpy(zero_copy_only=False), 0, np.diff(first))
                cut = np.flatnonzero(removed)
                left = ["\n".join(x for x, out in zip(whole.split("\n"), gone[first[i]:first[i + 1]]) if not out)
                        for i, whole in zip(cut, texts.take(pa.array(cut)).to_pylist())]
                texts = pc.replace_with_mask(texts, pa.array(removed > 0), pa.array(left, texts.type))
                yield pa.RecordBatch.from_arrays(
                    [*(table[c].combine_chunks() for c in kept), texts.cast(pa.string()),
                     pa.array(n_lines, pa.int64()), pa.array(removed, pa.int64())], names=[*kept, text, *added])

    def collected(rows: DataFrame, *names: str) -> DataFrame:
        return rows.groupBy("block").agg(F.collect_list(F.struct(*names)).alias("found"))

    possible = stored(blocks.mapInArrow(ask, shape + ", repeats binary").groupBy("bucket").applyInArrow(_candidates(similarity), answer),
                      "candidates")
    similar = (blocks.join(collected(possible, "keys", "lines"), "block").mapInArrow(send, shape + ", words binary")
               .groupBy("bucket").applyInArrow(_confirmed(similarity), answer))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-2])
    return blocks.join(collected(possible.select("block", "gone").union(similar.select("block", "gone")), "gone"),
                       "block", "left").mapInArrow(
        remove, f"{fields}`{text}` string, n_lines long, n_removed long").select(
        *[c for c in docs.columns if c not in added], *added)
