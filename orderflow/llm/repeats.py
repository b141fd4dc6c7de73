"""Removal of passages that repeat across documents, proposed by shared anchors.

Every document gives winnowed anchors: of all short word runs inside a window
of the least passage length, the one with the smallest hash.  Two documents
that share a passage of that length share an anchor in it.  Only windows
of that length around a shared anchor are looked up as a whole.  What is
removed is the union of the windows that an earlier document holds; its
neighbouring windows may come from different documents.  The copy in the
document with the smallest id stays.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderflow.llm.blocks import BLOCK_BYTES, NO_ID, answers, bucket_count, in_blocks, key_rows, look_up, shared_keys, unpack
from orderflow.llm.text import Words, covered, run_places, runs, split_words

LEAST_WORDS = 13
ANCHOR_WORDS = 5
SEED_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # anchors only propose matches, so 48 bits do


def _ids(table: pa.Table) -> np.ndarray:
    return pc.fill_null(table["__id"], NO_ID).to_numpy()


def _anchors(words: Words, hashes: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Start places of all windows, the place of each one's anchor, and the hashes of all anchor runs."""
    short = runs(hashes, anchor) & SEED_BITS
    windows = run_places(words.first, length)
    best, at = short[windows].copy(), windows.copy()
    for j in range(1, length - anchor + 1):
        value = short[windows + j]
        less = value < best
        best[less], at[less] = value[less], windows[less] + j
    return windows, at, short


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      least_words: int = LEAST_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """All rows with their columns, plus ``n_words``, ``n_removed``, ``repeats`` and ``kept_text``.

    ``repeats`` holds the maximal repeats as (first word, number of words);
    ``kept_text`` the remaining words joined by one space.  A word goes if it
    lies in a run of ``least_words`` words that also starts in a document with
    a smaller id.  Null and short texts lose nothing; rows that share an id
    count as one document and take nothing from each other; a null id counts
    as larger than any other.  Runs are compared by 64-bit hashes.
    """
    added = ["n_words", "n_removed", "repeats", "kept_text"]
    kept = [c for c in docs.columns if c not in added]
    source = docs.select(*kept, docs[doc_id].cast("long").alias("__id"), docs[text].alias("__text"))
    blocks = in_blocks(source, "__text", BLOCK_BYTES // 2)
    buckets = bucket_count(blocks)

    def seeds(block, table, row):
        words = split_words(table["__text"])
        _, at, short = _anchors(words, words.hashes(), least_words, anchor_words)
        at = np.unique(at)
        return key_rows(block, short[at], _ids(table)[words.owner()[at]], buckets)

    def extensions(block, table, row):
        words = split_words(table["__text"])
        hashes, (keys, least) = words.hashes(), answers(row["found"])
        windows, at, short = _anchors(words, hashes, least_words, anchor_words)
        windows = windows[look_up(short[at], keys, least) != NO_ID]
        return key_rows(block, runs(hashes, least_words)[windows], _ids(table)[words.owner()[windows]], buckets)

    def remove(batches):
        for batch in batches:
            for row in batch.to_pylist():
                table, (keys, least) = unpack(row["payload"]), answers(row["found"])
                words = split_words(table["__text"])
                owner, windows = words.owner(), run_places(words.first, least_words)
                if len(keys):
                    seen = look_up(runs(words.hashes(), least_words)[windows], keys, least)
                    windows = windows[seen < _ids(table)[owner[windows]]]
                else:
                    windows = windows[:0]
                gone = covered(windows, least_words, len(owner))
                edge = np.ones(len(owner), bool)
                edge[1:] = (gone[1:] != gone[:-1]) | (owner[1:] != owner[:-1])
                begins = np.flatnonzero(edge & gone)
                stops = np.append(np.flatnonzero(edge), len(owner))
                lengths = stops[np.searchsorted(stops, begins, side="right")] - begins
                spans = pa.StructArray.from_arrays(
                    [pa.array(begins - words.first[owner[begins]], pa.int64()), pa.array(lengths, pa.int64())],
                    names=["first_word", "n_words"])
                removed = np.bincount(owner[gone], minlength=table.num_rows)
                texts = []
                for i, value in enumerate(table["__text"].to_pylist()):
                    parts = (value or "").encode().split()
                    if removed[i]:
                        parts = compress(parts, ~gone[words.first[i]:words.first[i + 1]])
                    texts.append(b" ".join(parts).decode())
                offsets = np.searchsorted(owner[begins], np.arange(table.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(table[c].combine_chunks() for c in kept), pa.array(words.counts), pa.array(removed, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), spans), pa.array(texts, pa.string())],
                    names=[*kept, *added])

    seeded = shared_keys(blocks, seeds)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-2])
    return shared_keys(blocks, extensions, seeded).mapInArrow(
        remove, fields + "n_words long, n_removed long, "
        "repeats array<struct<first_word: long, n_words: long>>, kept_text string")
