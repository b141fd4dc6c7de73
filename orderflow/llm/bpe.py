"""Byte-pair encoding through a table of distinct words, and decoding through a table of pieces.

Texts are cut where no token can span.  A block of
documents is kept as positions in its own word list; the word lists meet by
hash, each distinct word is encoded once for the whole corpus, and its ids
return to every position that holds it.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.blocks import BLOCK_BYTES, bucket_count, each_block, expand, pack, squeeze, stored, unpack
from orderflow.llm.text import TO_LOWER, byte_set, flat_bytes, hash_spans, split_words, words_in

CUTS = byte_set((0x20, 0x09, 0x0A, 0x0D))
IS_STOP = byte_set(tuple(b".,;:!?"))
IS_LETTER = byte_set(tuple(range(97, 123)))
WORDS_AT_ONCE = 10_000
WORD_LIST = "word_bpe_49k.json"


def tokenizer_text(path: str | None = None) -> str:
    """The tokenizer file's content; by default the word BPE in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], WORD_LIST), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def _tokenizer(text: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Words per text, each word's rank by frequency, each rank's place in the word list, and that list.

    Cuts that no token spans keep the list short: white space, and the place
    between a letter and a stop.  Capitals A-Z become small, as the tokenizer
    would make them, unless a character beyond ASCII follows, which may be a
    combining mark, or a special token's opening stands in the batch.
    """
    data, bounds = flat_bytes(texts)
    if b"<|" not in data.tobytes():
        after = np.append(data[1:], np.uint8(0))
        data = np.where(after >= 0x80, data, TO_LOWER[data])
    breaks = np.concatenate(([False], IS_STOP[data[1:]] & IS_LETTER[data[:-1]]))
    words = words_in(data, bounds, CUTS, breaks)
    offsets = np.concatenate(([0], np.cumsum(words.ends - words.starts))).astype(np.int64)
    flat = pa.LargeStringArray.from_buffers(
        len(words.starts), pa.py_buffer(offsets), pa.py_buffer(data[:bounds[-1]][~CUTS[data[:bounds[-1]]]].tobytes()))
    coded = flat.dictionary_encode()
    codes, size = coded.indices.to_numpy(), len(coded.dictionary)
    by_hash, by_count = np.argsort(word_hashes(coded.dictionary)), np.argsort(-np.bincount(codes, minlength=size))
    rank, place = np.empty(size, np.int32), np.empty(size, np.int32)
    rank[by_count], place[by_hash] = np.arange(size), np.arange(size)
    return words.counts, rank[codes], place[by_count], coded.dictionary.take(pa.array(by_hash))


def word_hashes(words: pa.Array) -> np.ndarray:
    found = split_words(words, byte_set(()))
    return hash_spans(found.data, found.bounds[:-1], found.bounds[1:])


def encode(docs: DataFrame, text: str = "text", tokenizer: str | None = None,
           tokens: str = "tokens", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """All rows with their columns but ``text``, plus the token ids as an array.

    ``tokenizer`` is the content of a tokenizers file (see ``tokenizer_text``)
    whose tokens do not span white space; no special tokens are added.  A null
    or blank text gives an empty array; repeated rows are all returned.  Tasks
    work on ``block_bytes`` of text at a time; smaller blocks take less memory
    and send common words more often.
    """
    spec = tokenizer or tokenizer_text()
    kept = [c for c in docs.columns if c not in (text, tokens)]
    source = docs.select(*kept, docs[text].alias("__text"))

    def split(batches):
        for block, table in each_block(batches, len(kept), block_bytes):
            counts, codes, places, words = _distinct(table["__text"])
            rest = table.select(kept).append_column("__count", pa.array(counts, pa.int64()))
            yield pa.RecordBatch.from_pydict({
                "block": [block], "payload": [pack(rest)], "codes": [squeeze(codes)], "places": [squeeze(places)],
                "words": [pack(pa.table({"word": words}))]})

    blocks = stored(source.mapInArrow(split, "block long, payload binary, codes binary, places binary, words binary"),
                    "words", by="block")
    buckets = bucket_count(blocks)

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words = unpack(row["words"])["word"].combine_chunks()
                bucket = (word_hashes(words) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
                for i in np.flatnonzero(np.diff(cuts)):
                    part = pa.table({"word": words.slice(cuts[i], cuts[i + 1] - cuts[i])})
                    yield pa.RecordBatch.from_pydict(
                        {"block": [row["block"]], "bucket": pa.array([i], pa.int64()), "data": [pack(part)]})

    def encode_words(table: pa.Table) -> pa.Table:
        lists = [unpack(data)["word"].combine_chunks() for data in table["data"].to_pylist()]
        coded = pa.concat_arrays(lists).dictionary_encode()
        words, parts = coded.dictionary, [pa.array([], pa.list_(pa.int32()))]
        for at in range(0, len(words), WORDS_AT_ONCE):
            found = _tokenizer(spec).encode_batch(words.slice(at, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)
            parts.append(pa.array([x.ids for x in found], pa.list_(pa.int32())))
        ids = pa.concat_arrays(parts)
        out, start = [], 0
        for part in lists:
            out.append(pack(pa.table({"ids": ids.take(coded.indices.slice(start, len(part)))})))
            start += len(part)
        return pa.table({"block": table["block"], "bucket": table["bucket"], "data": pa.array(out, pa.binary())})

    shape = "block long, bucket long, data binary"
    encoded = (blocks.select("block", "words").mapInArrow(ask, shape)
               .groupBy("bucket").applyInArrow(encode_words, shape)
               .groupBy("block").agg(F.collect_list(F.struct("bucket", "data")).alias("encoded")))

    def place(batches):
        for batch in batches:
            for row in batch.to_pylist():
                table = unpack(row["payload"]).combine_chunks()
                parts = sorted(row["encoded"] or [], key=lambda x: x["bucket"])
                ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())),
                                        *(unpack(x["data"])["ids"].combine_chunks() for x in parts)])
                places = expand(row["places"], np.int32)
                found = ids.take(pa.array(places[expand(row["codes"], np.int32)]))
                ends = np.concatenate(([0], np.cumsum(pc.list_value_length(found).to_numpy())))
                first = np.concatenate(([0], np.cumsum(table["__count"].to_numpy())))
                yield pa.RecordBatch.from_arrays(
                    [*(table[c].combine_chunks() for c in kept), pa.ListArray.from_arrays(
                        pa.array(ends[first], pa.int32()),
                        found.flatten())], names=[*kept, tokens])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema.fields[:-1])
    return blocks.drop("words").join(encoded, "block", "left").mapInArrow(place, f"{fields}`{tokens}` array<int>")


def _pieces(spec: str) -> pa.Array:
    """By id, the piece and a space; nothing for ids without a piece."""
    if json.loads(spec).get("decoder"):
        raise ValueError("decoding needs a tokenizer whose pieces are joined by spaces")
    vocabulary = _tokenizer(spec).get_vocab(with_added_tokens=True)
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece.encode() + b" "
    return pa.array(pieces, pa.large_binary())


def decode(rows: DataFrame, tokens: str = "tokens", tokenizer: str | None = None,
           text: str = "decoded") -> DataFrame:
    """All rows with their columns, plus the text of their token ids, as the tokenizer itself decodes them.

    Each id meets its piece in a lookup join against the piece table, which is
    as long as the vocabulary.  Ids without a piece give nothing; a null or
    empty array gives an empty text.
    """
    spec = tokenizer or tokenizer_text()
    kept = [c for c in rows.columns if c != text]
    column = kept.index(tokens)

    def apply(batches):
        pieces = _pieces(spec)
        for batch in batches:
            for start in range(0, batch.num_rows, 250):
                part = batch.slice(start, 250)
                ids = pc.fill_null(part.column(column), pa.scalar([], part.column(column).type))
                flat = ids.flatten()
                flat = pc.if_else(pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(pieces))), flat, None)
                joined = pc.fill_null(pieces.take(flat), b"")
                size = np.concatenate(([0], np.cumsum(pc.binary_length(joined).to_numpy())))
                data = b"".join(joined.to_pylist()) if len(joined) and joined.offset else (
                    joined.buffers()[2].to_pybytes() if len(joined) else b"")
                at = size[np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy())))]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([data[a:max(a, b - 1)].decode() for a, b in zip(at[:-1], at[1:])],
                                             pa.string())], names=[*kept, text])

    fields = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept)
    return rows.select(*kept).mapInArrow(apply, f"{fields}, `{text}` string")
