"""Benchmark passages in documents, found although some of their words were edited.

Long items are looked up in parts: if a passage is within the allowed share of
edits, so is at least one of its parts.  Windows as long as a part are embedded
by CGK random walks, which turn word edits into Hamming distance; samples of
the embedding are looked up in hash tables of the parts, with as many walks as
the part's length and allowed edits need to reach the target recall, and the
edit distance of each candidate item is then computed exactly.  Only windows
that hold some unedited run of a part's words are embedded: a part within the
allowed distance always leaves such a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.blocks import pieces
from orderflow.llm.text import TO_LOWER, Words, flat_bytes, mix, runs, words_in

LEAST_WORDS = 8          # shorter items must stand word for word
EDITS = 0.2              # allowed edits as a share of an item's words
PART_WORDS = 20          # parts have this many words or up to twice as many
TARGET_RECALL, TRIALS = 0.99, 300   # of parts with all the edits allowed, for each kind of edit
SAMPLES, SAMPLED = 8, 3  # per walk
ITEMS_PER_PASS = 20_000
OUTPUT = "item_id long, first_word long, n_words long, distance long"
APART = np.ones(256, bool)
APART[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
END, TOP = np.uint64(0), np.uint64(44)


#: Code points of scripts written without spaces, whose characters count as words, and of their punctuation.
UNSPACED = [(0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3021, 0x302F), (0x3031, 0x30FF),
            (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F)]
WIDE_MARKS = [(0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20),
              (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]


def passage_words(texts: pa.Array) -> Words:
    """The texts' words in lower case; characters of scripts without spaces are words of their own."""
    data, bounds = flat_bytes(texts)
    data = TO_LOWER[data]
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return words_in(data, bounds, APART)
    first, second, third = (data[lead + i].astype(np.int64) for i in range(3))
    code = np.where(first < 0xF0, (first & 15) << 12 | (second & 63) << 6 | third & 63, 0)
    among = lambda ranges: reduce(np.logical_or, [(code >= a) & (code <= b) for a, b in ranges])
    alone, mark = among(UNSPACED) | (first == 0xF0) & (second >= 0xA0), lead[among(WIDE_MARKS)]
    breaks = np.zeros(len(data), bool)
    breaks[lead[alone]] = breaks[lead[alone] + 3 + (first[alone] >= 0xF0)] = True
    for i in range(3):
        data[mark + i] = 0x20
    return words_in(data, bounds, APART, breaks)


def allowed_edits(n: int) -> int:
    return int(n * EDITS) if n >= LEAST_WORDS else 0


def walk_keys(symbols: np.ndarray, starts: np.ndarray, stops: np.ndarray, n: int, walks: range) -> np.ndarray:
    """For each window, one key per walk and sample; windows of n symbols that end at ``stops`` at the latest.

    A sample that reaches beyond its window says little and has the key 0, which matches nothing.
    """
    out = np.full((len(walks) * SAMPLES, len(starts)), np.uint64(n))
    beyond = np.zeros(out.shape, bool)
    for i, w in enumerate(walks):
        random = np.random.default_rng((n, w))
        taken = [random.choice(2 * n, SAMPLED, replace=False) for _ in range(SAMPLES)]
        at, last = starts.copy(), np.minimum(starts + n, stops)
        for step in range(max(map(max, taken)) + 1):
            inside = at < last
            symbol = np.where(inside, symbols[np.minimum(at, len(symbols) - 1)], END)
            for s, places in enumerate(taken):
                if step in places:
                    row = out[i * SAMPLES + s]
                    row[:] = mix(row ^ symbol)
                    beyond[i * SAMPLES + s] |= ~inside
            at += (mix(symbol + (np.uint64(step) << np.uint64(32)) + np.uint64(w + 1)) >> np.uint64(63)).astype(np.int64)
    out = mix(out + np.arange(walks.start * SAMPLES, walks.stop * SAMPLES, dtype=np.uint64)[:, None])
    out[beyond] = 0
    return out


@lru_cache(maxsize=None)
def walks_needed(n: int) -> int:
    """Walks that find the target share of made-up passages of n words with all allowed edits, whatever their kind."""
    edits, random, size = allowed_edits(n), np.random.default_rng(n), 0
    run = n // (edits + 1)
    item, gap, texts, windows, owner = np.arange(1, n + 1), np.zeros(n, np.int64), [], [], []
    for trial in range(3 * TRIALS):
        places = random.choice(n, edits, replace=False)
        passage = (np.where(np.isin(item - 1, places), 0, item), np.insert(item, places, 0),
                   np.delete(item, places))[trial // TRIALS]
        text = np.concatenate((gap, passage, gap))
        joined = np.lib.stride_tricks.sliding_window_view((np.diff(text) == 1) & (text[:-1] > 0), run - 1).all(axis=1)
        at = np.flatnonzero(joined)
        starts = np.unique(at - text[at] + 1)
        texts.append(text)
        windows.append(starts + size)
        owner.append(np.full(len(starts), trial))
        size += len(text)
    text, windows, owner = (np.concatenate(x) for x in (texts, windows, owner))
    other = text == 0
    text[other] = n + 1 + np.arange(other.sum())
    words, text = mix(item.astype(np.uint64)), mix(text.astype(np.uint64))
    found, walks = np.zeros(3 * TRIALS, bool), 0
    while found.reshape(3, TRIALS).mean(axis=1).min() < TARGET_RECALL:
        walk = range(walks, walks + 1)
        own = walk_keys(words, np.zeros(1, np.int64), np.array([n]), n, walk)
        asked = walk_keys(text, windows, np.full(len(windows), size), n, walk)
        found[owner[((asked == own) & (own > 0)).any(axis=0)]] = True
        walks += 1
    return walks


def closest(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """(distance, start, stop) of the stretch of ``words`` with the fewest word edits from the item."""
    steps = np.arange(len(words) + 1)
    row, begin = np.zeros(len(words) + 1, np.int64), steps.copy()
    for i, symbol in enumerate(item, 1):
        swap = row[:-1] + (words != symbol)
        drop = row[1:] + 1
        new = np.concatenate(([i], np.minimum(swap, drop)))
        source = np.concatenate(([0], np.where(swap <= drop, begin[:-1], begin[1:])))
        level = new - steps
        least = np.minimum.accumulate(level)
        origin = np.maximum.accumulate(np.where(level == least, steps, 0))
        row, begin = least + steps, source[origin]
    stop = int(np.argmin(row))
    return int(row[stop]), int(begin[stop]), stop


class Items:
    """Benchmark items as hashed words, with the run and sample tables of their parts."""

    def __init__(self, rows: list[tuple[int, str]]):
        words = passage_words(pa.array([text for _, text in rows], pa.string()))
        hashes = words.hashes()
        self.ids, self.words, parts = [], [], []
        for i, (number, _) in enumerate(rows):
            if n := int(words.counts[i]):
                cuts = np.linspace(0, n, max(1, n // PART_WORDS) + 1).astype(np.int64)
                parts += [(len(self.ids), a, b - a) for a, b in zip(cuts[:-1], cuts[1:])]
                self.ids.append(number)
                self.words.append(hashes[words.first[i]:words.first[i + 1]])
        self.edits = [allowed_edits(len(x)) for x in self.words]
        self.item, self.offset, self.sizes = np.array(parts, np.int64).reshape(-1, 3).T
        part_words = [self.words[i][a:a + n] for i, a, n in parts]
        self.runs = {}
        lengths = np.array([n // (allowed_edits(n) + 1) for n in self.sizes.tolist()], np.int64)
        for k in np.unique(lengths).tolist():
            found = [(runs(part_words[i], k), i) for i in np.flatnonzero(lengths == k)]
            keys = np.concatenate([x for x, _ in found])
            part = np.concatenate([np.full(len(x), i) for x, i in found])
            place = np.concatenate([np.arange(len(x)) for x, _ in found])
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(1 << 20, bool)
            maybe[keys >> TOP] = True
            self.runs[k] = keys[order], part[order], place[order], maybe
        self.tables = {}
        for n in np.unique(self.sizes[self.sizes >= LEAST_WORDS]).tolist():
            # of the sizes up to the next multiple of five, that one allows the largest share of edits
            own, walks = np.flatnonzero(self.sizes == n), range(walks_needed(-(-n // 5) * 5))
            flat = np.concatenate([part_words[i] for i in own])
            starts = np.arange(len(own)) * n
            keys = walk_keys(flat, starts, starts + n, n, walks).ravel()
            order = np.argsort(keys, kind="stable")
            order = order[np.searchsorted(keys[order], 1):]
            self.tables[n] = keys[order], np.tile(own, len(walks) * SAMPLES)[order], walks

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """(row, item id, first word, words, distance): the closest stretch for each text and item found in it."""
        words = passage_words(texts)
        if not len(words.starts) or not self.ids:
            return []
        symbols, owner = words.hashes(), words.owner()
        windows, pairs = [], [np.zeros((2, 0), np.int64)]
        for k, (keys, part, place, maybe) in self.runs.items():
            found = runs(symbols, k)
            hit = np.flatnonzero(maybe[found >> TOP])
            low, high = np.searchsorted(keys, found[hit]), np.searchsorted(keys, found[hit], side="right")
            entry, at = _ranges(low, high - low), np.repeat(hit, high - low)
            whole = self.sizes[part[entry]] == k   # short items, for which the run is all there is
            pairs.append(np.stack((at[whole], part[entry[whole]])))
            entry, at = entry[~whole], at[~whole]
            windows.append(np.stack((np.maximum(at - place[entry], words.first[owner[at]]), self.sizes[part[entry]])))
        starts, sizes = np.unique(np.concatenate(windows, axis=1), axis=1)
        for n in np.unique(sizes).tolist():
            own, (keys, parts, walks) = starts[sizes == n], self.tables[n]
            for row in walk_keys(symbols, own, words.first[owner[own] + 1], n, walks):
                low, high = np.searchsorted(keys, row), np.searchsorted(keys, row, side="right")
                hit = np.flatnonzero(high > low)
                pairs.append(np.stack((np.repeat(own[hit], (high - low)[hit]),
                                       parts[_ranges(low[hit], (high - low)[hit])])))
        stretches = {}   # of each text and item, those that overlap joined
        start, part = np.unique(np.concatenate(pairs, axis=1), axis=1)
        for text, i, start in sorted(zip(owner[start].tolist(), self.item[part].tolist(),
                                         (start - self.offset[part]).tolist())):
            slack, known = self.edits[i], stretches.setdefault((text, i), [])
            a = max(int(words.first[text]), start - slack)
            b = min(int(words.first[text + 1]), start + len(self.words[i]) + 2 * slack)
            if known and a < known[-1][1]:
                known[-1][1] = max(b, known[-1][1])
            else:
                known.append([a, b])
        out = []
        for (text, i), known in stretches.items():
            best = (self.edits[i] + 1, 0, 0)
            for a, b in known:
                distance, begin, stop = closest(self.words[i], symbols[a:b])
                best = min(best, (distance, a + begin - int(words.first[text]), stop - begin))
                if not best[0]:
                    break
            if best[0] <= self.edits[i]:
                out.append((text, self.ids[i], best[1], best[2], best[0]))
        return out


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its count."""
    skip = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - skip, counts)


def _passes(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[int, str]]]:
    rows = items.where(items[item_id].isNotNull()).select(items[item_id].cast("long"), items[text]).toLocalIterator()
    while part := [(r[0], r[1]) for r in islice(rows, ITEMS_PER_PASS)]:
        yield part


def benchmark_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(doc_id, item_id, first_word, n_words, distance): the closest passage for each document and item in it.

    Words are runs of letters, digits and characters beyond ASCII, in lower
    case; in scripts without spaces each character is a word.  An item counts
    as found if at most a fifth of its words were edited, one under
    ``LEAST_WORDS`` words only if none was.  Items are the query set: they are taken in passes of bounded
    size, each over all documents.  Null texts and items hold nothing, repeated
    rows are all reported.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def search(part):
        table = Items(part)

        def apply(batches):
            for batch in batches:
                for piece, _ in pieces(batch, 1):
                    found = table.matches(piece.column(1))
                    if found:
                        row, *rest = (pa.array(x, pa.int64()) for x in zip(*found))
                        yield pa.RecordBatch.from_arrays(
                            [piece.column(0).take(row), *rest],
                            names=["doc_id", "item_id", "first_word", "n_words", "distance"])
        return rows.mapInArrow(apply, f"doc_id {kind}, {OUTPUT}")

    passes = [search(part) for part in _passes(items, item_id, item_text)] or [search([])]
    return reduce(DataFrame.union, passes)
