"""Vectorised word handling for whole Arrow batches of texts.

A word is a run of bytes other than space and the controls 0x09-0x0D.  All
functions work on one flat UTF-8 buffer, so their cost is a few numpy passes
per batch however the texts are sized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

U64 = np.uint64
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
LONG_SPAN = 1 << 16

_A, _B, _C = U64(0x9E3779B97F4A7C15), U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)


def byte_set(members: tuple[int, ...]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_set(SPACES)
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a batch: ``first[i]:first[i + 1]`` are those of text i; null texts have none."""

    data: np.ndarray     # bytes, padded with zeros to whole 8-byte units
    bounds: np.ndarray   # byte offsets of the texts
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one padded array, and each text's offset; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = pc.fill_null(pc.cast(texts, pa.large_binary()), b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0]) if len(texts) else 0
    data = np.zeros((size + 23) // 8 * 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, (bounds - bounds[0] if len(texts) else np.zeros(1, np.int64))


def split_words(texts: pa.Array, separators: np.ndarray = IS_SPACE, lower: bool = False) -> Words:
    data, bounds = flat_bytes(texts)
    if lower:
        data = TO_LOWER[data]
    return words_in(data, bounds, separators)


def words_in(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray = IS_SPACE,
             breaks: np.ndarray | None = None) -> Words:
    """``breaks`` marks further places where a word starts although no separator stands before it."""
    size = int(bounds[-1])
    inside = ~separators[data[:size + 1]]
    inside[size] = False
    edge = np.zeros(size + 1, bool)
    if breaks is not None:
        edge[:size] = breaks[:size]
    edge[bounds] = True
    starts = np.flatnonzero(inside[:size] & (edge[:size] | ~np.concatenate(([False], inside[:size - 1]))[:size]))
    ends = np.flatnonzero(inside[:size] & (edge[1:] | ~inside[1:])) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * _B
    x = (x ^ (x >> U64(27))) * _C
    return x ^ (x >> U64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, eight bytes a step; spans of 64 KiB or more use XXH64."""
    units = data.view(np.uint64)
    left = ends - starts
    out = left.astype(np.uint64) * _A
    live, at = np.flatnonzero((left > 0) & (left < LONG_SPAN)), None
    at, left = starts[live], left[live]
    while len(live):
        unit, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
        part = (units[unit] >> shift) | ((units[unit + 1] << U64(1)) << (U64(63) - shift))
        part &= ~U64(0) >> ((8 - np.minimum(left, 8)) << 3).astype(np.uint64)
        out[live] = mix((out[live] ^ part) + _A)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(ends - starts >= LONG_SPAN):
        out[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    return out


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n consecutive values, by the place where the run starts."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:size].copy()
    for j in range(1, n):
        out *= _A
        out += hashes[j:j + size]
    return mix(out)


def run_places(first: np.ndarray, n: int) -> np.ndarray:
    """Places where a run of n words lies within one text."""
    total = int(first[-1])
    room = np.repeat(first[1:], np.diff(first)) - np.arange(total)
    return np.flatnonzero(room >= n)


def covered(places: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of the words lie in a run of n that starts at one of the places."""
    step = np.zeros(total + 1, np.int32)
    np.add.at(step, places, 1)
    np.add.at(step, np.minimum(places + n, total), -1)
    return np.cumsum(step[:-1]) > 0


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]
