"""Quality rules: how much of a text is repetition.

Rolling hashes find the word runs of several lengths that a text holds more
than once; a text is rejected when too large a share of its characters lies
inside them or inside repeated lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.blocks import pieces
from orderflow.llm.text import (byte_set, covered, hash_spans, mix, run_places, runs, split_words,
                                sums)

SYMBOLS = tuple(b"#*$%&|<>")
BASE_RUN, BASE_PERCENT, LEAST_WORDS = 5, 20, 10
#: Largest allowed share of word characters inside repeated runs, by run length in words.
RUN_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest allowed share of word characters in lines equal to an earlier one.
LINE_SHARE = 0.20

SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "dup_line_share double, dup_run_share double, base_failed boolean, kept boolean")


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _later(keys: np.ndarray) -> np.ndarray:
    """Whether each key equals an earlier one."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), bool)
    out[order[1:][keys[order][1:] == keys[order][:-1]]] = True
    return out


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The rules' figures and verdicts for a batch of texts."""
    words = split_words(texts)
    data, bounds, n_words = words.data, words.bounds, words.counts
    size, total = int(bounds[-1]), int(words.first[-1])
    letter = np.concatenate(([0], np.cumsum((data[:size] & 0xC0) != 0x80)))
    chars = letter[words.ends] - letter[words.starts]
    word_chars = sums(chars, words.first)

    newline = byte_set((0x0A,))[data[:size]]
    starts = np.union1d(bounds[:-1][np.diff(bounds) > 0], np.flatnonzero(newline) + 1)
    starts = starts[starts < size]
    stops = np.append(starts[1:], size) if len(starts) else starts
    ends = stops - newline[stops - 1] if len(starts) else starts
    at = np.searchsorted(words.starts, np.append(starts, size))
    filled = at[1:] > at[:-1]
    starts, ends, at, until = starts[filled], ends[filled], at[:-1][filled], at[1:][filled]
    owner = np.searchsorted(bounds, starts, side="right") - 1
    again = _later(hash_spans(data, starts, ends) ^ mix(owner.astype(np.uint64)))
    before = np.concatenate(([0], np.cumsum(chars)))
    count = len(n_words)
    dup_lines = np.bincount(owner[again], minlength=count)
    dup_line_chars = np.bincount(owner[again], (before[until] - before[at])[again], minlength=count)

    hashes, of = words.hashes(), words.owner()
    salt = mix(np.arange(count, dtype=np.uint64))
    over = np.maximum(word_chars, 1)
    repeat_words, run_share, run_failed = np.zeros(count, np.int64), np.zeros(count), np.zeros(count, bool)
    suspects = np.ones(count, bool)  # a text without a repeated short run has no longer one
    for n, allowed in sorted(RUN_SHARES.items()):
        places = run_places(words.first, n)
        places = places[suspects[of[places]]]
        found = places[_repeated(runs(hashes, n)[places] ^ salt[of[places]])]
        inside = covered(found, n, total)
        share = np.bincount(of[inside], chars[inside], minlength=count) / over
        if n == BASE_RUN:
            repeat_words = np.bincount(of[inside], minlength=count)
        suspects = np.bincount(of[found], minlength=count) > 0
        run_share, run_failed = np.maximum(run_share, share), run_failed | (share > allowed)
    failed = (n_words < LEAST_WORDS) | (100 * repeat_words > BASE_PERCENT * n_words)
    line_share = dup_line_chars / over
    return {"n_words": n_words, "word_chars": word_chars,
            "n_symbols": sums(byte_set(SYMBOLS)[data[:size]], bounds), "n_dup_lines": dup_lines,
            "n_repeat_words": repeat_words, "dup_line_share": line_share, "dup_run_share": run_share,
            "base_failed": failed, "kept": ~(failed | run_failed | (line_share > LINE_SHARE))}


def quality_rules(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row's ``keep`` columns (default: all) with the rules' figures and verdict.

    A null or blank text has no words and is rejected.  Repeated rows each get
    their own verdict; a figure replaces an input column of the same name.
    """
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    source = docs.select(*kept, docs[text].alias("__text"))

    def apply(batches):
        for batch in batches:
            for part, _ in pieces(batch, len(kept)):
                found = measure(part.column(len(kept)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *(pa.array(found[n]) for n in names)], names=[*kept, *names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInArrow(apply, f"{fields}, {SCHEMA}" if fields else SCHEMA)
