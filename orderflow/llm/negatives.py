"""Hard negatives for training a retrieval model: rows of other labels that score close to a positive.

Every anchor is held against all rows in blocks, one column after another.
The columns where the anchor's values are largest come first.  What the other
columns can still add lies between bounds that follow from each column's
smallest and largest value, so rows that cannot end among the wanted ones
leave early, and only the rest get an exact score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm.blocks import stored
from orderflow.llm.vectors import by_length, usable

POSITIVES, NEGATIVES = 5, 3
WINDOW = (50, 95)      # a negative's score in percent of the positive's
COLUMNS_AT_ONCE = 8
BLOCK_ROWS = 100_000   # rows, and anchors, that one task holds


def scan(anchor: np.ndarray, columns: np.ndarray, limits: np.ndarray,
         keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(rows, exact inner products), without most of the rows that ``keep`` rules out.

    ``columns`` has a row for each dimension, ``limits`` each dimension's
    smallest and largest value.  ``keep`` gets the bounds of the rows' scores.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    spans = np.sort(anchor[order, None] * limits[order], axis=1)
    rest = np.concatenate((np.cumsum(spans[::-1], axis=0)[::-1], np.zeros((1, 2))))
    rest += np.array([-1, 1]) * 1e-12 * np.abs(spans).sum()  # room for rounding
    live, score, held = np.arange(columns.shape[1]), np.zeros(columns.shape[1]), columns
    for at in range(0, len(order), COLUMNS_AT_ONCE):
        for d in order[at:at + COLUMNS_AT_ONCE]:
            score += anchor[d] * held[d]
        low, high = rest[min(at + COLUMNS_AT_ONCE, len(order))]
        stay = keep(score + low, score + high)
        if stay.sum() < 0.7 * len(live):
            live, score, held = live[stay], score[stay], held[:, stay]
    return live, score


def _best(scores: np.ndarray, count: int) -> float:
    """The ``count``-th largest score."""
    return np.partition(scores, len(scores) - count)[len(scores) - count]


def _top(count: int):
    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= _best(low, count) if len(low) > count else np.ones(len(low), bool)
    return keep


def _inside(windows: np.ndarray, count: int):
    """Rows that may be among the first ``count`` of a window (least, most)."""
    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(low), bool)
        for least, most in windows:
            able = (high >= least) & (low <= most)
            sure = low[(low >= least) & (high <= most)]
            if len(sure) >= count:
                able &= high >= _best(sure, count)
            stay |= able
        return stay
    return keep


def _first(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:count]


def _tile(answer: Callable):
    """Apply ``answer`` to each anchor of a tile and the tile's rows of the anchor's length."""
    def apply(table: pa.Table) -> pa.Table:
        ids, kinds = table["id"].to_numpy(), table["kind"].to_numpy()
        asked, out = table["scores"].is_valid().to_numpy(), []
        for at, vectors in by_length(table["vector"]):
            rows, anchors = at[~asked[at]], np.flatnonzero(asked[at])
            if not len(rows) or not len(anchors):
                continue
            order = np.argsort(kinds[rows], kind="stable")  # rows of one label lie side by side
            rows, columns = rows[order], np.ascontiguousarray(vectors[~asked[at]][order].T)
            limits = np.stack((columns.min(axis=1), columns.max(axis=1)), axis=1)
            scores = table["scores"].take(pa.array(at[anchors])).to_pylist()
            for i, known in zip(anchors, scores):
                for wanted, best, found in answer(ids[at[i]], kinds[at[i]], vectors[i], known,
                                                  ids[rows], kinds[rows], columns, limits):
                    out.append((np.full(len(best), ids[at[i]]), np.full(len(best), wanted), best, found))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, t) for t in (int, float, int, float)]
        return pa.table(dict(zip(("anchor", "wanted", "other", "score"), columns)))
    return apply


def _positives(count: int):
    def answer(anchor, kind, vector, known, ids, kinds, columns, limits):
        a, b = np.searchsorted(kinds, kind, side="left"), np.searchsorted(kinds, kind, side="right")
        same = np.arange(a, b)[ids[a:b] != anchor]
        if len(same):
            live, score = scan(vector, columns[:, same], limits, _top(count))
            best = _first(ids[same[live]], score, count)
            yield 0.0, ids[same[live[best]]], score[best]
    return answer


def _negatives(count: int, window: tuple[int, int]):
    def answer(anchor, kind, vector, known, ids, kinds, columns, limits):
        a, b = np.searchsorted(kinds, kind, side="left"), np.searchsorted(kinds, kind, side="right")
        windows = np.array(known)[:, None] * np.array(window) / 100
        for part, ids_of in ((columns[:, :a], ids[:a]), (columns[:, b:], ids[b:])):
            if not len(ids_of):
                continue
            live, score = scan(vector, part, limits, _inside(windows, count))
            for wanted in known:
                fits = np.flatnonzero((window[0] * wanted <= 100 * score) & (100 * score <= window[1] * wanted))
                best = fits[_first(ids_of[live[fits]], score[fits], count)]
                yield wanted, ids_of[live[best]], score[best]
    return answer


def hard_negatives(rows: DataFrame, is_anchor: Column, vec_id: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product with the anchor, in double precision; higher
    scores come first, equal ones by smaller id.  An anchor's positives are its
    first ``positives`` other rows of the same label.  For each of them the
    first ``negatives`` rows of other labels are returned whose score lies
    within ``window`` percent of the positive's.  Rows with a null id or label
    or an unusable vector take no part, vectors of different lengths do not
    meet, and rows that repeat an id are candidates of their own.
    """
    source = rows.select(rows[vec_id].cast("long").alias("id"), F.xxhash64(rows[label]).alias("kind"),
                         rows[vector].cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
                         rows[label].isNotNull().alias("known"))
    source = stored(source.where(F.col("known") & F.col("id").isNotNull() & usable(F.col("vector"))).drop("known"), "vectors")
    n, asked = source.agg(F.count("*"), F.count_if("anchor")).first()
    blocks = max(int(source.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // BLOCK_ROWS))
    chunks = max(1, -(-asked // BLOCK_ROWS))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    share = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("long")

    def held_against_all(anchors: DataFrame, answer: Callable) -> DataFrame:
        candidates = source.select(share(blocks).alias("block"), every(chunks).alias("chunk"), "id", "kind", "vector",
                                   F.lit(None).cast("array<double>").alias("scores"))
        questions = anchors.select(every(blocks).alias("block"), share(chunks).alias("chunk"), "id", "kind", "vector", "scores")
        return candidates.union(questions).groupBy("block", "chunk").applyInArrow(
            _tile(answer), "anchor long, wanted double, other long, score double")

    def first(found: DataFrame, count: int, *by: str) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = source.where("anchor").drop("anchor").dropDuplicates(["id", "kind", "vector"])
    near = stored(first(held_against_all(anchors.withColumn("scores", F.expr("cast(array() as array<double>)")),
                                         _positives(positives)), positives, "anchor")
                  .select("anchor", F.col("other").alias("positive"), F.col("score").alias("wanted")), "positives")
    scores = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("wanted").alias("scores"))
    far = first(held_against_all(anchors.join(scores, "id"), _negatives(negatives, window)), negatives, "anchor", "wanted")
    return near.join(far, ["anchor", "wanted"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("negative_id"), F.col("wanted").alias("positive_score"), F.col("score").alias("negative_score"))
