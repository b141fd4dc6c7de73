"""Labels of texts such as toxicity, predicted one after another by a chain of linear models.

Each category has a logistic model over the counts of telling words or word
beginnings (as logarithms) and the probabilities of the categories before it.  While training, those
probabilities come from models that did not see the row (out-of-fold), so a
later model learns how far an earlier one can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.benchmark import APART
from orderflow.llm.blocks import pieces
from orderflow.llm.text import hash_spans, mix, split_words

#: Bounds of the training sample and of the model, whatever the size of the corpus.
TRAINING_ROWS, TELLING_WORDS, FOLDS, PENALTY = 8000, 200, 5, 1.0
ROWS_AT_ONCE = 500   # of the sample, while words are counted
BEGINNINGS = (4, 6, 7)   # bytes; they stand for words that take many endings


def marks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text each belongs to."""
    words = split_words(texts, APART, lower=True)
    found = [words.hashes()]
    for size in BEGINNINGS:
        found.append(mix(hash_spans(words.data, words.starts, np.minimum(words.ends, words.starts + size))))
    return np.concatenate(found), np.tile(words.owner(), len(found))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, penalty: float = PENALTY, steps: int = 25) -> np.ndarray:
    """Weights of a ridge-penalised logistic model, the last one its offset, by Newton's method."""
    rows = np.column_stack((rows, np.ones(len(rows))))
    weights, ridge = np.zeros(rows.shape[1]), np.full(rows.shape[1], penalty)
    for _ in range(steps):
        odds = _sigmoid(rows @ weights)
        slope = rows.T @ (odds - labels) + ridge * weights
        step = np.linalg.solve((rows * (odds * (1 - odds))[:, None]).T @ rows + np.diag(ridge), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _sigmoid(rows @ weights[:-1] + weights[-1])


@dataclass
class Chain:
    words: np.ndarray                        # sorted hashes of the telling words
    models: list[tuple[str, np.ndarray]]     # in the order of prediction

    def counts(self, texts: pa.Array) -> np.ndarray:
        out, top = np.zeros((len(texts), len(self.words))), np.uint64(48)
        if len(self.words):
            hashes, owner = marks(texts)
            maybe = np.zeros(1 << 16, bool)
            maybe[self.words >> top] = True
            hit = np.flatnonzero(maybe[hashes >> top])
            at = np.minimum(np.searchsorted(self.words, hashes[hit]), len(self.words) - 1)
            same = self.words[at] == hashes[hit]
            np.add.at(out, (owner[hit[same]], at[same]), 1)
        return np.log1p(out)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        rows, found = self.counts(texts), []
        for _, weights in self.models:
            found.append(predict(rows, weights))
            rows = np.column_stack((rows, found[-1]))
        return found


def fit_chain(labelled: DataFrame, categories: list[str], text: str = "text", row_id: str = "doc_id",
              most_rows: int = TRAINING_ROWS) -> Chain:
    """A chain over 0/1 ``categories`` in their order, trained on at most ``most_rows`` labelled rows.

    Rows with a null label are left out.  The telling words are those whose
    presence differs most between rows with and without some category.  For
    the out-of-fold probabilities they are chosen anew from the other folds.
    """
    kept = labelled.where(" and ".join(f"`{c}` is not null" for c in categories))

    def hashed(batches):
        for batch, _ in (x for whole in batches for x in pieces(whole, 0)):
            hashes, owner = marks(batch.column(0))
            order = np.argsort(owner, kind="stable")
            first = np.searchsorted(owner[order], np.arange(batch.num_rows + 1))
            sets = [np.unique(hashes[order[a:b]], return_counts=True) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes() for x, _ in sets], pa.binary()),
                 pa.array([n.astype(np.int32).tobytes() for _, n in sets], pa.binary()), *batch.columns[1:]],
                names=["words", "times", *categories])

    sample = (kept.orderBy(F.xxhash64(row_id), row_id).limit(most_rows)
              .select(text, *[F.col(c).cast("int") for c in categories])
              .mapInArrow(hashed, "words binary, times binary, " + ", ".join(f"`{c}` int" for c in categories)).collect())
    labels = np.array([r[2:] for r in sample], float).reshape(len(sample), len(categories))
    sets = [np.frombuffer(r[0], np.uint64) for r in sample]

    def flat(a: int, b: int) -> tuple[np.ndarray, ...]:
        """The words of some rows, their weights and the row of each."""
        times = np.concatenate([np.frombuffer(r[1], np.int32) for r in sample[a:b]])
        return (np.concatenate(sets[a:b]), np.log1p(times, dtype=np.float32),
                np.repeat(np.arange(a, a + len(sets[a:b])), [len(x) for x in sets[a:b]]))

    if not len(sample):
        return Chain(np.zeros(0, np.uint64), [(c, np.array([-20.0])) for c in categories])
    vocabulary, size = np.unique(np.concatenate(sets)), len(sets)

    def telling(used: np.ndarray) -> np.ndarray:
        """The telling words of the rows in ``used``."""
        with_ = np.zeros((len(categories), len(vocabulary)), np.float32)
        total = np.zeros(len(vocabulary), np.float32)
        for a in range(0, size, ROWS_AT_ONCE):
            place, weight, owner = flat(a, a + ROWS_AT_ONCE)
            place, weight, owner = (x[used[owner]] for x in (place, weight, owner))
            place = np.searchsorted(vocabulary, place)
            np.add.at(total, place, weight)
            for sums, column in zip(with_, labels.T):
                hit = column[owner] == 1
                np.add.at(sums, place[hit], weight[hit])
        score, rows = np.zeros(len(vocabulary), np.float32), used.sum()
        for sums, column in zip(with_, labels[used].T):
            gap = sums / max(1, column.sum()) - (total - sums) / max(1, rows - column.sum())
            score = np.maximum(score, np.abs(gap) / np.sqrt((total + 5) / rows))
        return np.sort(vocabulary[np.argsort(-score, kind="stable")[:TELLING_WORDS]])

    def counted(chosen: np.ndarray) -> np.ndarray:
        """How often each row has each of the words, as in ``Chain.counts``."""
        rows = np.zeros((size, len(chosen)))
        for a in range(0, size if len(chosen) else 0, ROWS_AT_ONCE):
            found, weight, owner = flat(a, a + ROWS_AT_ONCE)
            at = np.minimum(np.searchsorted(chosen, found), len(chosen) - 1)
            hit = chosen[at] == found
            rows[owner[hit], at[hit]] = weight[hit]
        return rows

    fold = np.arange(size) % FOLDS
    chosen = telling(np.ones(size, bool))
    rows, before = counted(chosen), np.zeros((size, 0))
    # Each fold is judged by words and models that know nothing of it.
    folds = [(fold == f, counted(telling(fold != f))) for f in range(FOLDS) if 0 < (fold == f).sum() < size]
    models = []
    for name, target in zip(categories, labels.T):
        models.append((name, fit_logistic(np.column_stack((rows, before)), target)))
        unseen = np.full(size, target.mean())
        for out, own in folds:
            own = np.column_stack((own, before))
            unseen[out] = predict(own[out], fit_logistic(own[~out], target[~out]))
        before = np.column_stack((before, unseen))
    return Chain(chosen, models)


def toxicity_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have both labels, ``quality`` and ``toxic``; of several labels for a document the largest counts."""
    known = labels.where("quality is not null and toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def toxicity(docs: DataFrame, chain: Chain, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, a probability for each category) for every row; null texts count as empty."""
    names = [name for name, _ in chain.models]
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text])

    def apply(batches):
        for batch in batches:
            for part, _ in pieces(batch, 1):
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(p) for p in chain(part.column(1)))],
                                                 names=["doc_id", *names])

    return rows.mapInArrow(apply, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                           + ", ".join(f"`{n}` double" for n in names))
