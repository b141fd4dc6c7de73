"""Training labels come from the labels table alone.  The texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from orderflow.llm import toxicity as tox
from orderflow.llm.toxicity import toxicity_labels


def test_labels_do_not_depend_on_the_words_of_a_text(spark):
    docs = spark.createDataFrame([(1, "stupid trash"), (2, "otro texto"), (3, "no label")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 1)], "doc_id long, quality int, toxic int")
    rows = toxicity_labels(docs, labels)
    assert rows.columns == ["doc_id", "text", "quality", "toxic"]
    assert sorted((r.doc_id, r.quality, r.toxic) for r in rows.collect()) == [(1, 1, 1), (2, 0, 1)]


def test_labels_without_meaning_are_not_trusted_by_the_next_model(spark, monkeypatch):
    """With random labels, probabilities of rows that were not seen say nothing; those of seen rows would."""
    rng, seen = random.Random(5), []
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(30)), rng.randrange(2)) for i in range(300)]
    fit = tox.fit_logistic
    monkeypatch.setattr(tox, "fit_logistic", lambda x, y, *a: (seen.append((x, y)), fit(x, y, *a))[1])
    df = spark.createDataFrame([(i, t, y, y) for i, t, y in rows], "doc_id long, text string, first int, second int")
    tox.fit_chain(df, ["first", "second"])
    last = next(x for x, y in seen if len(y) == len(rows) and x.shape[1] > seen[0][0].shape[1])
    target = next(y for x, y in seen if x is last)
    assert abs(np.corrcoef(last[:, -1], target)[0, 1]) < 0.25


def test_one_labelled_row_gives_a_chain(spark):
    chain = tox.fit_chain(spark.createDataFrame([(1, "a b", 1)], "doc_id long, text string, toxic int"), ["toxic"])
    assert len(chain.models) == 1 and np.isfinite(chain.models[0][1]).all()
