"""Near vectors and hard negatives against all pairs.  All vectors here are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderflow.llm import vectors
from orderflow.llm.negatives import hard_negatives
from orderflow.llm.vectors import near_vectors, table_shape

SCHEMA = "vec_id long, embedding array<double>, label int, n_links string, kind string"
ODD = [(900, None, 1), (901, [0.0] * 8, 1), (902, [math.nan] + [1.0] * 7, 1), (903, [math.inf] + [1.0] * 7, 1),
       (904, [None] + [1.0] * 7, 1), (905, [1.0] * 8, None), (906, [], 1), (907, [1.0] * 3, 1), (908, [1e200] * 8, 1),
       (909, [1e-200] * 8, 1)]


def made_vectors(whole=False, seed=2):
    """Groups of near and exact copies among strangers, over three labels."""
    rng, rows = np.random.default_rng(seed), []
    for group in range(40):
        centre = rng.standard_normal(8)
        for _ in range(int(rng.integers(1, 9))):
            near = centre + rng.standard_normal(8) * rng.choice([0.0, 0.05, 0.12])
            value = np.floor(near * 20) if whole else near * rng.uniform(0.5, 2)
            rows.append((len(rows) * 3 % 701, value.tolist(), group % 3))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(*row, "mine", None) for row in rows], SCHEMA).repartition(3)


def plain_links(rows, cosine):
    unit = {i: np.array(v) / np.abs(v).max() for i, v, label in rows
            if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    label = {i: (kind, len(v or [])) for i, v, kind in rows}
    return {i: [j for j in unit if j != i and i in unit and label[i] == label[j] and unit[i] @ unit[j] >= cosine]
            for i, _, _ in rows}


@pytest.mark.parametrize("tile", [vectors.TILE, 3])
def test_near_vectors_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    rows = made_vectors() + ODD
    got = {r.vec_id: r for r in near_vectors(frame(spark, rows), recall=1 - 1e-9).collect()}
    links = plain_links(rows, 0.98)
    assert len(got) == len(rows) and sum(map(len, links.values())) > 100
    part = {i: i for i in links}
    for _ in links:
        part = {i: min([part[i], *(part[j] for j in links[i])]) for i in links}
    for i in links:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(links[i]), part[i], part[i] == i)
    assert got[908].component_id == got[909].component_id == 908


def test_recall_of_pairs_at_the_limit(spark):
    """Pairs exactly at the limit are found at the stated rate, here among 2,000 of them."""
    rng, rows = np.random.default_rng(8), []
    for i in range(2000):
        a, b = np.linalg.qr(rng.standard_normal((32, 2)))[0].T
        rows += [(2 * i, a.tolist(), 1), (2 * i + 1, (0.9801 * a + math.sqrt(1 - 0.9801 ** 2) * b).tolist(), 1)]
    found = near_vectors(frame(spark, rows), recall=0.95).where("n_links > 0").count() / len(rows)
    assert 0.93 < found < 1


def test_more_vectors_need_more_tables():
    assert table_shape(0) <= table_shape(10_000) < table_shape(10 ** 9)
    assert table_shape(10 ** 9)[0] < 200


def test_equal_and_repeated_vectors(spark):
    rows = [(i, [1.0, 2.0], 0) for i in range(50)] + [(7, [1.0, 2.0], 0), (None, [1.0, 2.0], 0), (60, [1.0, 2.0], 1)]
    got = near_vectors(frame(spark, rows)).collect()
    assert len(got) == 53
    assert {r.n_links for r in got if r.vec_id != 60} == {51} and {r.component_id for r in got} == {0, 60}


def test_no_vectors(spark):
    assert near_vectors(frame(spark, [])).collect() == []
    assert hard_negatives(frame(spark, []), F.col("vec_id") == 1).collect() == []


def plain_negatives(rows, anchors, positives, negatives, window):
    rows = [(i, np.array(v), k) for i, v, k in rows if v and k is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, vector, label in rows:
        if anchor not in anchors:
            continue
        ranked = sorted((-(vector @ v), i, k) for i, v, k in rows if len(v) == len(vector) and i != anchor)
        for wanted, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and window[0] * -wanted <= 100 * -r[0] <= window[1] * -wanted]
            out += [(anchor, positive, n + 1, i, -wanted, -score) for n, (score, i, _) in enumerate(fits[:negatives])]
    return out


@pytest.mark.parametrize("count", [(5, 3), (1, 1), (200, 50)])
def test_hard_negatives_match_all_pairs(spark, count):
    rows = made_vectors(whole=True) + ODD[:7] + [(907, [1.0] * 3, 1)]
    anchors = [i for i, _, _ in rows if i % 5 == 0]
    got = hard_negatives(frame(spark, rows), F.col("vec_id") % 5 == 0, positives=count[0], negatives=count[1]).collect()
    want = plain_negatives(rows, anchors, *count, (50, 95))
    assert want and sorted(map(tuple, got)) == sorted(want)
