"""Long, short and unspaced benchmark items.  Items and texts are made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from orderflow.llm.benchmark import TARGET_RECALL, Items


@pytest.mark.parametrize("kind", ["replaced", "inserted", "deleted"])
@pytest.mark.parametrize("size", [30, 50, 100, 200])
def test_passages_with_all_allowed_edits_reach_the_target_recall(kind, size):
    rng = random.Random(size)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    items = [(i, [word() for _ in range(size)]) for i in range(200)]
    texts = []
    for _, item in items:
        words = list(item)
        for at in sorted(rng.sample(range(size), size // 5), reverse=True):
            words[at:at + 1] = {"replaced": [word()], "inserted": [word(), words[at]], "deleted": []}[kind]
        texts.append(" ".join([word() for _ in range(30)] + words + [word() for _ in range(30)]))
    found = {(row, item) for row, item, *_ in Items([(i, " ".join(x)) for i, x in items]).matches(pa.array(texts))}
    assert found <= {(i, i) for i in range(200)} and len(found) >= (TARGET_RECALL - 0.01) * 200


def test_short_items_are_found_word_for_word():
    items = Items([(1, "Who wrote Hamlet?"), (2, "Why?"), (3, "..."), (4, "Name the capital of France")])
    assert sorted(items.matches(pa.array(["So: who wrote hamlet", "who wrote", "name the capital of Spain", "Why not"]))) == [
        (0, 1, 1, 3, 0), (3, 2, 0, 1, 0)]


def test_scripts_without_spaces_are_cut_into_characters():
    items = Items([(1, "水在标准大气压下的沸点是多少摄氏度？"), (2, "日本の首都は？")])
    texts = ["问题：水在标准大气压下的沸点为多少摄氏度。答案", "Q1日本の首都は、東京です", "日本の首相は"]
    assert sorted(items.matches(pa.array(texts))) == [(0, 1, 2, 17, 1), (1, 2, 1, 6, 0)]
