"""The conversation trie against a plain dictionary of prefixes.  All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from orderflow.llm.conversations import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, name string"


def made_conversations(seed=5):
    """Conversations that share beginnings: copies, long ones, one cut short, null and empty turns."""
    rng = random.Random(seed)
    line = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["hé", "no", "", None, "yes " * rng.randint(1, 4)]))
    made = {}
    for i in range(120):
        base = made[rng.randrange(i)] if i and rng.random() < 0.7 else []
        made[i] = base[:rng.randint(0, len(base))] + [line() for _ in range(rng.randint(1, 5))]
    long = [("user", str(i % 7)) for i in range(150)]
    made |= {200: long, 201: long, 202: long[:64], 203: long[:65] + [("user", "end")], 204: long[:128], 205: long + [("user", "more")]}
    return made | {c: long[:3] for c in range(300, 420)}


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((conv, depth == len(turns)))
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, out = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        found = members[prefix]
        leaves[prefix] = sum(leaves[c] for c in children[prefix]) or 1
        own = (len(found) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        saved[prefix] = own + sum(saved[c] for c in children[prefix])
        ends = ",".join(str(c) for c in sorted(c for c, end in found if end))
        parent = min(c for c, _ in members[prefix[:-1]]) if prefix else None
        out.append((min(c for c, _ in found), len(prefix), parent, len(found), len(children[prefix]), leaves[prefix],
                    saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("partitions", ["1", "8", "40"])
def test_trie_matches_plain_prefixes(spark, partitions):
    made = made_conversations()
    rows = [(conv, i, role, text, "mine", None) for conv, turns in made.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    rows += [(None, 0, "user", "nobody's", "", "")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    silent = spark.createDataFrame([(900,), (3,), (None,), (901,), (901,)], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = conversation_trie(turns, silent).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert in_order(got) == in_order(plain_trie(made | {900: [], 901: []}))


def test_null_turn_numbers_come_first(spark):
    rows = [(1, 0, "user", "second"), (1, None, "user", "first"), (2, 5, "user", "first")]
    got = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert in_order(got) == in_order(plain_trie({1: [("user", "first"), ("user", "second")], 2: [("user", "first")]}))


def test_no_turns_give_no_nodes_and_silent_conversations_the_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    silent = spark.createDataFrame([(4,), (2,)], "conv_id long")
    assert in_order(conversation_trie(none, silent).collect()) == in_order(plain_trie({4: [], 2: []}))
