"""Corpus operators against plain versions of their rules.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from orderflow.llm import html_text, toxicity as tox
from orderflow.llm.benchmark import Items, benchmark_passages
from orderflow.llm.bpe import WORD_LIST, decode, encode
from orderflow.llm.licenses import license_notices
from orderflow.llm.lines import unrepeated_lines
from orderflow.llm.quality import quality_rules
from orderflow.llm.repeats import repeated_passages
from orderflow.llm.simhash import covering_masks, near_duplicates, near_links
from orderflow.llm.warc import read_warc, write_warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_texts(seed=3, count=60):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    line = lambda a, b: " ".join(rng.choice(words) for _ in range(rng.randint(a, b)))
    shared = [line(20, 40) for _ in range(4)]
    texts = ["\n".join(rng.choice(shared) if rng.random() < 0.3 else line(1, 30) for _ in range(rng.randint(1, 8)))
             for _ in range(count)]
    for i in range(0, count, 5):  # near copies: a word replaced
        copy = texts[i].split(" ")
        copy[len(copy) // 2] = "Changed"
        texts.append(" ".join(copy))
    return [*texts, None, "", " \t\n", "a", "x" * 70_000 + " end", texts[0], "\n\n" + shared[0] + "\r\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_quality_figures(docs, texts):
    rows = quality_rules(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = Counter(x for x in text.split("\n") if WORD.search(x))
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.n_dup_lines == sum(lines.values()) - len(lines)
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert not (r.base_failed and r.kept)


def test_tokens_equal_the_tokenizer_and_decode_back(spark, docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_LIST))
    odd = ["J̌ H̱x ÅB", "<|startoftext|> Hi<|ENDOFTEXT|>it's", "a\x0bb\x85c\xa0d", "DON'T. Wait...what?! 1,2", None]
    for rows in (docs.drop("n_words"), spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")):
        known = {r.doc_id: r.text for r in rows.collect()}
        for r in decode(encode(rows)).collect():
            ids = tokenizer.encode(known[r.doc_id] or "", add_special_tokens=False).ids
            assert (r.tokens, r.decoded) == (ids, tokenizer.decode(ids, skip_special_tokens=False))


def test_repeated_passages(docs, texts):
    words, first = {i: WORD.findall(t or "") for i, t in texts.items()}, {}
    for i in sorted(words):
        for j in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][j:j + 13]), i)
    for r in repeated_passages(docs).collect():
        own = words[r.doc_id]
        gone = {k for j in range(len(own) - 12) if first[tuple(own[j:j + 13])] < r.doc_id for k in range(j, j + 13)}
        assert r.kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert r.n_removed == len(gone) == sum(x.n_words for x in r.repeats)


def check_lines(docs, texts):
    got, seen = {r.doc_id: r for r in unrepeated_lines(docs).collect()}, []
    for i in sorted(texts):
        kept = []
        for line in (texts[i] or "").split("\n"):
            own = set(WORD.findall(lower(line)))
            if not own or not any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for s in seen):
                kept.append(line)
            if own:
                seen.append(own)
        assert got[i].text == (None if texts[i] is None else "\n".join(kept))
    return sum(r.n_removed for r in got.values())


def test_repeated_lines(docs, texts):
    assert check_lines(docs, texts)


def test_long_lines_with_edits_on_both_sides_of_the_threshold(spark):
    rng, texts = random.Random(11), {}
    words = [f"w{i}" for i in range(3000)]
    for base in range(40):
        line = [words[int(len(words) * rng.random() ** 3)] for _ in range(rng.randint(5, 400))]
        for _ in range(6):
            copy, share = list(line), rng.uniform(0, 0.16)
            for at in rng.sample(range(len(copy)), int(share * len(copy))):
                copy[at] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    removed = check_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7), texts)
    assert 60 < removed < 200


def test_near_copies_have_all_links(docs, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        n = min(4, len(words))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + n]), 42) for j in range(len(words) - n + 1)] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    for r in near_duplicates(docs).collect():
        assert (r.print % (1 << 64), r.component) == (prints[r.doc_id], group[r.doc_id])


def test_masks_cover_every_small_difference():
    rng, masks = random.Random(1), covering_masks(4)
    for _ in range(2000):
        differing = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & differing for m in masks)


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 60
    pages = [(1, "http://a/1", big), (2, None, big), (3, "http://a/\n3", "small"), (4, "u", "small"), (5, "u", None)]
    path = str(tmp_path / "archives")
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in read_warc(spark, path).collect()}
    assert len(rows) == 5
    assert rows["<urn:page:1>"].refers_to == "<urn:page:2>" and rows["<urn:page:1>"].payload_bytes == len(big.encode())
    assert bytes(rows["<urn:page:2>"].payload).decode() == big
    assert rows["<urn:page:3>"].payload_digest == "sha1:" + hashlib.sha1(b"small").hexdigest()
    assert bytes(rows["<urn:page:5>"].payload) == b""
    assert read_warc(spark, path).where("record_type = 'revisit'").count() == 1


def test_license_notices(spark):
    rows = [(1, "Code. Licensed under the Apache License, Version 2.0."), (2, "CC-BY cc by"), (3, None), (4, "mit licenses"),
            (5, "This work is licensed under the GNU General Public License, version 3. " * 2)]
    got = {r.doc_id: r for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].labels, got[1].n_base, got[1].first_word) == ("apache,apache-2.0", 1, 4)
    assert (got[2].base_labels, got[2].n_base, got[2].first_word, got[2].last_word) == ("cc-by", 2, 0, 2)
    assert (got[3].n_words, got[3].labels, got[3].first_word, got[3].score) == (0, "", None, 0.0)
    assert (got[4].labels, got[5].labels, got[5].n_base) == ("", "gpl,gpl-3.0", 2)


def test_edited_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 50)))) for i in range(80)]
    texts = []
    for _, item in items:
        words = item.split()
        for _ in range(len(words) // 7):
            words[rng.randrange(len(words))] = "other"
        texts.append(f"{word()} {word()}. {' '.join(words)}! {word()}")
    found = {(row, item) for row, item, *_ in Items(items).matches(pa.array(texts))}
    assert found <= {(i, i) for i in range(80)} and len(found) >= 76
    docs = spark.createDataFrame([(1, items[0][1].upper()), (2, "clean " * 50), (3, None)], "doc_id long, text string")
    bench = spark.createDataFrame([*items, (99, None)], "item_id long, text string")
    assert [tuple(r) for r in benchmark_passages(docs, bench).collect()] == [(1, 0, 0, len(items[0][1].split()), 0)]
    assert benchmark_passages(docs, bench.limit(0)).count() == 0


def test_page_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><div class=ad>Buy</div>"
            "<article><h1>Head &amp; line</h1><p>One<b>two</b> three.<br>four<p>Five six seven.</p><script>x</script></article>"
            "<section class=comments><p>I disagree</p></section><footer>Imprint</footer></body></html>")
    rows = [(1, page), (2, None), (3, ""), (4, "<<<p")]
    got = {r.i: r.text for r in html_text.page_texts(spark.createDataFrame(rows, "i int, html string")).collect()}
    assert got[1] == "Head & line Onetwo three. four Five six seven." and got[2] == got[3] == ""
    rows, labels = html_text.training_nodes(100, seed=77)
    odds = html_text.article_odds(rows, html_text._arrays(html_text.trained_trees()))
    assert np.mean((odds > 0) == (labels == 1)) > 0.97


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    chain = tox.fit_chain(tox.toxicity_labels(docs, labels.where("doc_id % 4 <> 0")), ["quality", "toxic"])
    known = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    rows = tox.toxicity(docs, chain).join(known.select("doc_id", "toxic").withColumnRenamed("toxic", "label"), "doc_id").collect()
    assert np.mean([(r.toxic >= 0.5) == (r.label == 1) for r in rows]) > 0.93


def test_empty_tables(docs):
    none = docs.limit(0)
    for rows in (quality_rules(none), encode(none), repeated_passages(none), unrepeated_lines(none), near_duplicates(none),
                 license_notices(none)):
        assert rows.count() == 0


def test_near_links_do_not_broadcast_the_tables_of_a_small_file(spark, tmp_path, capsys):
    spark.range(2000).select(F.xxhash64("id").alias("print"), F.col("id").alias("node")).write.parquet(str(tmp_path / "nodes"))
    near_links(spark.read.parquet(str(tmp_path / "nodes"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
