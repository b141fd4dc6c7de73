"""The jobs and the pipeline over small tables against plain versions.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from orderflow.llm import jobs
from orderflow.llm.bpe import WORD_LIST

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string"
digest = lambda text: hashlib.sha256(text.encode()).hexdigest()


def prose(rng, count):
    return " ".join("".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 0 to 29, then one of each kind that a stage changes or drops."""
    rng, path = random.Random(6), str(tmp_path_factory.mktemp("tables"))
    clean = [prose(rng, 80) + "\n" + prose(rng, 60) for _ in range(30)]
    passage = prose(rng, 30)
    texts = {**dict(enumerate(clean)), 40: "same words here " * 60, 41: None, 42: "", 43: "T⃒̈ Ǆ İx",
             50: clean[3].split("\n")[0] + "\n" + prose(rng, 70), 51: clean[5].replace("\n", " \n ") + " more",
             60: prose(rng, 50) + " " + passage + " " + prose(rng, 50), 61: prose(rng, 90) + " why not"}
    rows = [(i, t, "en", "s", len(t or ""), "mine", "too") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, "Why?"), (3, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, texts


def test_token_digests(spark, folder):
    path, texts = folder
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_LIST))
    for row in jobs.document_tokens(spark, path).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert tuple(row) == (row.doc_id, len(ids), digest(" ".join(map(str, ids))),
                              digest(tokenizer.decode(ids, skip_special_tokens=False)))


def test_repeat_digests(spark, folder):
    path, texts = folder
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at:at + 13]), i)
    rows = {r.doc_id: r for r in jobs.document_repeats(spark, path).collect()}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - 12) if first[tuple(own[at:at + 13])] < i for k in range(13)}
        left = " ".join(w for at, w in enumerate(own) if at not in gone)
        assert tuple(rows[i])[:4] == (i, len(own), len(gone), digest(left))
    assert rows[50].n_removed > 50


def test_quality_and_near_copy_columns(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in jobs.document_quality(spark, path).collect()}
    assert {i for i, r in rows.items() if not r.kept} == {40, 41, 42, 43}
    assert all(r.n_words == len(WORD.findall(texts[i] or "")) for i, r in rows.items())
    prints = {r.doc_id: r for r in jobs.document_near_copies(spark, path).collect()}
    assert prints[41].fingerprint == prints[42].fingerprint == "0" * 16 and prints[42].component_id == prints[41].component_id
    assert prints.keys() == texts.keys()


def test_each_stage_of_the_pipeline(spark, folder):
    path, texts = folder
    docs, seen = spark.read.parquet(f"{path}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, path).cache()
        seen[name] = {r.doc_id: r for r in docs.collect()}
        if name != "tokens":
            assert docs.columns == columns
            assert {(r.n_words, r.kept) for r in seen[name].values()} == {("mine", "too")}
    clean = {*range(30), 61}
    assert seen["quality rules"].keys() == texts.keys() - {40, 41, 42, 43}
    lines = seen["line dedup"]
    assert lines.keys() == seen["quality rules"].keys() - {51}  # whose two lines both repeat earlier ones
    assert lines[50].text == texts[50].split("\n")[1] and lines[50].n_chars == len(lines[50].text)
    assert all(lines[i].text == texts[i] for i in clean)
    assert seen["near-copy dedup"].keys() == lines.keys()
    assert seen["benchmark decontamination"].keys() == lines.keys() - {60}
    assert clean <= seen["tokens"].keys() and all(r.tokens for r in seen["tokens"].values())


def test_near_copies_leave_one_document(spark, folder):
    docs = spark.createDataFrame([(i, text, i) for i, text in [(4, "a b c d e f"), (2, "A b  c d e f"), (9, None), (7, " "), (5, "else")]],
                                 "doc_id long, text string, print long")
    left = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder[0]).collect()
    assert sorted((r.doc_id, r.print) for r in left) == [(2, 2), (5, 5), (7, 7)]


def test_an_empty_corpus_passes_through(spark, folder, tmp_path):
    spark.read.parquet(f"{folder[0]}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder[0]}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
