"""Articles on pages that don't say where their article is.  All pages are made up for the tests."""

from __future__ import annotations

import pytest

from orderflow.llm.html_text import page_texts

SENTENCE = "The river rose again last night, and the ferry stayed on the far bank until the morning."
PARAGRAPHS = "".join(f"<p>{SENTENCE}</p>" for _ in range(4))
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/a>Boats</a></li><li><a href=/b>Times</a></li></ul>"
ARTICLE = " ".join(["The ferry", *[SENTENCE] * 4])
LAYOUTS = {
    "plain div": f"<div class=k7><h1>The ferry</h1>{PARAGRAPHS}</div>",
    "nested divs": f"<div class=x><div><div id=zz><h1>The ferry</h1>{PARAGRAPHS}</div></div></div>",
    "in the body": f"<h1>The ferry</h1>{PARAGRAPHS}",
    "after a menu": f"<nav>{MENU}</nav><h1>The ferry</h1>{PARAGRAPHS}<footer>Ferry Company</footer>",
    "plain menu": f"<div class=q1>{MENU}</div><div class=q2><h1>The ferry</h1>{PARAGRAPHS}</div>",
    "table": f"<table><tr><td>{MENU}</td><td><h1>The ferry</h1>{PARAGRAPHS}</td></tr></table>",
    "form around the page": f"<form action=/ id=f1><div class=q>{MENU}</div><div class=w><h1>The ferry</h1>{PARAGRAPHS}</div></form>",
    "footer inside": f"<article><h1>The ferry</h1>{PARAGRAPHS}<footer>Share this</footer></article>",
    "menu inside": f"<div class=k7><nav>{MENU}</nav><h1>The ferry</h1>{PARAGRAPHS}</div>",
    "comments below": f"<div class=k7><h1>The ferry</h1>{PARAGRAPHS}</div><div class=comments><p>I was there and saw it all.</p></div>",
}


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(name, f"<html><head><title>t</title></head><body>{page}</body></html>") for name, page in LAYOUTS.items()]
    rows += [("long", f"<body><div class=k7>{'<p>' + SENTENCE + '</p>'}{PARAGRAPHS * 10}</div></body>")]
    return {r.name: r.text for r in page_texts(spark.createDataFrame(rows, "name string, html string")).collect()}


@pytest.mark.parametrize("name", LAYOUTS)
def test_the_article_is_found(texts, name):
    assert texts[name] == ARTICLE


def test_a_long_article_in_a_plain_div_is_whole(texts):
    assert texts["long"] == " ".join([SENTENCE] * 41)


def test_no_pages(spark):
    assert page_texts(spark.createDataFrame([], "page_id long, html string")).collect() == []
