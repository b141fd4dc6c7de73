"""Archives of pages whose ids repeat.  The pages are made up for the test."""

from __future__ import annotations

from orderflow.llm.warc import read_warc, write_warc


def test_a_repeated_id_keeps_each_payload(spark, tmp_path):
    one, two, own = ("<p>one</p>" * 200, "<p>two</p>" * 200, "<p>own</p>" * 200)
    pages = [(1, "u", one), (1, "u", two), (1, "u", own), (2, "u", one), (3, "u", two)]
    path = str(tmp_path / "archives")
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = read_warc(spark, path).collect()
    assert sorted(bytes(r.payload).decode() for r in rows if r.payload) == sorted([one, two, own])
    assert sorted((r.record_id, r.refers_to) for r in rows if r.record_type == "revisit") == [
        ("<urn:page:1>", "<urn:page:2>"), ("<urn:page:1>", "<urn:page:3>")]
