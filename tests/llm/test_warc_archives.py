"""Archives that other programs wrote, and what a filter leaves unread.  The records are made up for the tests."""

from __future__ import annotations

import gzip
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import EqualTo

from orderflow.llm.warc import WarcReader, read_warc, write_warc


def record(kind, number, block, content="application/http;msgtype=response", **more):
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{number}>", **more, "Content-Type": content, "Content-Length": str(len(block))}
    return b"WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


RECORDS = [
    record("warcinfo", 1, b"software: made up\r\n", "application/warc-fields"),
    record("request", 2, b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"),
    record("response", 3, b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n<p>no length\r\n\r\n</p>"),
    record("response", 4, b"HTTP/1.1 200 OK\r\nContent-Length: 900\r\n\r\ncut short"),
    record("response", 5, b"HTTP/1.1 200 OK\r\nno end of headers"),
    record("response", 6, b"a.example. 1 IN A 1", "text/dns"),
    record("revisit", 7, b"HTTP/1.1 200 OK\r\n\r\n", **{"WARC-Refers-To": "<urn:3>"}),
    record("metadata", 8, b"", "text/plain"),
]
PAYLOADS = {1: b"software: made up\r\n", 2: b"", 3: b"<p>no length\r\n\r\n</p>", 4: b"cut short", 5: b"",
            6: b"a.example. 1 IN A 1", 7: None, 8: b""}


@pytest.mark.parametrize("packed", [lambda r: b"".join(r), lambda r: b"".join(map(gzip.compress, r)),
                                    lambda r: gzip.compress(b"".join(r))], ids=["plain", "gzip records", "gzip file"])
def test_records_of_other_programs_are_read(spark, tmp_path, packed):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes(packed(RECORDS))
    (tmp_path / "in" / "empty.warc").write_bytes(b"")
    rows = {int(r.record_id[5:-1]): r for r in read_warc(spark, str(tmp_path / "in")).collect()}
    assert {i: None if r.payload is None else bytes(r.payload) for i, r in rows.items()} == PAYLOADS
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: None if p is None else len(p) for i, p in PAYLOADS.items()}
    assert rows[7].refers_to == "<urn:3>"
    assert [r.record_id for r in read_warc(spark, str(tmp_path / "in")).where("record_type = 'metadata'").collect()] == ["<urn:8>"]


def test_a_file_of_another_kind_is_an_error(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(RECORDS[0] + b"something else\r\n")
    with pytest.raises(PySparkException, match="no WARC record"):
        read_warc(spark, str(tmp_path)).collect()


class Counted(io.BytesIO):
    """Counts the bytes that are read."""

    taken = 0

    def readinto(self, buffer):
        size = super().readinto(buffer)
        self.taken += size
        return size


def test_a_pushed_filter_skips_payloads():
    block = b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 1_000_000
    data = b"".join(record("response" if i == 3 else "resource", i, block) for i in range(10))
    reader = WarcReader({"path": "unused"})
    assert list(reader.pushFilters([EqualTo(("record_type",), "response"), EqualTo(("payload",), b"")])) == [EqualTo(("payload",), b"")]
    source = Counted(data)
    assert [r["record_id"] for r in reader._records(io.BufferedReader(source, 1 << 12))] == ["<urn:3>"]
    assert source.taken < 1_200_000 < len(data)


def test_no_pages_give_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).collect() == []
