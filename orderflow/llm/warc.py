"""WARC archives: written by Spark as text, read through a Python data source.

A payload that several pages share is stored once; the others become revisit
records that name it.  The reader plans one partition per group of files,
takes predicates on record headers, reads the headers first and seeks over
the blocks of records that nobody asked for.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

from orderflow.llm.blocks import stored

LEAST_SHARED = 1000
PARTITION_BYTES, BATCH_BYTES = 64 << 20, 4 << 20
RECORDS_PER_FILE = 50_000
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
END = "\r\n"
GZIP = b"\x1f\x8b"


def write_warc(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
               date: str = "1970-01-01T00:00:00Z", least_shared: int = LEAST_SHARED) -> None:
    """One record per row with an id; ``html`` in UTF-8 is the payload, null an empty one.

    Of equal payloads of at least ``least_shared`` bytes the one with the
    largest id is a response and the others revisit it.  Rows that share an id
    share its record name; control characters in a URL are dropped.
    """
    rows = pages.where(pages[page_id].isNotNull()).select(
        pages[page_id].cast("long").alias("id"), F.regexp_replace(url, "[\\x00-\\x20]", "").alias("url"),
        F.coalesce(html, F.lit("")).alias("payload"))
    rows = rows.withColumns({"digest": F.sha1(F.col("payload").cast("binary")), "size": F.octet_length("payload")})
    large = rows.where(F.col("size") >= least_shared).select("id", "digest")
    shared = large.groupBy("digest").agg(F.max("id").alias("original"), F.min("id").alias("least")).where(
        "least < original").drop("least")
    revisits = stored(large.join(shared, "digest").where("id < original").select("id", "digest", "original").distinct(),
                      "revisits")
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
                    field("Content-Length", F.col("size").cast("string")), F.lit(END))
    first = F.col("original").isNull()
    block = F.when(first, F.concat(http, F.col("payload"))).otherwise(http)
    record = F.concat(
        F.lit(f"WARC/1.1{END}"), field("WARC-Type", F.when(first, "response").otherwise("revisit")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("id").cast("string"), F.lit(">"))),
        field("WARC-Date", F.lit(date)), F.coalesce(field("WARC-Target-URI", F.col("url")), F.lit("")),
        F.coalesce(F.concat(
            field("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">"))),
            F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{END}")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit(f"Content-Type: application/http;msgtype=response{END}"),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit(END), block)
    (rows.join(revisits, ["id", "digest"], "left").select(record.alias("value")).write
     .option("lineSep", END * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


def _system(path: str):
    """The filesystem of a path, and the path within it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class WarcReader(DataSourceReader):
    """Options: ``path``, and ``payload`` (``false`` leaves payloads unread)."""

    def __init__(self, options):
        self.path = options["path"]
        self.payload = str(options.get("payload", "true")).lower() != "false"
        self.wanted: list[tuple[str, str, tuple]] = []

    def pushFilters(self, filters):
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(f, EqualTo | In | StringStartsWith):
                values = tuple(f.value) if isinstance(f, In) else (f.value,)
                self.wanted.append((name, "prefix" if isinstance(f, StringStartsWith) else "in", values))
            else:
                yield f

    def partitions(self):
        from pyarrow import fs

        system, path = _system(self.path)
        groups, size = [[]], 0
        for info in sorted(system.get_file_info(fs.FileSelector(path, recursive=True)), key=lambda x: x.path):
            if info.type == fs.FileType.File and info.size and info.base_name[0] not in "._":
                if size + info.size > PARTITION_BYTES and groups[-1]:
                    groups.append([])
                    size = 0
                groups[-1].append(info.path)
                size += info.size
        return [Files(g) for g in groups]

    def _passes(self, row: dict) -> bool:
        return all(row[name] is not None and (row[name].startswith(values[0]) if how == "prefix"
                                              else row[name] in values) for name, how, values in self.wanted)

    def _records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        while (line := stream.readline()):
            if not line.strip():
                continue
            headers = read_headers(stream) if line.startswith(b"WARC/") else {}
            if "content-length" not in headers:
                raise ValueError(f"no WARC record where one should start: {line[:60]!r}")
            length = int(headers["content-length"])
            row = {name: headers.get(header) for name, header in HEADERS.items()}
            if not self._passes(row):
                stream.seek(length, io.SEEK_CUR)
                continue
            stop = stream.tell() + length
            http = read_headers(stream, stop) if headers.get("content-type", "").startswith("application/http") else {}
            left, stated = stop - stream.tell(), http.get("content-length", "")
            revisit = row["record_type"] == "revisit"  # its payload is in another record
            row["payload_bytes"] = left if not revisit else int(stated) if stated.isdecimal() else None
            row["payload"] = stream.read(left) if self.payload and not revisit else None
            stream.seek(stop)
            yield row

    def read(self, partition):
        schema = pa.schema([(n, pa.string()) for n in HEADERS] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])
        system, rows, size = _system(self.path)[0], [], 0
        for path in partition.paths:
            with system.open_input_file(path) as file:
                stream = io.BufferedReader(file, 1 << 16)
                for row in self._records(gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == GZIP else stream):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_headers(stream: io.BufferedIOBase, stop: int | None = None) -> dict[str, str]:
    """Header fields up to the empty line or ``stop``, by lower-case name; a line without a colon is skipped."""
    out = {}
    while (line := stream.readline(-1 if stop is None else stop - stream.tell())) not in (b"\r\n", b"\n", b""):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            out[name.strip().lower()] = value.strip()
    return out


class WarcSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema: StructType):
        return WarcReader(self.options)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records below ``path``, plain or gzipped; filters on header columns are applied before a payload is read.

    Records of all types are returned.  The payload of an HTTP record is what
    follows its HTTP header, as stored; other records are payload as a whole.
    A revisit has none, and its size is the one stated, if any.  A file that
    isn't a sequence of WARC records fails the read.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
