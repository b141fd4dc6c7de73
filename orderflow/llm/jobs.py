"""Corpus jobs over a folder of tables; each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.benchmark import benchmark_passages
from orderflow.llm.bpe import decode, encode
from orderflow.llm.html_text import page_texts
from orderflow.llm.licenses import license_notices
from orderflow.llm.lines import unrepeated_lines
from orderflow.llm.quality import quality_rules
from orderflow.llm.repeats import repeated_passages
from orderflow.llm.simhash import near_duplicates
from orderflow.llm.toxicity import fit_chain, toxicity, toxicity_labels
from orderflow.llm.vectors import near_vectors
from orderflow.llm.warc import read_warc, write_warc
from orderflow.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition figures and the keep-or-reject verdict of every document."""
    found = quality_rules(_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "dup_line_share", "dup_run_share")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document already holds, as digests."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                          F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text they decode to."""
    tokens = encode(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return decode(tokens).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back: its payload's size and digest, and what it revisits."""
    path = work_dir(spark, "archives")
    write_warc(_table(spark, tables_dir, "pages"), path)
    number = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).cast("long")
    return read_warc(spark, path).select(
        number("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_bytes").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.substring("payload_digest", 6, 40)).alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document: where they stand, their labels and a score."""
    return license_notices(_table(spark, tables_dir, "documents"))


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = page_texts(_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that stands in a document, with its place and its distance from the item."""
    return benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, as counts and a digest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return unrepeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is toxic, with the probabilities that it is and that it is of good quality."""
    docs = _table(spark, tables_dir, "documents")
    chain = fit_chain(toxicity_labels(docs, _table(spark, tables_dir, "labels")), ["quality", "toxic"])
    return toxicity(docs, chain).select("doc_id", (F.col("toxic") >= 0.5).alias("toxic"),
                                        F.col("toxic").alias("p_toxic"), F.col("quality").alias("p_quality"))


def vector_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's links to near copies of the same label, and the group they form."""
    return near_vectors(_table(spark, tables_dir, "embeddings"))
