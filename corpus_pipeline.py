"""From raw documents to tokens: reject poor texts, remove repeats and benchmark leaks, encode.

``run`` applies the stages in order, each written to the shared work folder
before the next one reads it.  Every stage takes (spark, docs, tables_dir) and
all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.benchmark import benchmark_passages
from orderflow.llm.blocks import stored
from orderflow.llm.bpe import encode
from orderflow.llm.lines import unrepeated_lines
from orderflow.llm.quality import quality_rules
from orderflow.llm.simhash import near_duplicates


TOKEN_BLOCK_BYTES = 2 << 20  # of text; half the usual, as workers still hold memory of earlier stages
LEAST_LEAKED_WORDS = 8  # a shorter benchmark passage says nothing about the document it stands in


def _set_apart(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The columns under names that no operator uses for its own results, and these names."""
    names = {c: f"_in_{c}" for c in docs.columns}
    return docs.withColumnsRenamed(names), names


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the repetition rules; those with a null or blank text do not."""
    rows, names = _set_apart(docs)
    return quality_rules(rows, text=names["text"]).where("kept").select(*[F.col(n).alias(c) for c, n in names.items()])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines of earlier ones; one that has no words left goes.

    ``n_chars`` is counted anew.  Null texts stay; documents that share an id
    take lines from each other in the order the operator states.
    """
    rows, names = _set_apart(docs)
    text = F.col(names["text"])
    lines = unrepeated_lines(rows, names["doc_id"], names["text"]).where(
        (F.col("n_removed") == 0) | text.rlike(r"[^\x20\x09-\x0D]"))
    return lines.select(*[(F.char_length(text).cast("long") if c == "n_chars" else F.col(n)).alias(c) for c, n in names.items()])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies.

    Rows that share that id all stay, and so do rows without an id.
    """
    groups = near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component").select("doc_id").distinct(), "doc_id", "left_anti").select(
        *docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage of ``LEAST_LEAKED_WORDS`` words or more; null texts hold none."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    leaks = benchmark_passages(docs, items).where(F.col("n_words") >= LEAST_LEAKED_WORDS)
    leaks = stored(leaks.select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's token ids in place of its text; none for a null text."""
    return encode(docs, block_bytes=TOKEN_BLOCK_BYTES)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
