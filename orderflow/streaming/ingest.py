"""Landing folder to typed table, exactly once.

The folder is followed as a file stream; the lines of each batch are numbered,
parsed with the layout (header skipped, blank lines dropped) and added with
their file name to a log of finished batches.  A large file is read by many tasks.
File ids are attached when the table is read, so a file may be registered in
the file table after it was ingested.  The checkpoint records which paths were read, so
after a stop the job resumes with the next file and a path is never read
twice, even if it is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderflow.layouts import Layout, with_position
from orderflow.sources.landing import files_read, landing_folder, parse_lines
from orderflow.sources.streams import numbered, stream_landing_lines
from orderflow.streaming.queries import start_increments
from orderflow.streaming.sinks import BatchLog


def start_ingest(spark: SparkSession, landing_dir: str, layout: Layout, table_dir: str, checkpoint: str,
                 trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    lines = stream_landing_lines(spark, landing_dir, max_files_per_trigger)
    return start_increments(lines, BatchLog(table_dir), lambda batch: parse_lines(numbered(batch), layout, source="file_name"),
                            checkpoint, f"ingest_landing_{layout.name}", trigger)


def ingested(spark: SparkSession, table_dir: str, layout: Layout, files: DataFrame) -> DataFrame:
    """The typed rows written so far, by committed files; ``file_id`` is null until a file is registered."""
    position = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.IntegerType())]
    rows = BatchLog(table_dir).all_batches(spark, T.StructType(layout.schema.fields + position))
    ids = files_read(files, landing_folder(layout)).select("file_name", "file_id")
    return rows.join(ids, "file_name", "left").select(with_position(layout).names)
