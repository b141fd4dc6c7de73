"""Landing folders: which files a file stream reads, their lines as typed rows, bad lines.

The raw text of landing files is kept as one row per line (``file_lines``:
``file_id``, ``line_no``, ``text``) next to the file table (``order_files``:
``file_id``, ``folder``, ``file_name``, ``arrived_at``).  These functions
turn that text into typed order rows with the same rules a file stream
applies: hidden names (``_`` or ``.`` first) are skipped, a path is read only
the first time it appears, line 1 is a header, blank lines give nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderflow.functions.csvline import bad_number_check, layout_cells, strip_bom, strip_cr, with_cells
from orderflow.layouts import V1, V2, Layout

LANDING_FOLDERS = {"landing1": V1, "landing2": V2}
EXPECTED_FIELDS = 9


def landing_folder(layout: Layout) -> str:
    return {"v1": "landing1", "v2": "landing2"}[layout.name]


def file_verdicts(files: DataFrame) -> DataFrame:
    """Each file with ``verdict``: hidden, repeated_path or read.

    A repeated path is a name already used by an earlier file (by arrival
    time, then file id) in the same folder: a file stream remembers the paths
    it has read and never reads them again.
    """
    first = Window.partitionBy("folder", "file_name").orderBy("arrived_at", "file_id")
    name = F.col("file_name")
    return files.withColumn(
        "verdict",
        F.when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(F.row_number().over(first) > 1, F.lit("repeated_path"))
        .otherwise(F.lit("read")))


def files_read(files: DataFrame, folder: str) -> DataFrame:
    """The files of one folder that a file stream reads."""
    return (file_verdicts(files.filter(F.col("folder") == F.lit(folder)))
            .filter(F.col("verdict") == F.lit("read"))
            .select("file_id", "folder", "file_name", "arrived_at"))


def is_data_line() -> Column:
    """True for a line after the header that holds something once the carriage return is gone."""
    return (F.col("line_no") > 1) & (strip_cr(F.col("text")) != F.lit(""))


def data_lines(lines: DataFrame) -> DataFrame:
    """The data lines, with ``line``, their text without the carriage return."""
    return lines.filter(is_data_line()).withColumn("line", strip_cr(F.col("text")))


def parse_lines(lines: DataFrame, layout: Layout, source: str = "file_id") -> DataFrame:
    """Typed order rows from data lines, with the column that names their file and their line_no."""
    return with_cells(data_lines(lines)).select(*layout_cells(layout), source, "line_no")


def _lines_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.join(files.select("file_id"), "file_id", "left_semi")


def read_landing(lines: DataFrame, files: DataFrame, layout: Layout) -> DataFrame:
    """The typed rows a file stream would read from the layout's landing folder."""
    chosen = files_read(files, landing_folder(layout))
    return parse_lines(_lines_of(lines, chosen), layout)


def judge_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every data line with its ``reason`` (null for a good line) and its typed cells."""
    reason = (F.when(F.col("_field_count") != F.lit(EXPECTED_FIELDS), F.lit("field_count"))
              .when(bad_number_check(layout), F.lit("bad_number")))
    return with_cells(data_lines(lines)).select("file_id", "line_no", "text", reason.alias("reason"),
                                                 *layout_cells(layout))


def judged_landing(lines: DataFrame, files: DataFrame, layout: Layout) -> DataFrame:
    """Every data line of the layout's folder, judged, with ``outcome`` quarantine or typed.

    A bad line keeps its text and reason and no typed cells; a good line keeps
    its typed cells and no text, so one write holds both tables compactly.
    """
    chosen = files_read(files, landing_folder(layout))
    judged = judge_lines(_lines_of(lines, chosen), layout)
    bad = F.col("reason").isNotNull()
    return judged.select(
        F.when(bad, F.lit("quarantine")).otherwise(F.lit("typed")).alias("outcome"),
        "file_id", "line_no", F.when(bad, F.col("text")).alias("text"), "reason",
        *[F.when(~bad, F.col(c)).alias(c) for c in layout.columns])


def write_quarantine(lines: DataFrame, files: DataFrame, layout: Layout, out_dir: str) -> None:
    """Judge the folder's lines once and write the quarantine and typed tables together.

    The two tables are the ``outcome=quarantine`` and ``outcome=typed``
    partitions of one Parquet folder.  Nothing filters on the computed
    reason, so the parse runs once per line (a filter on it would be pushed
    down to the raw lines with the whole parse inlined).
    """
    judged_landing(lines, files, layout).write.partitionBy("outcome").parquet(out_dir)


def quarantined(spark, out_dir: str) -> DataFrame:
    """The quarantine table: bad lines with their reason."""
    return (spark.read.parquet(out_dir).filter(F.col("outcome") == "quarantine")
            .select("file_id", "line_no", "text", "reason"))


def typed_rows(spark, out_dir: str, layout: Layout) -> DataFrame:
    """The typed table: good lines as order rows with their position."""
    return (spark.read.parquet(out_dir).filter(F.col("outcome") == "typed")
            .select(*layout.columns, "file_id", "line_no"))


def quarantine(lines: DataFrame, files: DataFrame, layout: Layout) -> tuple[DataFrame, DataFrame]:
    """(bad lines with a reason, good typed rows) as two views, for small folders and checks."""
    judged = judged_landing(lines, files, layout)
    bad = judged.filter(F.col("outcome") == "quarantine").select("file_id", "line_no", "text", "reason")
    good = judged.filter(F.col("outcome") == "typed").select(*layout.columns, "file_id", "line_no")
    return bad, good


def file_audit(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per landing file: verdict, line counts and whether the header fits the folder."""
    landing = files.filter(F.col("folder").isin(*LANDING_FOLDERS))
    line = strip_cr(F.col("text"))
    has_header = lambda layout: F.bool_or((F.col("line_no") == 1) & (strip_bom(line) == F.lit(layout.header)))
    stats = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("line_no") > 1) & (line != F.lit(""))).alias("data_lines"),
        has_header(V1).alias("v1"), has_header(V2).alias("v2"))
    return (file_verdicts(landing).join(stats, "file_id", "left")
            .select("file_id", "folder", "file_name", "verdict",
                    F.coalesce("lines", F.lit(0)).cast(T.LongType()).alias("lines"),
                    F.coalesce("data_lines", F.lit(0)).cast(T.LongType()).alias("data_lines"),
                    F.coalesce(F.when(F.col("folder") == "landing1", F.col("v1")).otherwise(F.col("v2")), F.lit(False))
                    .alias("header_ok")))
