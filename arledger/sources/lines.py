"""Readers of landed customer and payment lines.

Landed lines arrive either as a line table (``line_id, file_name, line_no,
line, loaded_at``) or as the raw ``;``-delimited text files themselves.  Both
readers give the line table schema, which every later step works on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from arledger.schemas import LINE_SCHEMA

LINE_COLUMNS = [f.name for f in LINE_SCHEMA.fields]


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A landed line table stored as Parquet."""
    return spark.read.parquet(path).select(*LINE_COLUMNS)


def read_landed_text(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Raw landed text files as a line table.

    Each physical line becomes a row (blank lines included); no header, no
    quoting.  ``file_name`` is the file's path, with its characters as they are
    on storage, ``line_no`` the 1-based line
    number inside the file, ``loaded_at`` the file's modification time and
    ``line_id`` a unique id that grows with the line's position in its file.

    Line numbers need no sort of the lines.  A large file is read as several
    splits, each wholly inside one task, whose lines carry consecutive
    ``monotonically_increasing_id`` values.  One small row per split (its
    first id and line count) gives, through a running sum over the file's
    earlier splits, the number of lines before the split.  That table is
    joined back on (file, split) and adds the offset.  Its size is bounded by
    the number of splits, and adaptive execution broadcasts it when small.
    The text is scanned twice (counts, then lines) and never shuffled whole.
    """
    if isinstance(paths, str):
        paths = [paths]
    # A line ends at a line feed alone; a carriage return is part of its text.
    raw = spark.read.options(lineSep="\n", recursiveFileLookup="true").format("text").load(paths)
    text = F.col("value")
    if encoding.upper() not in ("UTF-8", "UTF8"):
        text = F.decode(F.col("value").cast("binary"), encoding)
    # The path comes percent-encoded, which would sort '/' before '-'.  A plus sign stands for itself in it.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    positioned = raw.select(
        text.alias("line"),
        path.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__seq"),
    )
    splits = positioned.groupBy("file_name", "__block").agg(
        F.min("__seq").alias("__first_seq"), F.count(F.lit(1)).alias("__rows")
    )
    earlier = Window.partitionBy("file_name").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name",
        "__block",
        "__first_seq",
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"),
    )
    return positioned.join(offsets, ["file_name", "__block"]).select(
        F.col("__seq").cast("bigint").alias("line_id"),
        "file_name",
        (F.col("__before") + F.col("__seq") - F.col("__first_seq") + 1).cast("int").alias("line_no"),
        "line",
        "loaded_at",
    )


def landed_text_or_empty(spark: SparkSession, folder: str) -> DataFrame:
    """The text files of a landing folder as a line table; no lines when there is no such folder."""
    try:
        return read_landed_text(spark, folder)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LINE_SCHEMA)
        raise


def scan_missing_as_empty(spark: SparkSession, path: str, schema=LINE_SCHEMA) -> DataFrame:
    """Read a Parquet table, or an empty table of ``schema`` when the path does not exist.

    Only a missing path is forgiven; any other read error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
