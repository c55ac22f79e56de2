"""Working on landed files once all their lines have arrived.

One malformed line rejects a whole file, so a file can only be judged when it
is complete.  Its lines land within seconds of each other; a session window
over ``loaded_at`` per file ends when no line has come for a quiet period.
Spark keeps one row of state for each open file and gives the file out when the
watermark has passed its window.  The lines themselves are never held back or
moved: the jobs then read those of the complete files from the landing folder.

Each kind of file has a watermark of its own, and the slowest one counts.  Lines
should arrive in the order of ``loaded_at``, give or take the quiet period.
Those of a file that come after a longer pause count as a file of their own.

The last files stay open until something of every kind lands after them.  Feeds
that go quiet can each land a :func:`heartbeat` to have them decided.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arledger.schemas import LINE_SCHEMA
from arledger.sources.tables import create_table, write_run

COMPLETE_FILES = "complete_files"
COMPLETE_FILES_DDL = "kind STRING, file_name STRING, lines BIGINT, first_loaded_at TIMESTAMP, last_loaded_at TIMESTAMP"
QUIET = "5 minutes"

#: Gets the database, the batch number, and the lines of the files that are newly complete: customers', then payments'.
FileJob = Callable[[str, int, DataFrame, DataFrame], None]


def complete_files(streams: dict[str, DataFrame], quiet: str = QUIET) -> DataFrame:
    """Stream of complete files from streams of landed lines by kind: name, number of lines, first and last landing time."""
    lines = None
    for kind, stream in streams.items():
        part = stream.select(F.lit(kind).alias("kind"), "file_name", "loaded_at").withWatermark("loaded_at", quiet)
        lines = part if lines is None else lines.unionByName(part)
    files = lines.groupBy("kind", "file_name", F.session_window("loaded_at", quiet)).agg(
        F.count(F.lit(1)).alias("lines"), F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at")
    )
    return files.drop("session_window")


def heartbeat(spark: SparkSession, at: datetime.datetime) -> DataFrame:
    """A line that only says that nothing else has landed until ``at``; its own file never becomes complete before a later line."""
    return spark.createDataFrame([(None, "heartbeat", 0, "", at)], LINE_SCHEMA)


def start_file_jobs(
    spark: SparkSession,
    landing: dict[str, str],
    database: str,
    file_jobs: list[FileJob],
    checkpoint: str,
    quiet: str = QUIET,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run ``file_jobs`` on every batch of complete files.

    ``landing`` names the folder where line tables of each kind ('customers',
    'payments') land as Parquet files.  A batch that is repeated after a stop
    holds the same files again; the jobs write by batch number, so it replaces
    what it wrote before.
    """
    table = f"{database}.{COMPLETE_FILES}"
    create_table(spark, table, COMPLETE_FILES_DDL, "batch BIGINT")

    def work(files: DataFrame, batch: int) -> None:
        session = files.sparkSession
        write_run(files, table, batch)
        done = session.table(table).where(F.col("batch") == batch)
        first, last = done.agg(F.min("first_loaded_at"), F.max("last_loaded_at")).first()
        if first is None:
            return
        found = {kind: _lines_of(session, folder, done.where(F.col("kind") == kind), first, last) for kind, folder in landing.items()}
        none = session.createDataFrame([], LINE_SCHEMA)
        for job in file_jobs:
            job(database, batch, found.get("customers", none), found.get("payments", none))

    streams = {kind: spark.readStream.schema(LINE_SCHEMA).parquet(folder) for kind, folder in landing.items()}
    writer = complete_files(streams, quiet).writeStream.outputMode("append").foreachBatch(work)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def _lines_of(
    spark: SparkSession, folder: str, files: DataFrame, first: datetime.datetime, last: datetime.datetime
) -> DataFrame:
    """The landed lines of these files; the time range lets Parquet skip what landed before and after."""
    lines = spark.read.schema(LINE_SCHEMA).parquet(folder).where(F.col("loaded_at").between(first, last))
    files = files.select(F.col("file_name").alias("name"), "first_loaded_at", "last_loaded_at")
    inside = F.col("loaded_at").between(F.col("first_loaded_at"), F.col("last_loaded_at"))
    return lines.join(files, (F.col("file_name") == F.col("name")) & inside, "left_semi")
