"""Parquet tables in Spark's catalog that are replaced, or added to, in one step.

A replaced table gets a new folder: the rows are written there first, and then
the catalog's entry is pointed at it.  Readers see the old rows until then, and
a write that stops halfway changes nothing for them.  Folders of earlier
contents stay for queries that still read them; when they go is up to the
retention rules of the storage.

A table that grows is partitioned by the run that added the rows.  A run that
is repeated overwrites its own partition, so nothing is lost or doubled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def create_database(spark: SparkSession, database: str, folder: str) -> str:
    """Create a database whose tables lie under ``folder``, unless it exists; returns its name."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}'")
    return database


def create_table(spark: SparkSession, table: str, columns: str, partition: str | None = None) -> None:
    """Create ``table`` empty unless it exists; ``partition`` is the column of the run that adds rows, with its type."""
    by = f"PARTITIONED BY ({partition.split()[0]})" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}{', ' + partition if partition else ''}) USING parquet {by}")


def write_aside(rows: DataFrame, table: str) -> str:
    """Write what ``table`` is to hold into a new folder, which readers of the table don't see yet.

    The rows pass through a table of the same columns, so text is checked
    against its width and blank-padded as it would be in ``table`` itself.
    """
    spark, name = rows.sparkSession, f"{table}_{uuid.uuid4().hex}"
    database, short = name.split(".")
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{short}"
    spark.sql(f"CREATE TABLE {name} LIKE {table} USING parquet LOCATION '{folder}'")
    try:
        rows.select(*spark.table(table).columns).write.insertInto(name)
    finally:
        # Only the entry goes; the folder stays.
        spark.sql(f"DROP TABLE {name}")
    return folder


def switch_table(spark: SparkSession, table: str, folder: str) -> None:
    """Let ``table`` hold the rows in ``folder`` from now on."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def replace_table(rows: DataFrame, table: str) -> None:
    """Replace the contents of ``table`` at once; ``rows`` may come from the table itself."""
    switch_table(rows.sparkSession, table, write_aside(rows, table))


def write_run(rows: DataFrame, table: str, run: str | int) -> None:
    """Let ``rows`` be all that this run adds to ``table``."""
    *columns, partition = rows.sparkSession.table(table).columns
    rows.sparkSession.sql(
        f"INSERT OVERWRITE {table} PARTITION ({partition} = {run!r}) SELECT {', '.join(columns)} FROM {{rows}}", rows=rows
    )
