"""A customer directory keyed by landed id text, mergeable batch by batch.

Each entry keeps the name of the id's last line in line order and the line id
of its first line, together with the line-order keys that decided them.
Merging takes the later name and the earlier first line, so merging is
idempotent and order-free: batches may arrive in any order, or twice, and
the directory still equals what all lines at once would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.operators.landed import report_customers

# Column types of a directory table, as SQL DDL.
_ORDER_DDL = "STRUCT<file_name: STRING, line_no: INT, line_id: BIGINT>"
DIRECTORY_DDL = f"id STRING, name STRING, last_key {_ORDER_DDL}, first_line_id BIGINT, first_key {_ORDER_DDL}"


def directory_entries(customer_lines: DataFrame) -> DataFrame:
    """Directory entries of the accepted files among ``customer_lines`` (report rules)."""
    return report_customers(customer_lines).select(
        "id", "name", "last_key", "first_line_id", F.col("first_seen").alias("first_key")
    )


def merge_directory(current: DataFrame, entries: DataFrame) -> DataFrame:
    """Merge new entries into a directory: new ids inserted, known ids updated."""
    columns = ["id", "name", "last_key", "first_line_id", "first_key"]
    return one_entry_per_id(current.select(*columns).unionByName(entries.select(*columns)))


def one_entry_per_id(entries: DataFrame) -> DataFrame:
    """Entries of any number of batches, merged."""
    return entries.groupBy("id").agg(
        F.max_by("name", "last_key").alias("name"),
        F.max("last_key").alias("last_key"),
        F.min_by("first_line_id", "first_key").alias("first_line_id"),
        F.min("first_key").alias("first_key"),
    )
