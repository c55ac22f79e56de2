"""Maintaining the customer directory as customer files arrive in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arledger.operators.directory import DIRECTORY_DDL, directory_entries, merge_directory
from arledger.sources.tables import create_table, replace_table

DIRECTORY = "customer_directory"


def merge_customer_batch(database: str, batch_lines: DataFrame) -> None:
    """Merge one batch of whole customer files into the directory table.

    Files are checked with the report rules; a rejected file changes nothing.
    The merged directory replaces the old one at once, and merging a batch
    again changes nothing.
    """
    spark, table = batch_lines.sparkSession, f"{database}.{DIRECTORY}"
    create_table(spark, table, DIRECTORY_DDL)
    replace_table(merge_directory(spark.table(table), directory_entries(batch_lines)), table)


def read_directory(spark: SparkSession, database: str) -> DataFrame:
    """The directory as published: id, name, first_line_id."""
    return spark.table(f"{database}.{DIRECTORY}").select("id", "name", "first_line_id")
