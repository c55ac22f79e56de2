"""Reading and writing the ledger tables of an external SQL database over JDBC.

Reads are split into parallel ranges of a numeric column.  The ranges are
explicit predicates that cover every value exactly once: one for NULL, an
open range below the first bound, half-open ranges between bounds and an
open range above the last bound, so null, negative and very large ids are
each read once and repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arledger.schemas import CUSTOMERS_DDL, PAYMENTS_DDL


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``partitions`` ranges plus NULL.

    ``lower`` and ``upper`` only shape the ranges; values outside them fall
    into the first and last range.
    """
    partitions = max(int(partitions), 1)
    if upper <= lower or partitions == 1:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    step = max((upper - lower) // partitions, 1)
    bounds = [lower + step * i for i in range(1, partitions) if lower + step * i < upper]
    predicates = [f"{column} < {bounds[0]}"] if bounds else []
    for lo, hi in zip(bounds, bounds[1:]):
        predicates.append(f"{column} >= {lo} AND {column} < {hi}")
    predicates.append(f"{column} >= {bounds[-1]}" if bounds else f"{column} IS NOT NULL")
    predicates.append(f"{column} IS NULL")
    return predicates


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of ``column`` (one small query run by the database)."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    lo, hi = row["lo"], row["hi"]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    partitions: int,
    properties: dict,
    fetchsize: int = 10000,
) -> DataFrame:
    """A whole database table, read in parallel ranges of ``column``."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    props = dict(properties)
    props.setdefault("fetchsize", str(fetchsize))
    return spark.read.jdbc(url, table, predicates=range_predicates(column, lo, hi, partitions), properties=props)


def replace_table(df: DataFrame, url: str, table: str, ddl_types: str, properties: dict, batchsize: int = 10000) -> None:
    """Empty (or create, with ``ddl_types``) a database table and fill it in batches.

    ``truncate`` keeps an existing table and its column types; a missing table
    is created with ``ddl_types``.  Rows go in JDBC batches of ``batchsize``,
    one connection per partition, and values are bound as parameters, so
    apostrophes and Unicode text are stored as data.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("createTableColumnTypes", ddl_types)
        .option("batchsize", str(batchsize))
        .jdbc(url, table, properties=properties)
    )


def replace_ledger_tables(customers: DataFrame, payments: DataFrame, url: str, properties: dict,
                          customers_table: str = "customers", payments_table: str = "payments") -> None:
    """Replace both ledger tables with the column types of the typed tables."""
    replace_table(customers, url, customers_table, CUSTOMERS_DDL, properties)
    replace_table(payments, url, payments_table, PAYMENTS_DDL, properties)
