"""What is done with complete files: loads, running totals and report sheets.

Every batch adds its own rows to the tables, as partial totals where the result
is a total, so earlier rows are never rewritten.  Readers add the partial totals
up; they have one row per date or id and batch, however many lines there were.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.functions.measures import TOTAL_TYPE
from arledger.operators import debtor
from arledger.operators.directory import DIRECTORY_DDL, directory_entries, one_entry_per_id
from arledger.operators.ordering import number_rows
from arledger.plans import reports
from arledger.plans.load import CUSTOMERS, PAYMENTS, stored_customers, stored_payments
from arledger.schemas import CUSTOMERS_DDL, PAYMENTS_DDL
from arledger.sources.tables import create_table, write_run

DAILY_TOTALS = "daily_totals"
ID_TOTALS = "id_totals"
DIRECTORY_ENTRIES = "directory_entries"

_TOTALS_DDL = "owed DECIMAL(28,2), received DECIMAL(28,2)"
_TABLES = {
    CUSTOMERS: f"line_id BIGINT, {CUSTOMERS_DDL}",
    PAYMENTS: f"line_id BIGINT, {PAYMENTS_DDL}",
    DAILY_TOTALS: f"payment_date DATE, {_TOTALS_DDL}",
    ID_TOTALS: f"customer_id STRING, {_TOTALS_DDL}",
    DIRECTORY_ENTRIES: DIRECTORY_DDL,
}


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the tables these jobs write, unless they exist."""
    for table, columns in _TABLES.items():
        create_table(spark, f"{database}.{table}", columns, "batch BIGINT")


def load_tables(database: str, batch: int, customers: DataFrame, payments: DataFrame) -> None:
    """Add the accepted files' rows (load rules) to the customers and payments tables."""
    write_run(stored_customers(customers), f"{database}.{CUSTOMERS}", batch)
    write_run(stored_payments(payments), f"{database}.{PAYMENTS}", batch)


def daily_totals(
    database: str, batch: int, customers: DataFrame, payments: DataFrame, ledger: DataFrame | None = None
) -> None:
    """Add the accepted payments (report rules) to the totals per date.

    ``ledger`` is the daily ledger of the payments if it is already computed.
    """
    if ledger is None:
        ledger = debtor.daily_ledger(payments)
    write_run(ledger, f"{database}.{DAILY_TOTALS}", batch)


def customer_totals(
    database: str, batch: int, customers: DataFrame, payments: DataFrame, per_id: DataFrame | None = None
) -> None:
    """Add accepted customers to the directory, and payments to the totals per id text.

    Payments count whether or not their customer has landed yet, so one that
    arrives first belongs to its customer as soon as that appears.  ``per_id``
    are the totals per id of the payments if they are already computed.
    """
    if per_id is None:
        per_id = debtor.totals_per_customer_id(payments)
    write_run(directory_entries(customers), f"{database}.{DIRECTORY_ENTRIES}", batch)
    write_run(per_id, f"{database}.{ID_TOTALS}", batch)


def debtor_totals(database: str, batch: int, customers: DataFrame, payments: DataFrame) -> None:
    """:func:`daily_totals` and :func:`customer_totals` from one read of the payments."""
    ledger, per_id = debtor.ledger_and_customer_totals(payments)
    daily_totals(database, batch, customers, payments, ledger)
    customer_totals(database, batch, customers, payments, per_id)


def publish_debtor_report(folder: str):
    """A job that publishes both debtor sheets (CSV with headers, report order) after each batch of files.

    Each publication has a folder of its own below ``folder``, named by its
    batch, so one that a crash cut short is never taken for a whole one.
    """

    def publish(database: str, batch: int, customers: DataFrame, payments: DataFrame) -> None:
        sheets = _debtor_sheets(customers.sparkSession, database)
        reports.publish_sheets(reports.debtor_exports_of_sheets(sheets), f"{folder}/{batch}-{uuid.uuid4().hex}")

    return publish


def _added_up(totals: DataFrame, key: str) -> DataFrame:
    return totals.groupBy(key).agg(*[F.sum(measure).cast(TOTAL_TYPE).alias(measure) for measure in ("owed", "received")])


def read_daily_ledger(spark: SparkSession, database: str) -> DataFrame:
    """The daily ledger of all files that are complete."""
    return debtor.with_date_label(_added_up(spark.table(f"{database}.{DAILY_TOTALS}"), "payment_date"))


def read_customer_balances(spark: SparkSession, database: str) -> DataFrame:
    """Customer balances of all files that are complete (with ``first_seen`` for ordering)."""
    directory = one_entry_per_id(spark.table(f"{database}.{DIRECTORY_ENTRIES}")).withColumnRenamed("first_key", "first_seen")
    totals = _added_up(spark.table(f"{database}.{ID_TOTALS}"), "customer_id")
    return debtor.attach_totals(directory, totals, keep=("first_seen",))


def _debtor_sheets(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    return {
        "dates": number_rows(read_daily_ledger(spark, database), ["payment_date"]),
        "debtors": number_rows(read_customer_balances(spark, database), ["first_seen"]),
    }


def read_debtor_report(spark: SparkSession, database: str) -> DataFrame:
    """Both debtor sheets of all files that are complete, numbered in report order."""
    return reports.debtor_report_from_sheets(_debtor_sheets(spark, database))
