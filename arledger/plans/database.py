"""The load and the financial report against an external SQL database.

Both need a reachable database server and its JDBC driver on the classpath;
callers pass the JDBC URL and connection properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arledger.plans import load, reports
from arledger.sources import jdbc


def load_ledger_database(
    customer_lines: DataFrame,
    payment_lines: DataFrame,
    url: str,
    properties: dict,
) -> DataFrame:
    """Validate both inputs, then empty and fill the database's customers and payments tables.

    The per-file verdicts are saved first, so both tables are loaded from one
    decision and nothing is written before validation ends.
    Returns the per-file report.
    """
    verdicts = load.validate(customer_lines, payment_lines).checkpoint()
    customers = load.stored_customers(customer_lines, verdicts).drop("line_id")
    payments = load.stored_payments(payment_lines, verdicts).drop("line_id")
    jdbc.replace_ledger_tables(customers, payments, url, properties)
    return load.load_report(verdicts)


def financial_report_database(
    spark: SparkSession, url: str, properties: dict, partitions: int = 16
) -> DataFrame:
    """The financial report over the database's tables, read whole in parallel ranges."""
    payments = jdbc.read_table(spark, url, "payments", "customer_id", partitions, properties)
    customers = jdbc.read_table(spark, url, "customers", "id", partitions, properties)
    return reports.financial_report(payments, customers)
