"""Loading landed files into the typed customers and payments tables.

The load validates both inputs first: per file, any malformed line under the
load rules rejects the whole file.  The per-file verdicts are saved once, so
both tables follow the same decision and the verdict lineage is cut.  Then both
tables are written aside, and only when both are complete does each take its
new contents at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.functions import field
from arledger.operators.landed import typed_customers, typed_payments
from arledger.operators.validation import (
    LOAD_RULES,
    accepted_lines,
    check_lines,
    file_verdicts,
)
from arledger.schemas import CUSTOMERS_DDL, FIXED_WIDTH_CUSTOMERS_DDL, LOADED_FILES_DDL, PAYMENTS_DDL
from arledger.sources.tables import create_table, replace_table, switch_table, write_aside, write_run

CUSTOMERS = "customers"
PAYMENTS = "payments"
LOADED_FILES = "loaded_files"


def validate(customer_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Per-file verdicts of both inputs under the load rules.

    Columns: file_name, kind, lines, malformed, accepted, first_bad_line_no,
    first_reason.
    """
    customers = file_verdicts(check_lines(customer_lines, "customers", LOAD_RULES))
    payments = file_verdicts(check_lines(payment_lines, "payments", LOAD_RULES))
    return customers.withColumn("kind", F.lit("customers")).unionByName(
        payments.withColumn("kind", F.lit("payments"))
    ).select(
        "file_name", "kind", "lines", "malformed", "accepted", "first_bad_line_no", "first_reason"
    )


def stored_customers(customer_lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Rows of the customers table for the accepted customer files (keeps line_id)."""
    checked = check_lines(customer_lines, "customers", LOAD_RULES)
    if verdicts is not None:
        verdicts = verdicts.where(F.col("kind") == "customers")
    good = accepted_lines(checked, verdicts)
    raw = good.select(
        "line_id",
        field("fields", 0).alias("id_text"),
        field("fields", 1).alias("extra1"),
        field("fields", 2).alias("extra2"),
        field("fields", 3).alias("phone"),
        field("fields", 4).alias("name"),
    )
    return typed_customers(raw)


def stored_payments(payment_lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Rows of the payments table for the accepted payment files (keeps line_id)."""
    checked = check_lines(payment_lines, "payments", LOAD_RULES)
    if verdicts is not None:
        verdicts = verdicts.where(F.col("kind") == "payments")
    return typed_payments(accepted_lines(checked, verdicts))


def load_report(verdicts: DataFrame) -> DataFrame:
    """Per file: kind, lines, rows loaded, accepted."""
    return verdicts.select(
        "file_name",
        "kind",
        "lines",
        F.when(F.col("accepted"), F.col("lines")).otherwise(F.lit(0)).cast("bigint").alias("loaded_rows"),
        "accepted",
    )


def create_tables(spark: SparkSession, database: str, fixed_width: bool = False) -> None:
    """Create both typed tables unless they exist; ``fixed_width`` pads phone and name with blanks."""
    create_table(spark, f"{database}.{CUSTOMERS}", FIXED_WIDTH_CUSTOMERS_DDL if fixed_width else CUSTOMERS_DDL)
    create_table(spark, f"{database}.{PAYMENTS}", PAYMENTS_DDL)


def write_ledger_aside(database: str, customer_lines: DataFrame, payment_lines: DataFrame, verdicts: DataFrame) -> dict[str, str]:
    """Write the rows of both tables without touching the tables; returns each table's new folder."""
    return {
        f"{database}.{CUSTOMERS}": write_aside(stored_customers(customer_lines, verdicts), f"{database}.{CUSTOMERS}"),
        f"{database}.{PAYMENTS}": write_aside(stored_payments(payment_lines, verdicts), f"{database}.{PAYMENTS}"),
    }


def load_ledger(
    database: str, customer_lines: DataFrame, payment_lines: DataFrame, fixed_width: bool = False
) -> DataFrame:
    """Replace both typed tables with the accepted landed files; return per-file verdicts.

    Each table changes in one step, after both inputs are validated and written.
    A load that stops leaves every table with its old or its new rows, and a
    rerun finishes it.
    """
    spark = customer_lines.sparkSession
    create_tables(spark, database, fixed_width)
    verdicts = validate(customer_lines, payment_lines).checkpoint()
    for table, folder in write_ledger_aside(database, customer_lines, payment_lines, verdicts).items():
        switch_table(spark, table, folder)
    return load_report(verdicts)


def refresh_payments(database: str, payment_lines: DataFrame) -> DataFrame:
    """Replace the payments table with the accepted payment files; return the table."""
    create_tables(payment_lines.sparkSession, database)
    replace_table(stored_payments(payment_lines), f"{database}.{PAYMENTS}")
    return payment_lines.sparkSession.table(f"{database}.{PAYMENTS}")


def file_first_arrival(lines: DataFrame) -> DataFrame:
    """Each file with the earliest landing time of its lines."""
    return lines.groupBy("file_name").agg(F.min("loaded_at").alias("first_loaded_at"))


def create_growing_tables(spark: SparkSession, database: str) -> None:
    """Create the tables that :func:`load_new_files` adds to, unless they exist."""
    create_table(spark, f"{database}.{CUSTOMERS}", f"line_id BIGINT, {CUSTOMERS_DDL}", "run STRING")
    create_table(spark, f"{database}.{PAYMENTS}", f"line_id BIGINT, {PAYMENTS_DDL}", "run STRING")
    create_table(spark, f"{database}.{LOADED_FILES}", LOADED_FILES_DDL, "run STRING")


def load_new_files(
    database: str, customer_lines: DataFrame, payment_lines: DataFrame, run: str, retry_rejected: bool = False
) -> DataFrame:
    """Add the files that no earlier run has handled; return this run's verdicts.

    Files recorded as loaded or rejected are skipped by name; with
    ``retry_rejected`` only the loaded ones are, so a rejected file is loaded
    once it comes back corrected.  Rows keep their ``line_id``.

    ``run`` names the run, for example by its date.  The record of its files is
    written last.  A run that stopped before that is repeated under its own name
    and overwrites what it had added; a run with a record is finished and adds
    nothing when it is repeated.
    """
    spark = customer_lines.sparkSession
    create_growing_tables(spark, database)
    record = spark.table(f"{database}.{LOADED_FILES}")
    own = record.where(F.col("run") == run)
    if not own.isEmpty():
        return own.drop("run")
    seen = record.where("accepted") if retry_rejected else record
    # The lines given may be all that ever landed, so they are searched for new files once.
    columns = ("line_id", "file_name", "line_no", "line")
    new_customers = customer_lines.select(*columns).join(seen, "file_name", "left_anti").checkpoint()
    new_payments = payment_lines.select(*columns).join(seen, "file_name", "left_anti").checkpoint()
    verdicts = validate(new_customers, new_payments).checkpoint()
    write_run(stored_customers(new_customers, verdicts), f"{database}.{CUSTOMERS}", run)
    write_run(stored_payments(new_payments, verdicts), f"{database}.{PAYMENTS}", run)
    write_run(verdicts, f"{database}.{LOADED_FILES}", run)
    return verdicts.select("file_name", "kind", "lines", "accepted")
