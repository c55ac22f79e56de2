"""Ready-to-run jobs over a folder of ledger tables.

Each job takes a SparkSession and the folder holding the Parquet tables
``customer_lines``, ``payment_lines`` (landed lines) and ``debtor_accounts``,
``ledger_entries`` (stored tables), and returns a DataFrame.  Jobs that write
tables or files do so under a fresh folder below ``spark.checkpoint.dir``,
the storage the cluster shares, and return what they read back.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.functions import (
    customer_label as label_customer,
    display_date as render_display_date,
    field,
    format_iso_date as render_iso_date,
    normalize_phone as phone_without_zeros,
    pad_compact_date as pad_date,
    parse_amount as amount_of,
    parse_compact_date as date_of,
    parse_int64,
    parse_paid_flag as paid_of,
    payment_label as label_payment,
    slash_compact_date as slash_date,
    split_fields as split_text,
    strip_line as strip_text,
)
from arledger.operators import aging, debtor, financial, landed, statements, validation
from arledger.operators.ordering import number_rows
from arledger.plans import load, reports
from arledger.schemas import LINE_SCHEMA
from arledger.session import checkpoint_root
from arledger.sources.lines import landed_text_or_empty, read_line_table, scan_missing_as_empty as read_or_empty
from arledger.sources.tables import create_database


# -- inputs ------------------------------------------------------------------
def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, f"{data_dir.rstrip('/')}/customer_lines.parquet")


def payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, f"{data_dir.rstrip('/')}/payment_lines.parquet")


def debtor_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "debtor_accounts")


def ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "ledger_entries")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's outputs, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/arledger/{purpose}-{uuid.uuid4().hex}"


def _split(lines: DataFrame) -> DataFrame:
    return validation.split_lines(lines)


# -- line parsing --------------------------------------------------------------
def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line of both tables as its list of fields."""
    def fields_of(lines: DataFrame, source: str) -> DataFrame:
        return lines.select(
            F.lit(source).alias("source"), "line_id", split_text(strip_text("line")).alias("fields")
        )

    return fields_of(customer_lines(spark, data_dir), "customer_lines").unionByName(
        fields_of(payment_lines(spark, data_dir), "payment_lines")
    )


def strip_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines without leading and trailing white space."""
    return payment_lines(spark, data_dir).select("line_id", strip_text("line").alias("stripped"))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines split into positional fields, with their count."""
    return _split(payment_lines(spark, data_dir)).select(
        "line_id", "fields", F.col("n_fields").cast("int").alias("n_fields")
    )


def _payment_fields(spark: SparkSession, data_dir: str, min_fields: int) -> DataFrame:
    return _split(payment_lines(spark, data_dir)).where(F.col("n_fields") >= min_fields)


def _customer_fields(spark: SparkSession, data_dir: str, min_fields: int) -> DataFrame:
    return _split(customer_lines(spark, data_dir)).where(F.col("n_fields") >= min_fields)


def pad_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = field("fields", 1)
    return _payment_fields(spark, data_dir, 2).select(
        "line_id", raw.alias("raw"), pad_date(raw).alias("padded")
    )


def parse_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _payment_fields(spark, data_dir, 2).select(
        "line_id", date_of(field("fields", 1)).alias("payment_date")
    )


def slash_compact_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _payment_fields(spark, data_dir, 2).select(
        "line_id", slash_date(field("fields", 1)).alias("slashed")
    )


def display_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _payment_fields(spark, data_dir, 2).select(
        "line_id", render_display_date(date_of(field("fields", 1))).alias("date_label")
    )


def parse_paid_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    flag = field("fields", 4)
    return _payment_fields(spark, data_dir, 5).select("line_id", flag.alias("flag"), paid_of(flag).alias("paid"))


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = field("fields", 3)
    return _payment_fields(spark, data_dir, 4).select("line_id", raw.alias("raw"), amount_of(raw).alias("amount"))


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = field("fields", 3)
    return _customer_fields(spark, data_dir, 4).select(
        "line_id", raw.alias("raw"), phone_without_zeros(raw).alias("phone")
    )


def customer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    f = F.col("fields")
    return _customer_fields(spark, data_dir, 5).select(
        "line_id", label_customer(field(f, 0), field(f, 4), field(f, 3)).alias("label")
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    f = F.col("fields")
    # An empty extra field stands for the sentinel -1.
    typed = _customer_fields(spark, data_dir, 5).select(
        "line_id",
        parse_int64(field(f, 0)).alias("id"),
        F.when(field(f, 1) == "", F.lit(-1).cast("bigint")).otherwise(parse_int64(field(f, 1))).alias("extra1"),
        F.when(field(f, 2) == "", F.lit(-1).cast("bigint")).otherwise(parse_int64(field(f, 2))).alias("extra2"),
    )
    return typed.withColumn(
        "valid", F.col("id").isNotNull() & F.col("extra1").isNotNull() & F.col("extra2").isNotNull()
    )


def payment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_entries(spark, data_dir).select(
        label_payment("customer_id", "payment_date", "amount", "paid").alias("label")
    )


def format_iso_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        ledger_entries(spark, data_dir)
        .where(F.col("payment_date").isNotNull())
        .select("payment_date")
        .distinct()
        .select("payment_date", render_iso_date("payment_date").alias("iso_date"))
    )


# -- validation ------------------------------------------------------------------
def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_customers(customer_lines(spark, data_dir))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.read_payments(payment_lines(spark, data_dir))


def reject_malformed_file(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validation.check_lines(payment_lines(spark, data_dir), "payments", validation.LOAD_RULES)
    return validation.file_verdicts(checked).select(
        "file_name", "lines", F.col("malformed").alias("malformed_lines"), "accepted"
    )


def quarantine_customer_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.quarantine(
        validation.check_lines(customer_lines(spark, data_dir), "customers", validation.LOAD_RULES)
    )


def quarantine_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.quarantine(
        validation.check_lines(payment_lines(spark, data_dir), "payments", validation.LOAD_RULES)
    )


def file_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return load.validate(customer_lines(spark, data_dir), payment_lines(spark, data_dir)).select(
        "file_name",
        "kind",
        "lines",
        "malformed",
        "accepted",
        F.col("first_bad_line_no").cast("int").alias("first_bad_line_no"),
        "first_reason",
    )


def scan_missing_as_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lines read through the missing-path-tolerant reader, plus a missing path.

    The existing table is read whole; a path that does not exist adds no rows
    instead of failing the job.
    """
    base = data_dir.rstrip("/")
    present = read_or_empty(spark, f"{base}/payment_lines.parquet", LINE_SCHEMA)
    missing = read_or_empty(spark, f"{base}/payment_lines_not_landed_{uuid.uuid4().hex}.parquet", LINE_SCHEMA)
    return present.select(*LINE_SCHEMA.fieldNames()).unionByName(missing)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_entries(spark, data_dir).select(*financial.PAYMENT_COLUMNS)


def fill_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.fill_sentinels(landed.read_customers(customer_lines(spark, data_dir)))


# -- debtor report (landed files) ---------------------------------------------------
def _report_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.report_customers(customer_lines(spark, data_dir))


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.payment_facts(payment_lines(spark, data_dir))


def dedupe_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_customers(spark, data_dir).select("id", "name", "first_line_id", "lines")


def customer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return debtor.customer_directory(_report_customers(spark, data_dir))


def payment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _facts(spark, data_dir)


def known_customer_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return debtor.known_customer_payments(_facts(spark, data_dir), _report_customers(spark, data_dir))


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return debtor.customer_balances(_report_customers(spark, data_dir), payment_lines(spark, data_dir)).select(
        "id", "name", "owed", "received"
    )


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    directory = debtor.customer_directory(_report_customers(spark, data_dir))
    totals = debtor.totals_per_customer_id(payment_lines(spark, data_dir))
    return debtor.attach_totals(directory, totals)


def daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return debtor.daily_ledger(payment_lines(spark, data_dir))


def monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return aging.monthly_ledger(payment_lines(spark, data_dir))


def customer_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return aging.customer_aging(
        ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir), datetime.date(2015, 12, 31)
    )


def late_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return aging.late_payment_lines(payment_lines(spark, data_dir), max_days=30)


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.repeated_payments(payment_lines(spark, data_dir))


def customer_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.customer_statements(ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir))


def debt_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.debt_ranking(ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir))


def reconcile_report_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconcile_report_sheets(ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir))


def unpack_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_ledger(spark, data_dir).select("date_label", "owed", "received")


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return debtor.distinct_dates(payment_lines(spark, data_dir))


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_rows(daily_ledger(spark, data_dir), ["payment_date"]).select(
        "row_no", "date_label", "owed", "received"
    )


def sort_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    balances = debtor.customer_balances(_report_customers(spark, data_dir), payment_lines(spark, data_dir))
    return number_rows(balances, ["first_seen"]).select("row_no", "id", "name", "owed", "received")


def orphan_payment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return debtor.orphan_payment_lines(payment_lines(spark, data_dir), _report_customers(spark, data_dir))


def relisted_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return debtor.relisted_customer_ids(landed.report_customer_lines(customer_lines(spark, data_dir)))


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reconcile_reports(customer_lines(spark, data_dir), payment_lines(spark, data_dir))


def compare_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.compare_daily_totals(payment_lines(spark, data_dir))


def debtor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both debtor sheets as CSV datasets, then return them as one DataFrame."""
    out = run_folder(spark, "debtor-report")
    return reports.publish_debtor_report(customer_lines(spark, data_dir), payment_lines(spark, data_dir), out)


def debtor_report_of_text_files(spark: SparkSession, customer_folder: str, payment_folder: str) -> DataFrame:
    """:func:`debtor_report` from the landed text files themselves; a missing folder holds no lines."""
    out = run_folder(spark, "debtor-report")
    return reports.publish_debtor_report(
        landed_text_or_empty(spark, customer_folder), landed_text_or_empty(spark, payment_folder), out
    )


# -- financial report (stored tables) -------------------------------------------------
def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.daily_summary(ledger_entries(spark, data_dir))


def summary_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.summary_by_name(ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir))


def totals_by_date_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.totals_by_date_status(ledger_entries(spark, data_dir))


def pivot_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.pivot_status(ledger_entries(spark, data_dir))


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.fill_zero(financial.pivot_status(ledger_entries(spark, data_dir)))


def label_status_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.label_status_columns(ledger_entries(spark, data_dir))


def filter_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.filter_by_status(ledger_entries(spark, data_dir))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.drop_null_keys(ledger_entries(spark, data_dir)).select(*financial.PAYMENT_COLUMNS)


def enrich_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.enrich_payments(ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir))


def sort_by_group_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_rows(summary_by_name(spark, data_dir), ["name"]).select("row_no", "name", "owed", "received")


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.account_balances(debtor_accounts(spark, data_dir), ledger_entries(spark, data_dir))


def orphan_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.orphan_payment_totals(ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.duplicate_customer_ids(debtor_accounts(spark, data_dir))


def shared_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return financial.shared_customer_names(debtor_accounts(spark, data_dir))


def financial_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both financial sheets as CSV datasets, then return them as one DataFrame."""
    out = run_folder(spark, "financial-report")
    sheets = reports.financial_sheets(ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir))
    report = reports.materialize(spark, reports.financial_report_from_sheets(sheets), f"{out}/report")
    reports.publish_sheets(reports.financial_exports_of_sheets(sheets), f"{out}/sheets")
    return report


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four report sheets and read back their headers and row counts."""
    out = run_folder(spark, "export-report")
    financial_sheets = reports.financial_sheets(ledger_entries(spark, data_dir), debtor_accounts(spark, data_dir))
    debtor_sheets = reports.debtor_sheets(customer_lines(spark, data_dir), payment_lines(spark, data_dir))
    sheets = reports.financial_exports_of_sheets(financial_sheets)
    sheets.update(reports.debtor_exports_of_sheets(debtor_sheets))
    paths = reports.publish_sheets(sheets, f"{out}/sheets")
    return reports.read_back_sheets(spark, paths)


# -- loads ------------------------------------------------------------------------------
def run_database(spark: SparkSession, purpose: str) -> str:
    """A new database for one run's tables, below the shared checkpoint folder."""
    return create_database(spark, f"{purpose}_{uuid.uuid4().hex}", run_folder(spark, purpose))


def _loaded(spark: SparkSession, data_dir: str, purpose: str, fixed_width: bool = False) -> str:
    """The name of a database that all landed files are loaded into."""
    database = run_database(spark, purpose)
    load.load_ledger(database, customer_lines(spark, data_dir), payment_lines(spark, data_dir), fixed_width)
    return database


def load_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    database = run_database(spark, "load_ledger")
    return load.load_ledger(database, customer_lines(spark, data_dir), payment_lines(spark, data_dir))


def write_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(f"{_loaded(spark, data_dir, 'write_customers')}.{load.CUSTOMERS}")


def write_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(f"{_loaded(spark, data_dir, 'write_payments')}.{load.PAYMENTS}")


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments twice into one table; the second load replaces the first."""
    database = run_database(spark, "full_refresh")
    lines = payment_lines(spark, data_dir)
    load.refresh_payments(database, lines)
    return load.refresh_payments(database, lines)


def load_ledger_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(f"{_loaded(spark, data_dir, 'load_fixed_width', fixed_width=True)}.{load.CUSTOMERS}")


def load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files, then publish the financial report from the loaded tables."""
    database = _loaded(spark, data_dir, "load_and_report")
    out = run_folder(spark, "load_and_report")
    sheets = reports.financial_sheets(spark.table(f"{database}.{load.PAYMENTS}"), spark.table(f"{database}.{load.CUSTOMERS}"))
    report = reports.materialize(spark, reports.financial_report_from_sheets(sheets), f"{out}/report")
    reports.publish_sheets(reports.financial_exports_of_sheets(sheets), f"{out}/sheets")
    return report
