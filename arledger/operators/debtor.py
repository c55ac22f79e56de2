"""The debtor report's operators: balances and daily totals from landed files.

Customer ids are the exact landed text, so '017' and '17' are different
customers.  A customer listed again later keeps one row and takes the later
name.  Payments of ids that no customer line lists count in the daily totals
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.functions import display_date
from arledger.operators.landed import payment_totals, payment_totals_sets
from arledger.functions.measures import zero
from arledger.operators.validation import line_order_key


def customer_directory(customers: DataFrame) -> DataFrame:
    """Every landed customer id with its name and two zero balances.

    ``customers`` is :func:`report_customers`.
    """
    return customers.select("id", "name", zero().alias("owed"), zero().alias("received"))


def totals_per_customer_id(payment_lines: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Owed and received per customer id text over accepted payment files.

    ``totals`` are the lines' totals per id if they are already computed.
    """
    if totals is None:
        totals = payment_totals(payment_lines, ["customer_id"])
    return totals.select("customer_id", "owed", "received")


def attach_totals(directory: DataFrame, totals: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep every directory row, taking its id's totals or zeros.

    Both sides hold one row per id, so this join has no hot key.  ``keep``
    names further directory columns to carry through.
    """
    joined = directory.select("id", "name", *keep).join(
        totals, directory["id"] == totals["customer_id"], "left"
    )
    return joined.select(
        "id",
        "name",
        F.coalesce(totals["owed"], zero()).alias("owed"),
        F.coalesce(totals["received"], zero()).alias("received"),
        *keep,
    )


def customer_balances(
    customers: DataFrame, payment_lines: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Owed and received per landed customer id, every customer listed.

    ``customers`` is :func:`report_customers`; the result keeps its
    ``first_seen`` column for report ordering.  ``totals`` are per-id totals
    already computed (see :func:`ledger_and_customer_totals`); without them
    the payment lines are aggregated here.
    """
    if totals is None:
        totals = totals_per_customer_id(payment_lines)
    # One join carries first_seen along, so the customers are read once.
    return attach_totals(customers, totals, keep=("first_seen",))


def with_date_label(per_date: DataFrame) -> DataFrame:
    return per_date.select(
        "payment_date", display_date("payment_date").alias("date_label"), "owed", "received"
    )


def daily_ledger(payment_lines: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Owed and received per payment date of accepted payment files, with a dd/MM/yyyy label.

    ``totals`` are the lines' totals per date if they are already computed.
    """
    if totals is None:
        totals = payment_totals(payment_lines, ["payment_date"])
    return with_date_label(totals)


def ledger_and_customer_totals(payment_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The daily ledger and the per-id totals from one read of the payment lines.

    Both aggregates come from one grouping-set pass and are checkpointed to
    the shared checkpoint folder (one row per date plus one per id, far fewer
    than the lines), so the two sheets of the debtor report read them without
    scanning the payment lines twice.
    """
    both = payment_totals_sets(payment_lines, [["payment_date"], ["customer_id"]])
    # Nothing is left out of a checkpoint later on, so only the columns in use go into it.
    both = both.select("key_set", "payment_date", "customer_id", "owed", "received").checkpoint(eager=True)
    ledger = daily_ledger(payment_lines, both.where(F.col("key_set") == 0))
    per_id = totals_per_customer_id(payment_lines, both.where(F.col("key_set") == 1))
    return ledger, per_id


def distinct_dates(payment_lines: DataFrame) -> DataFrame:
    """Dates carrying at least one accepted payment line."""
    return payment_totals(payment_lines, ["payment_date"]).select("payment_date")


def known_customer_payments(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments whose id text is listed by some customer line (each kept once)."""
    return facts.join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"
    ).select("line_id", "customer_id", "payment_date", "amount", "paid")


def orphan_payment_lines(payment_lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Per unknown customer id text: lines, owed, received, first and last date.

    The per-id aggregate comes first (combined on each map task), so the
    anti-join sees one row per id however skewed the payments are.
    """
    per_id = payment_totals(payment_lines, ["customer_id"]).select(
        "customer_id", "lines", "owed", "received", "first_date", "last_date"
    )
    return per_id.join(
        customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti"
    )


def relisted_customer_ids(report_customers: DataFrame) -> DataFrame:
    """Ids carried by two or more accepted customer lines."""
    return (
        report_customers.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("name").alias("names"),
            F.count_distinct("file_name").alias("files"),
            F.max_by("name", line_order_key()).alias("last_name"),
        )
        .where(F.col("lines") >= 2)
    )
