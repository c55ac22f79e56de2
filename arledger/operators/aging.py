"""Receivables by age and month, and payments dated long before they landed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.functions.measures import TOTAL_TYPE
from arledger.operators.debtor import daily_ledger
from arledger.operators.landed import payment_facts

# Days past the payment date, both ends included.
AGE_COLUMNS = {"days_0_30": (0, 30), "days_31_60": (31, 60), "days_61_90": (61, 90), "days_over_90": (91, None)}


def monthly_ledger(payment_lines: DataFrame) -> DataFrame:
    """Owed and received per calendar month of payment date (its first day)."""
    month = F.trunc("payment_date", "month").alias("month")
    return daily_ledger(payment_lines).groupBy(month).agg(
        F.sum("owed").cast(TOTAL_TYPE).alias("owed"), F.sum("received").cast(TOTAL_TYPE).alias("received")
    )


def customer_aging(payments: DataFrame, customers: DataFrame, as_of: datetime.date) -> DataFrame:
    """Unpaid amount per customer id by days past the payment date, as of a given day.

    Charges dated later, and rows without id, date or flag, aren't counted.  An id
    stored twice counts once, under the first of its names in sort order.
    """
    open_charges = payments.where(
        ~F.col("paid") & F.col("customer_id").isNotNull() & (F.col("payment_date") <= F.lit(as_of))
    ).withColumn("age", F.datediff(F.lit(as_of), "payment_date"))

    def owed(when=None):
        amount = F.col("amount") if when is None else F.when(when, F.col("amount"))
        return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)

    columns = [
        owed((F.col("age") >= low) & (F.lit(True) if high is None else F.col("age") <= high)).alias(name)
        for name, (low, high) in AGE_COLUMNS.items()
    ]
    per_id = open_charges.groupBy("customer_id").agg(*columns, owed().alias("total"))
    names = customers.groupBy(F.col("id").alias("customer_id")).agg(F.min("name").alias("name"))
    return per_id.join(names, "customer_id", "left").select("customer_id", "name", *AGE_COLUMNS, "total")


def late_payment_lines(payment_lines: DataFrame, max_days: int) -> DataFrame:
    """Accepted payment lines dated more than ``max_days`` before their file landed, by the UTC date."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.min("loaded_at")) / 86400).cast("int"))
    landed = payment_lines.groupBy("file_name").agg(utc_day.alias("landed_on"))
    facts = payment_facts(payment_lines, keep=("file_name", "line_no")).join(landed, "file_name")
    late = facts.withColumn("days_late", F.datediff("landed_on", "payment_date")).where(F.col("days_late") > max_days)
    return late.select(
        "line_id", "file_name", "line_no", "customer_id", "payment_date", "landed_on", "days_late", "amount", "paid"
    )
