"""The financial report's operators, over the stored customers and payments tables.

Stored ids are integers.  A payment pairs with every stored customer row of
its id, so an id stored twice counts its payments twice; customers merge by
name.  Rows without a date or flag cannot be placed in the daily summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arledger.functions import owed, received
from arledger.functions.measures import TOTAL_TYPE, zero


PAYMENT_COLUMNS = ("customer_id", "payment_date", "extra", "amount", "paid")
CUSTOMER_COLUMNS = ("id", "extra1", "extra2", "phone", "name")


def drop_null_keys(payments: DataFrame) -> DataFrame:
    """Payments whose date and flag are both present."""
    return payments.where(F.col("payment_date").isNotNull() & F.col("paid").isNotNull())


def filter_by_status(payments: DataFrame) -> DataFrame:
    """Each payment with a flag, labelled 'owed' (unpaid) or 'received' (paid)."""
    status = F.when(F.col("paid"), F.lit("received")).otherwise(F.lit("owed"))
    return payments.where(F.col("paid").isNotNull()).select(
        status.alias("status"), "customer_id", "payment_date", "amount"
    )


def totals_by_date_status(payments: DataFrame) -> DataFrame:
    """Sum of amounts per (date, flag); 0 when every amount is null."""
    return (
        drop_null_keys(payments)
        .groupBy("payment_date", "paid")
        .agg(F.coalesce(F.sum("amount"), zero()).cast(TOTAL_TYPE).alias("total"))
    )


def pivot_status(payments: DataFrame) -> DataFrame:
    """One row per date with ``unpaid_total`` and ``paid_total``.

    A total is null when the date has no row with that flag, and 0 when it has
    such rows whose amounts are all null.  Conditional sums give the pivot in a
    single aggregation (one shuffle) instead of aggregate-then-pivot.
    """

    def total(flag_value: bool):
        flag = F.col("paid") if flag_value else ~F.col("paid")
        return F.when(
            F.count_if(flag) > 0, F.coalesce(F.sum(F.when(flag, F.col("amount"))), zero())
        ).cast(TOTAL_TYPE)

    return (
        drop_null_keys(payments)
        .groupBy("payment_date")
        .agg(total(False).alias("unpaid_total"), total(True).alias("paid_total"))
    )


def fill_zero(pivoted: DataFrame) -> DataFrame:
    """Replace empty pivot cells with 0."""
    return pivoted.select(
        "payment_date",
        F.coalesce("unpaid_total", zero()).alias("unpaid_total"),
        F.coalesce("paid_total", zero()).alias("paid_total"),
    )


def daily_summary(payments: DataFrame) -> DataFrame:
    """Owed and received per payment date, unknown customers included."""
    return drop_null_keys(payments).groupBy("payment_date").agg(owed(), received())


def label_status_columns(payments: DataFrame) -> DataFrame:
    """The daily summary, leaving out the column of a status that never occurs.

    Which columns exist depends on the data, so this runs one small job (a
    single-row aggregate) to find the statuses present.
    """
    kept = drop_null_keys(payments)
    present = kept.agg(
        F.max((~F.col("paid")).cast("int")).alias("unpaid"),
        F.max(F.col("paid").cast("int")).alias("paid"),
    ).first()
    columns = ["payment_date"]
    if present["unpaid"] == 1:
        columns.append("owed")
    if present["paid"] == 1:
        columns.append("received")
    return daily_summary(payments).select(*columns)


def enrich_payments(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Every payment with the stored record(s) of its customer, or nulls.

    Adaptive execution splits the partition of a customer that holds a large
    share of the payments, and that of payments without an id.
    """
    customers = customers.select(*CUSTOMER_COLUMNS)
    return payments.select(*PAYMENT_COLUMNS).join(customers, F.col("customer_id") == customers["id"], "left")


def totals_per_customer(payments: DataFrame) -> DataFrame:
    """Owed and received per stored customer id (null flags and amounts add nothing)."""
    return payments.groupBy("customer_id").agg(owed(), received())


def summary_by_name(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Owed and received per customer name.

    Equivalent to joining every payment to every customer row of its id and
    grouping by name, but the payments are first reduced to one row per id, so
    the join and the name grouping never see a hot key.  A name whose payments
    all lack a flag still appears, with zeros.
    """
    per_id = totals_per_customer(payments).where(F.col("customer_id").isNotNull())
    pairs = customers.select("id", "name").where(F.col("name").isNotNull()).join(
        per_id, F.col("id") == F.col("customer_id"), "inner"
    )
    return pairs.groupBy("name").agg(
        F.sum("owed").cast(TOTAL_TYPE).alias("owed"),
        F.sum("received").cast(TOTAL_TYPE).alias("received"),
    )


def account_balances(customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Owed and received per distinct stored customer id, customers without payments included."""
    accounts = (
        customers.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("name").alias("name"))
    )
    per_id = totals_per_customer(payments)
    joined = accounts.join(per_id, accounts["id"] == per_id["customer_id"], "left")
    return joined.select(
        accounts["id"],
        "name",
        F.coalesce(per_id["owed"], zero()).alias("owed"),
        F.coalesce(per_id["received"], zero()).alias("received"),
    )


def orphan_payment_totals(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id missing from the customers table: rows, owed, received."""
    per_id = (
        payments.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("rows"), owed(), received())
    )
    known = customers.where(F.col("id").isNotNull()).select(F.col("id").alias("customer_id"))
    return per_id.join(known, "customer_id", "left_anti")


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Ids stored on two or more rows, with the number of distinct names."""
    return (
        customers.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("name").alias("names"))
        .where(F.col("rows") >= 2)
    )


def shared_customer_names(customers: DataFrame) -> DataFrame:
    """Names carried by two or more distinct ids (exact text comparison)."""
    return (
        customers.where(F.col("id").isNotNull() & F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("id").alias("ids"))
        .where(F.col("ids") >= 2)
    )
