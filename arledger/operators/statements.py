"""Statements of account, the ranking of debts, and payments that were delivered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import owed, received
from arledger.functions.measures import TOTAL_TYPE
from arledger.operators.financial import account_balances, drop_null_keys
from arledger.operators.landed import typed_payments
from arledger.operators.ordering import number_rows
from arledger.operators.validation import LOAD_RULES, accepted_lines, check_lines

PAYMENT_VALUES = ("customer_id", "payment_date", "extra", "amount", "paid")
#: Debtors whose running sum is taken in one task.
BLOCK_ROWS = 1 << 16


def customer_statements(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Charges per stored customer and date, with the amounts owed and received up to that date.

    Charges are summed per date first, so the running sums of a customer cover
    one row per date, however many charges there are.
    """
    daily = drop_null_keys(payments).groupBy("customer_id", "payment_date").agg(
        F.count("*").alias("charges"), owed(), received()
    )
    known = daily.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    so_far = Window.partitionBy("customer_id").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, 0)
    return known.select(
        "customer_id", "payment_date", "charges", "owed", "received",
        F.sum("owed").over(so_far).cast(TOTAL_TYPE).alias("owed_to_date"),
        F.sum("received").over(so_far).cast(TOTAL_TYPE).alias("received_to_date"),
    )


def debt_ranking(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Stored customers who owe something, largest debt first, with the running share of all debt.

    The running sum is taken within blocks of positions and raised by the sum of
    the blocks before, so no task sees all debtors.
    """
    debtors = account_balances(customers, payments).where("owed > 0").select("id", "owed")
    ranked = number_rows(debtors, [F.desc("owed"), "id"], "position", "bigint").withColumn(
        "block", F.floor((F.col("position") - 1) / BLOCK_ROWS)
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = ranked.groupBy("block").agg(F.sum("owed").alias("sum")).select(
        "block",
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"),
        F.sum("sum").over(Window.partitionBy()).cast(TOTAL_TYPE).alias("all"),
    )
    within = F.sum("owed").over(Window.partitionBy("block").orderBy("position"))
    summed = ranked.join(blocks, "block").withColumn("owed_so_far", (within + F.col("before")).cast(TOTAL_TYPE))
    share = F.col("owed_so_far").cast("double") / F.col("all").cast("double")
    return summed.select("position", "id", "owed", "owed_so_far", share.alias("share"))


def repeated_payments(payment_lines: DataFrame) -> DataFrame:
    """Accepted payments whose typed values occur on several lines, with the money counted again."""
    accepted = accepted_lines(check_lines(payment_lines, "payments", LOAD_RULES))
    per_file = typed_payments(accepted, keep=("file_name",)).groupBy(*PAYMENT_VALUES, "file_name").agg(
        F.count("*").alias("lines")
    )
    alike = per_file.groupBy(*PAYMENT_VALUES).agg(F.sum("lines").alias("lines"), F.count("file_name").alias("files"))
    surplus = (F.col("amount") * (F.col("lines") - 1)).cast(TOTAL_TYPE)
    return alike.where("lines > 1").withColumn("surplus", surplus)
