"""Aggregate expressions for the owed and received measures.

A payment row is a charge that is either wholly paid or wholly owed.  Debt is
the sum of the unpaid rows; paid rows are never subtracted from it.  Sums of
``decimal(18,2)`` amounts are exact ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(28,2)"


def zero() -> Column:
    """A zero total of the total type."""
    return F.lit(0).cast(TOTAL_TYPE)


def status_sum(paid_value: bool, amount: str = "amount", paid: str = "paid") -> Column:
    """Sum of amounts whose flag equals ``paid_value``; 0 when there are none.

    A null flag matches neither status and a null amount adds nothing.
    """
    flag = F.col(paid) if paid_value else ~F.col(paid)
    return F.coalesce(
        F.sum(F.when(flag, F.col(amount))), F.lit(0).cast(TOTAL_TYPE)
    ).cast(TOTAL_TYPE)


def owed(amount: str = "amount", paid: str = "paid") -> Column:
    """Sum of unpaid amounts, 0 when none."""
    return status_sum(False, amount, paid).alias("owed")


def received(amount: str = "amount", paid: str = "paid") -> Column:
    """Sum of paid amounts, 0 when none."""
    return status_sum(True, amount, paid).alias("received")
