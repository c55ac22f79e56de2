"""Rendering of typed values as report and label text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from arledger.functions.parsing import is_ascii_digits

# Value stored for an empty optional customer field.
EMPTY_SENTINEL = "-1"

DISPLAY_DATE_FORMAT = "dd/MM/yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_date(date: Column | str) -> Column:
    """A date as 'dd/MM/yyyy' (zero-padded day and month); null stays null."""
    return F.date_format(_col(date), DISPLAY_DATE_FORMAT)


def format_iso_date(date: Column | str) -> Column:
    """A date as ISO 'yyyy-MM-dd' text."""
    return F.date_format(_col(date), ISO_DATE_FORMAT)


def sentinel_if_empty(text: Column | str) -> Column:
    """'-1' for an empty text; anything else, including '0000', unchanged."""
    c = _col(text)
    return F.when(c == "", F.lit(EMPTY_SENTINEL)).otherwise(c)


def normalize_phone(raw: Column | str) -> Column:
    """All-digit phone text without leading zeros (keeping one digit).

    Storing a phone as a number drops its leading zeros; this gives the same
    text.  Phones with other characters ('55-1234') or empty stay unchanged.
    """
    c = _col(raw)
    return F.when(is_ascii_digits(c), F.regexp_replace(c, "^0+(?=[0-9])", "")).otherwise(c)


def customer_label(id_text: Column | str, name: Column | str, phone: Column | str) -> Column:
    """``[id] "name" "phone"`` from the raw fields; quotes are not escaped."""
    return F.concat(
        F.lit("["), _col(id_text), F.lit('] "'), _col(name), F.lit('" "'), _col(phone), F.lit('"')
    )


def payment_label(
    customer_id: Column | str,
    payment_date: Column | str,
    amount: Column | str,
    paid: Column | str,
) -> Column:
    """``[id] "yyyy-MM-dd" "amount" "True"`` for a stored payment; null if a part is null."""
    flag = F.when(_col(paid), F.lit("True")).when(~_col(paid), F.lit("False"))
    return F.concat(
        F.lit("["),
        _col(customer_id).cast("string"),
        F.lit('] "'),
        format_iso_date(payment_date),
        F.lit('" "'),
        _col(amount).cast("decimal(18,2)").cast("string"),
        F.lit('" "'),
        flag,
        F.lit('"'),
    )
