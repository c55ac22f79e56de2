"""Parsing of landed customer and payment lines into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a landed line: Python's notion of white
# space (str.strip), i.e. the Unicode White_Space set plus the four ASCII
# information separators 0x1C-0x1F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

FIELD_SEPARATOR = ";"

# Largest value a 64-bit signed integer column holds.
INT64_MAX_DIGITS = 19

# An amount: optional sign, digits with an optional decimal point and fraction
# (either side of the point may be empty, not both), optional exponent.
PLAIN_AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
EXPONENT_AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]+\z"

# The exponent of an amount that has one.
EXPONENT_PATTERN = r"[eE]([+-]?[0-9]+)\z"

# Exact money type of stored amounts: 16 integer digits and cents.
AMOUNT_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line(line: Column | str) -> Column:
    """Remove white space from both ends of a line, never from inside it.

    ``btrim`` strips any of the listed characters without a regex engine.
    """
    return F.btrim(_col(line), F.lit(WHITESPACE))


def split_fields(stripped: Column | str) -> Column:
    """Split a stripped line on ';', keeping empty fields (a blank line gives [''])."""
    return F.split(_col(stripped), FIELD_SEPARATOR, -1)


def field(fields: Column | str, index: int) -> Column:
    """Field ``index`` (0-based) of a split line; null when the line is shorter."""
    return F.get(_col(fields), index)


def is_ascii_digits(text: Column | str) -> Column:
    """True when the text is one or more ASCII digits (null stays null)."""
    return _col(text).rlike(r"^[0-9]+\z")


def parse_int64(text: Column | str) -> Column:
    """ASCII digits as a 64-bit integer; null for anything else or on overflow.

    Leading zeros are dropped ('0000' is 0, '017' is 17).
    """
    c = _col(text)
    return F.when(is_ascii_digits(c), c.try_cast("bigint"))


def pad_compact_date(raw: Column | str) -> Column:
    """Prefix '0' to a compact date of exactly seven characters (a one-digit day)."""
    c = _col(raw)
    return F.when(F.length(c) == 7, F.concat(F.lit("0"), c)).otherwise(c)


def parse_compact_date(raw: Column | str) -> Column:
    """A compact ``[d]dMMyyyy`` date as a DateType, null when it is not a real date.

    After padding, the text must be exactly eight ASCII digits forming a valid
    calendar day in year 0001 or later.
    """
    padded = pad_compact_date(raw)
    # A cast of ISO text is several times faster than a parse by pattern.
    iso = F.concat_ws("-", F.substring(padded, 5, 4), F.substring(padded, 3, 2), F.substring(padded, 1, 2))
    return F.when(padded.rlike(r"^[0-9]{8}\z") & (F.substring(padded, 5, 4) != "0000"), iso.try_cast("date"))


def slash_compact_date(raw: Column | str) -> Column:
    """Padded compact date as 'dd/MM/rest' without validating it.

    Missing pieces are empty: '' gives '//' and '112015' gives '11/20/15'.
    """
    padded = pad_compact_date(raw)
    return F.concat_ws(
        "/",
        F.substring(padded, 1, 2),
        F.substring(padded, 3, 2),
        F.substring(padded, 5, 2**31 - 1),
    )


def parse_amount(raw: Column | str) -> Column:
    """A landed amount as exact ``decimal(18,2)``, null when malformed.

    Rounds half away from zero to cents; 'nan', 'inf', '1,5' and '' are null,
    as is any value with more than 16 integer digits after rounding.  Only
    amounts with an exponent take the longer way (:func:`_exponent_amount`).
    """
    c = _col(raw)
    return F.when(c.rlike(PLAIN_AMOUNT_PATTERN), c.try_cast(AMOUNT_TYPE)).when(
        c.rlike(EXPONENT_AMOUNT_PATTERN), _exponent_amount(c)
    )


def _exponent_amount(c: Column) -> Column:
    """The value of an amount with an exponent.

    An exponent far beyond the text's own length decides the value by itself:
    writing such a number out could take a task forever.
    """
    text = F.regexp_extract(c, EXPONENT_PATTERN, 1)
    lowest = F.when(text.startswith("-"), F.lit(-(1 << 40))).otherwise(F.lit(1 << 40))
    exponent = F.coalesce(text.try_cast("bigint"), lowest)
    near = exponent.between(-F.length(c) - 20, F.length(c) + 20)
    vanishes = (exponent < 0) | ~c.rlike(r"^[+-]?[0.]*[1-9]")
    return F.when(near, c.try_cast(AMOUNT_TYPE)).when(vanishes, F.lit(0).cast(AMOUNT_TYPE))


def parse_paid_flag(flag: Column | str) -> Column:
    """Only the exact text 't' means paid; every other value, or none, is unpaid."""
    return F.coalesce(_col(flag) == F.lit("t"), F.lit(False))
