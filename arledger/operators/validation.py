"""Line rules for landed files and whole-file acceptance.

Two rule sets apply to the same landed lines:

* the **load rules** decide what may be stored in the typed tables: every
  field that is stored must convert, and text must fit its column;
* the **report rules** are those of the debtor report, which reads the files
  directly and only needs enough fields plus, for payments, a valid date and
  amount.

Under both, one malformed line rejects its whole file.  Verdicts are computed
per file with a partially aggregated ``groupBy(file_name)`` (one row per file),
and accepted lines are kept with a semi-join on that verdict table.  While the
table is small enough to broadcast, the lines aren't shuffled; beyond that,
adaptive execution splits the partition of a huge file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arledger.functions import (
    field,
    parse_amount,
    parse_compact_date,
    parse_int64,
    split_fields,
    strip_line,
)

LOAD_RULES = "load"
REPORT_RULES = "report"

# Widest text the typed customers table stores (characters).
PHONE_MAX_CHARS = 24
NAME_MAX_CHARS = 128

CUSTOMER_FIELD_COUNT = 5
PAYMENT_FIELD_COUNT = 5

# Line order inside the landed files: file, then line number, then landing id.
LINE_ORDER = ("file_name", "line_no", "line_id")


def line_order_key() -> Column:
    """A comparable struct giving the line order of a landed line."""
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (split stripped line) and ``n_fields`` to a line table."""
    fields = split_fields(strip_line("line"))
    return lines.withColumn("fields", fields).withColumn("n_fields", F.size("fields"))


def split_payment_lines(lines: DataFrame) -> DataFrame:
    """:func:`split_lines` of payment lines, with their ``payment_date`` and ``amount`` (null when malformed).

    Both are columns of their own, so that the check of a line and its values
    share one parse.
    """
    return split_lines(lines).withColumns(
        {"payment_date": parse_compact_date(field("fields", 1)), "amount": parse_amount(field("fields", 3))}
    )


def _empty_or_int64(text: Column) -> Column:
    return (text == "") | parse_int64(text).isNotNull()


def customer_reason(rules: str = LOAD_RULES) -> Column:
    """Why a split customer line is malformed, or null when it is well formed.

    Load rules, first that applies: 'short' (fewer than five fields),
    'bad_number' (id not ASCII digits within 64 bits, or extra1/extra2 neither
    empty nor such digits), 'too_long' (phone over 24 or name over 128
    characters).  Report rules only check the field count.
    """
    f = F.col("fields")
    short = F.col("n_fields") < CUSTOMER_FIELD_COUNT
    if rules == REPORT_RULES:
        return F.when(short, F.lit("short"))
    bad_number = (
        parse_int64(field(f, 0)).isNull()
        | ~_empty_or_int64(field(f, 1))
        | ~_empty_or_int64(field(f, 2))
    )
    too_long = (F.length(field(f, 3)) > PHONE_MAX_CHARS) | (
        F.length(field(f, 4)) > NAME_MAX_CHARS
    )
    return (
        F.when(short, F.lit("short"))
        .when(bad_number, F.lit("bad_number"))
        .when(too_long, F.lit("too_long"))
    )


def payment_reason(rules: str = LOAD_RULES) -> Column:
    """Why a payment line from :func:`split_payment_lines` is malformed, or null when it is well formed.

    Load rules, first that applies: 'short', 'bad_customer_id' (field 0 not
    ASCII digits within 64 bits), 'bad_date' (field 1 not a real compact date),
    'bad_extra' (field 2 like field 0; empty is bad), 'bad_amount' (field 3).
    Report rules check only the field count, the date and the amount.  The
    paid flag never makes a line malformed.
    """
    f = F.col("fields")
    short = F.col("n_fields") < PAYMENT_FIELD_COUNT
    bad_date = F.col("payment_date").isNull()
    bad_amount = F.col("amount").isNull()
    if rules == REPORT_RULES:
        return (
            F.when(short, F.lit("short"))
            .when(bad_date, F.lit("bad_date"))
            .when(bad_amount, F.lit("bad_amount"))
        )
    return (
        F.when(short, F.lit("short"))
        .when(parse_int64(field(f, 0)).isNull(), F.lit("bad_customer_id"))
        .when(bad_date, F.lit("bad_date"))
        .when(parse_int64(field(f, 2)).isNull(), F.lit("bad_extra"))
        .when(bad_amount, F.lit("bad_amount"))
    )


def check_lines(lines: DataFrame, kind: str, rules: str = LOAD_RULES) -> DataFrame:
    """Split every line and add ``reason`` (null for a well-formed line).

    ``kind`` is 'customers' or 'payments'; payment lines also get their date and amount.
    """
    if kind == "customers":
        return split_lines(lines).withColumn("reason", customer_reason(rules))
    return split_payment_lines(lines).withColumn("reason", payment_reason(rules))


def file_verdicts(checked: DataFrame) -> DataFrame:
    """One row per file: lines, malformed, accepted, first bad line and its reason."""
    bad = F.col("reason").isNotNull()
    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("malformed"),
        F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line_no"),
        F.min_by(
            F.col("reason"),
            F.when(bad, F.struct(F.col("line_no"), F.col("line_id"))),
        ).alias("first_reason"),
    ).withColumn("accepted", F.col("malformed") == 0)


def accepted_lines(checked: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """The lines of files without a malformed line (all their lines, repeats kept)."""
    if verdicts is None:
        verdicts = file_verdicts(checked)
    good_files = verdicts.where("accepted").select("file_name")
    return checked.join(good_files, "file_name", "left_semi")


def quarantine(checked: DataFrame) -> DataFrame:
    """Malformed lines with their reason, raw line unchanged."""
    return checked.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "line", "reason"
    )
