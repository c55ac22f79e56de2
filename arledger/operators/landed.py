"""Records read from landed customer and payment lines.

Report-rule readers keep text ids exactly as landed ('017' and '17' are two
customers), as the debtor report does; load-rule readers type every field for
the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arledger.functions import (
    field,
    normalize_phone,
    parse_int64,
    parse_paid_flag,
    sentinel_if_empty,
)
from arledger.functions import owed, received
from arledger.functions.measures import TOTAL_TYPE
from arledger.operators.validation import (
    LOAD_RULES,
    REPORT_RULES,
    accepted_lines,
    check_lines,
    line_order_key,
)

_F = "fields"


def report_customer_lines(customer_lines: DataFrame) -> DataFrame:
    """Accepted customer lines under the report rules: id text and name with line order."""
    checked = check_lines(customer_lines, "customers", REPORT_RULES)
    return accepted_lines(checked).select(
        "line_id",
        "file_name",
        "line_no",
        field(_F, 0).alias("id"),
        field(_F, 4).alias("name"),
    )


def payment_facts(payment_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted payment lines under the report rules, one row per line.

    ``customer_id`` is the exact text of field 0; field 2 is skipped.  ``keep``
    names columns of the lines to carry along.
    """
    checked = check_lines(payment_lines, "payments", REPORT_RULES)
    return accepted_lines(checked).select(
        "line_id",
        field(_F, 0).alias("customer_id"),
        "payment_date",
        "amount",
        parse_paid_flag(field(_F, 4)).alias("paid"),
        *keep,
    )


def read_customers(customer_lines: DataFrame) -> DataFrame:
    """Accepted customer lines under the load rules, fields 0-4 as raw text."""
    checked = check_lines(customer_lines, "customers", LOAD_RULES)
    return accepted_lines(checked).select(
        "line_id",
        "file_name",
        "line_no",
        field(_F, 0).alias("id_text"),
        field(_F, 1).alias("extra1"),
        field(_F, 2).alias("extra2"),
        field(_F, 3).alias("phone"),
        field(_F, 4).alias("name"),
    )


def read_payments(payment_lines: DataFrame) -> DataFrame:
    """Accepted payment lines under the load rules, typed."""
    checked = check_lines(payment_lines, "payments", LOAD_RULES)
    return typed_payments(accepted_lines(checked))


def typed_payments(checked_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type checked, well-formed payment lines (keeps ``line_id`` and the columns in ``keep``)."""
    return checked_lines.select(
        "line_id",
        parse_int64(field(_F, 0)).alias("customer_id"),
        "payment_date",
        parse_int64(field(_F, 2)).alias("extra"),
        "amount",
        parse_paid_flag(field(_F, 4)).alias("paid"),
        *keep,
    )


def typed_customers(raw_customers: DataFrame) -> DataFrame:
    """Stored form of raw customer records (from :func:`read_customers`).

    Empty extra1/extra2 become -1, an empty phone '-1', an all-digit phone
    loses its leading zeros; the name is kept unchanged.
    """
    return raw_customers.select(
        "line_id",
        parse_int64("id_text").alias("id"),
        _int64_or_sentinel("extra1").alias("extra1"),
        _int64_or_sentinel("extra2").alias("extra2"),
        F.when(F.col("phone") == "", F.lit("-1"))
        .otherwise(normalize_phone("phone"))
        .alias("phone"),
        F.col("name"),
    )


def _int64_or_sentinel(text: str):
    # An empty optional number is stored as the sentinel -1.
    return F.when(F.col(text) == "", F.lit(-1).cast("bigint")).otherwise(parse_int64(text))


def fill_sentinels(raw_customers: DataFrame) -> DataFrame:
    """Fields 1-3 as text, '-1' where empty ('0' and '0000' stay)."""
    return raw_customers.select(
        "line_id",
        sentinel_if_empty("extra1").alias("extra1"),
        sentinel_if_empty("extra2").alias("extra2"),
        sentinel_if_empty("phone").alias("phone"),
    )


def _accepted_groups(
    per_file_key: DataFrame, scope: tuple[str, ...] = ("file_name",), few_rows_per_file: bool = False
) -> DataFrame:
    """Rows of a per-(file, key) aggregate whose file holds no malformed line.

    ``scope`` names the columns that identify one file's rows (the file, plus
    a grouping-set tag when there is one).

    When each file has few rows in the aggregate (``few_rows_per_file``, as
    with one row per calendar day), the file's malformed count is a window sum
    over them.  The lines are then parsed and scanned only once.

    Otherwise a file holding a third of all lines could also hold a third of
    the aggregate (one row per customer id, say), and a window over the file
    would put all of those rows in one task.  So the aggregate is checkpointed
    to the shared checkpoint folder.  The per-file malformed counts come from a
    partial ``groupBy`` over the checkpoint (one row per file).  Survivors are
    kept with a left-semi join on the file: a broadcast when the verdicts are
    small, otherwise a shuffle join whose hot file adaptive execution splits
    across tasks.  The checkpoint also stops the semi-join from re-parsing the
    lines.
    """
    if few_rows_per_file:
        file_bad = F.sum("bad_lines").over(Window.partitionBy(*scope))
        return per_file_key.withColumn("__file_bad", file_bad).where(F.col("__file_bad") == 0).drop("__file_bad")
    staged = per_file_key.checkpoint(eager=True)
    good_files = (
        staged.groupBy(*scope)
        .agg(F.sum("bad_lines").alias("__file_bad"))
        .where(F.col("__file_bad") == 0)
        .select(*scope)
    )
    return staged.join(good_files, list(scope), "left_semi")


def _parsed_payments(payment_lines: DataFrame, rules: str) -> DataFrame:
    # Each line parsed once: its file, whether it is malformed, and the report fields.
    checked = check_lines(payment_lines, "payments", rules)
    return checked.select(
        "file_name",
        F.col("reason").isNotNull().alias("bad"),
        field(_F, 0).alias("customer_id"),
        "payment_date",
        "amount",
        parse_paid_flag(field(_F, 4)).alias("paid"),
    )


def _per_file_measures() -> list:
    return [
        F.count_if("bad").alias("bad_lines"),
        F.count(F.lit(1)).alias("lines"),
        owed(),
        received(),
        F.min("payment_date").alias("first_date"),
        F.max("payment_date").alias("last_date"),
    ]


def _merged_measures() -> list:
    return [
        F.sum("lines").alias("lines"),
        F.sum("owed").cast(TOTAL_TYPE).alias("owed"),
        F.sum("received").cast(TOTAL_TYPE).alias("received"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def payment_totals(payment_lines: DataFrame, keys: list[str], rules: str = REPORT_RULES) -> DataFrame:
    """Owed, received, line count and date range per key over accepted payment files.

    One pass over the lines: each line is parsed once and aggregated by (file,
    key), combined on every map task before the shuffle, together with the
    count of malformed lines.  Rejected files are then dropped from that much
    smaller aggregate (see :func:`_accepted_groups`), and the survivors are
    summed per key.  A hot key is combined on each map task, so it never lands
    whole in one task.  ``keys`` are
    columns of :func:`payment_facts` (``customer_id`` as text,
    ``payment_date``).
    """
    per_file_key = _parsed_payments(payment_lines, rules).groupBy("file_name", *keys).agg(*_per_file_measures())
    by_day = list(keys) == ["payment_date"]
    return _accepted_groups(per_file_key, few_rows_per_file=by_day).groupBy(*keys).agg(*_merged_measures())


def payment_totals_sets(
    payment_lines: DataFrame, key_sets: list[list[str]], rules: str = REPORT_RULES
) -> DataFrame:
    """:func:`payment_totals` for several key lists from one read of the lines.

    The lines are parsed once and aggregated under grouping sets of (file,
    keys) for every list, so a report needing totals per date and per
    customer scans the payment lines once instead of once per list.  The
    result holds every key column of every list plus ``key_set``, the index
    of the list a row belongs to (its other key columns are null).
    """
    keys = list(dict.fromkeys(k for ks in key_sets for k in ks))
    # grouping_id() over (file_name, *keys) sets bit (n-1-i) for key i that a
    # row's grouping set leaves out; file_name, always grouped, adds nothing.
    level = F.grouping_id()
    set_of_level = None
    for index, ks in enumerate(key_sets):
        mask = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in ks)
        set_of_level = (F.when(level == mask, F.lit(index)) if set_of_level is None
                        else set_of_level.when(level == mask, F.lit(index)))
    per_file_key = (
        _parsed_payments(payment_lines, rules)
        .groupingSets([["file_name", *ks] for ks in key_sets], "file_name", *keys)
        .agg(*_per_file_measures(), set_of_level.alias("key_set"))
    )
    by_day = all(list(ks) == ["payment_date"] for ks in key_sets)
    accepted = _accepted_groups(per_file_key, ("key_set", "file_name"), few_rows_per_file=by_day)
    return accepted.groupBy("key_set", *keys).agg(*_merged_measures())


def report_customers(customer_lines: DataFrame) -> DataFrame:
    """One row per landed id text over accepted customer files, in one pass.

    Columns: id; name, from the id's last line in line order; first_line_id;
    lines; first_seen and last_key, the line-order keys of its first and last
    line.  Lines are aggregated per (file, id) before the shuffle, rejected
    files are dropped from that aggregate, and the survivors are merged per id.
    """
    checked = check_lines(customer_lines, "customers", REPORT_RULES)
    order = line_order_key()
    per_file_id = checked.groupBy("file_name", field(_F, 0).alias("id")).agg(
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
        F.count(F.lit(1)).alias("lines"),
        F.max_by(field(_F, 4), order).alias("name"),
        F.max(order).alias("last_key"),
        F.min_by("line_id", order).alias("first_line_id"),
        F.min(order).alias("first_seen"),
    )
    return (
        _accepted_groups(per_file_id)
        .groupBy("id")
        .agg(
            F.max_by("name", "last_key").alias("name"),
            F.min_by("first_line_id", "first_seen").alias("first_line_id"),
            F.sum("lines").alias("lines"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_key").alias("last_key"),
        )
    )
