"""Column expressions for parsing landed lines and rendering values.

All of them are built from ``pyspark.sql.functions``, so they run inside
whole-stage code generation on the executors; none is a Python UDF.
"""

from arledger.functions.parsing import (
    field,
    is_ascii_digits,
    pad_compact_date,
    parse_amount,
    parse_compact_date,
    parse_int64,
    parse_paid_flag,
    slash_compact_date,
    split_fields,
    strip_line,
)
from arledger.functions.rendering import (
    customer_label,
    display_date,
    format_iso_date,
    normalize_phone,
    payment_label,
    sentinel_if_empty,
)
from arledger.functions.measures import owed, received, status_sum

__all__ = [
    "customer_label",
    "display_date",
    "field",
    "format_iso_date",
    "is_ascii_digits",
    "normalize_phone",
    "owed",
    "pad_compact_date",
    "parse_amount",
    "parse_compact_date",
    "parse_int64",
    "parse_paid_flag",
    "payment_label",
    "received",
    "sentinel_if_empty",
    "slash_compact_date",
    "split_fields",
    "status_sum",
    "strip_line",
]
