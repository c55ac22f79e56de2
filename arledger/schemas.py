"""Schemas of the landed line tables and the typed ledger tables."""

from pyspark.sql import types as T

# One row per physical line of a landed customer or payment file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Stored payments table (no key: rows may repeat).
PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("extra", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("paid", T.BooleanType()),
    ]
)

# Column types of the stored tables, as SQL DDL.
CUSTOMERS_DDL = "id BIGINT, extra1 BIGINT, extra2 BIGINT, phone VARCHAR(24), name VARCHAR(128)"
PAYMENTS_DDL = (
    "customer_id BIGINT, payment_date DATE, extra BIGINT, amount DECIMAL(18,2), paid BOOLEAN"
)

# The variant whose text columns are padded with blanks to their width.
FIXED_WIDTH_CUSTOMERS_DDL = "id BIGINT, extra1 BIGINT, extra2 BIGINT, phone CHAR(24), name CHAR(128)"

# Files handled by incremental loads: one row per file, loaded or rejected.
LOADED_FILES_DDL = "file_name STRING, kind STRING, lines BIGINT, accepted BOOLEAN"
