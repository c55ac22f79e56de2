"""Streams that need no whole files: malformed lines, and totals of stored payment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from arledger.functions.measures import TOTAL_TYPE
from arledger.operators import financial
from arledger.operators.validation import LOAD_RULES, check_lines, quarantine
from arledger.sources.tables import create_table, write_run

DAILY_SUMMARY = "daily_summary"
PAYMENTS_PER_CUSTOMER = "payments_per_customer"
_TRIGGER_ONCE = {"availableNow": True}
_TOTALS_DDL = "owed DECIMAL(28,2), received DECIMAL(28,2)"


def start_quarantine(
    spark: SparkSession,
    customer_stream: DataFrame,
    payment_stream: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write malformed lines (load rules) to a Parquet folder as they arrive.

    Each line is judged on its own, so no file needs to be complete.  The
    file sink commits every batch to its own log, so the folder holds each
    malformed line exactly once across restarts.
    """
    bad_customers = quarantine(check_lines(customer_stream, "customers", LOAD_RULES)).withColumn(
        "kind", F.lit("customers")
    )
    bad_payments = quarantine(check_lines(payment_stream, "payments", LOAD_RULES)).withColumn(
        "kind", F.lit("payments")
    )
    stream = bad_customers.unionByName(bad_payments).select(
        "kind", "line_id", "file_name", "line_no", "line", "reason"
    )
    writer = stream.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or _TRIGGER_ONCE)).start()


def _start_totals(totals: DataFrame, table: str, key: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Write the totals that each batch changed.

    The stream's state holds one row per key.  There is no watermark, so a row
    with an old date still counts.
    """
    create_table(totals.sparkSession, table, f"{key}, {_TOTALS_DDL}", "batch BIGINT")
    stream = totals.writeStream.outputMode("update").foreachBatch(lambda changed, batch: write_run(changed, table, batch))
    return stream.option("checkpointLocation", checkpoint).trigger(**(trigger or _TRIGGER_ONCE)).start()


def _latest(totals: DataFrame, key: str) -> DataFrame:
    latest = totals.groupBy(key).agg(F.max_by(F.struct("owed", "received"), "batch").alias("latest"))
    return latest.select(key, "latest.*")


def start_daily_summary(payment_rows: DataFrame, database: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep owed and received per date of appended payment rows up to date."""
    summary = financial.daily_summary(payment_rows)
    return _start_totals(summary, f"{database}.{DAILY_SUMMARY}", "payment_date DATE", checkpoint, trigger)


def read_daily_summary(spark: SparkSession, database: str) -> DataFrame:
    """The summary per date as of the last batch."""
    return _latest(spark.table(f"{database}.{DAILY_SUMMARY}"), "payment_date")


def start_summary_by_name(payment_rows: DataFrame, database: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep owed and received per customer id of appended payment rows up to date.

    Rows are added up on each task before the shuffle, so a customer with very
    many payments costs no more than another.
    """
    per_id = financial.totals_per_customer(payment_rows)
    return _start_totals(per_id, f"{database}.{PAYMENTS_PER_CUSTOMER}", "customer_id BIGINT", checkpoint, trigger)


def read_summary_by_name(spark: SparkSession, database: str, customers: DataFrame) -> DataFrame:
    """Owed and received per customer name as of the last batch."""
    per_id = _latest(spark.table(f"{database}.{PAYMENTS_PER_CUSTOMER}"), "customer_id")
    named = customers.select("id", "name").where("name IS NOT NULL").join(per_id, F.col("id") == F.col("customer_id"))
    return named.groupBy("name").agg(*[F.sum(measure).cast(TOTAL_TYPE).alias(measure) for measure in ("owed", "received")])
