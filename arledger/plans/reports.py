"""The financial report, the debtor report and their checks.

Each report has two sheets.  A sheet is published as its own dataset: rows in
report order, a header line, no index column.  As DataFrames the two sheets
are returned together, tagged by ``sheet`` and numbered by ``row_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arledger.functions import field, owed, parse_paid_flag, received
from arledger.functions.measures import TOTAL_TYPE, zero
from arledger.operators import debtor, financial
from arledger.operators.landed import report_customers
from arledger.operators.validation import LOAD_RULES, REPORT_RULES, payment_reason, split_payment_lines
from arledger.operators.ordering import number_rows

# Sheet names and column headers of the published workbook datasets, as the
# original workbook writes them (Portuguese, accents kept).
FINANCIAL_SHEET_HEADERS = {
    "Resumo por Data": ["data_pagamento", "Valor Dívida", "Valor Recebido"],
    "Clientes": ["apelido", "Valor Dívida", "Valor Pago"],
}
DEBTOR_SHEET_HEADERS = {
    "Datas": ["Data", "Valor Dívida", "Valor Pago"],
    "Devedores": ["Cliente", "Valor Dívida", "Valor Pago"],
}


# -- financial report (stored tables) --------------------------------------
def financial_sheets(payments: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The two financial sheets, each numbered in report order."""
    by_date = number_rows(financial.daily_summary(payments), ["payment_date"])
    by_name = number_rows(financial.summary_by_name(payments, customers), ["name"])
    return {"by_date": by_date, "by_name": by_name}


def financial_report(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Both financial sheets in one DataFrame: sheet, row_no, payment_date, name, owed, received."""
    return financial_report_from_sheets(financial_sheets(payments, customers))


def financial_report_from_sheets(sheets: dict[str, DataFrame]) -> DataFrame:
    """Tag and stack the 'by_date' and 'by_name' sheets."""
    by_date = sheets["by_date"].select(
        F.lit("by_date").alias("sheet"),
        "row_no",
        "payment_date",
        F.lit(None).cast("string").alias("name"),
        "owed",
        "received",
    )
    by_name = sheets["by_name"].select(
        F.lit("by_name").alias("sheet"),
        "row_no",
        F.lit(None).cast("date").alias("payment_date"),
        "name",
        "owed",
        "received",
    )
    return by_date.unionByName(by_name)


# -- debtor report (landed files) -------------------------------------------
def debtor_sheets(customer_lines: DataFrame, payment_lines: DataFrame) -> dict[str, DataFrame]:
    """The two debtor sheets, each numbered in report order.

    'dates' is in calendar order; 'debtors' in order of each id's first
    accepted customer line.
    """
    customers = report_customers(customer_lines)
    ledger, per_id = debtor.ledger_and_customer_totals(payment_lines)
    dates = number_rows(ledger, ["payment_date"])
    debtors = number_rows(debtor.customer_balances(customers, payment_lines, per_id), ["first_seen"])
    return {"dates": dates, "debtors": debtors}


def debtor_report(customer_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """Both debtor sheets in one DataFrame: sheet, row_no, label, id, name, owed, received."""
    return debtor_report_from_sheets(debtor_sheets(customer_lines, payment_lines))


def debtor_report_from_sheets(sheets: dict[str, DataFrame]) -> DataFrame:
    """Tag and stack the 'dates' and 'debtors' sheets."""
    none = F.lit(None).cast("string")
    dates = sheets["dates"].select(
        F.lit("dates").alias("sheet"),
        "row_no",
        F.col("date_label").alias("label"),
        none.alias("id"),
        none.alias("name"),
        "owed",
        "received",
    )
    debtors = sheets["debtors"].select(
        F.lit("debtors").alias("sheet"),
        "row_no",
        none.alias("label"),
        "id",
        "name",
        "owed",
        "received",
    )
    return dates.unionByName(debtors)


# -- publishing ----------------------------------------------------------------
_FINANCIAL_SOURCES = {
    "Resumo por Data": ("by_date", ["payment_date", "owed", "received"]),
    "Clientes": ("by_name", ["name", "owed", "received"]),
}
_DEBTOR_SOURCES = {
    "Datas": ("dates", ["label", "owed", "received"]),
    "Devedores": ("debtors", ["name", "owed", "received"]),
}
# Column of a numbered debtor sheet that the stacked report calls 'label'.
_NUMBERED_NAMES = {"label": "date_label"}


def _sheet(report: DataFrame, sheet: str, columns: list[tuple[str, str]]) -> DataFrame:
    # One sheet of a stacked report, in row order, with its published headers.
    return (
        report.where(F.col("sheet") == sheet)
        .orderBy("row_no")
        .select(*[F.col(src).alias(header) for src, header in columns])
    )


def _exports(report: DataFrame, sources: dict, headers: dict) -> dict[str, DataFrame]:
    return {
        name: _sheet(report, sheet, list(zip(cols, headers[name])))
        for name, (sheet, cols) in sources.items()
    }


def _exports_of_numbered(sheets: dict[str, DataFrame], sources: dict, headers: dict) -> dict[str, DataFrame]:
    # Sheets straight from number_rows are range-partitioned and sorted by
    # row_no already, so partition i holds the i-th block of rows and the part
    # files come out in report order without a second global sort.
    out = {}
    for name, (sheet, cols) in sources.items():
        numbered = sheets[sheet].sortWithinPartitions("row_no")
        out[name] = numbered.select(
            *[F.col(_NUMBERED_NAMES.get(c, c)).alias(h) for c, h in zip(cols, headers[name])]
        )
    return out


def financial_exports(report: DataFrame) -> dict[str, DataFrame]:
    """The financial sheets of a stacked report, with their published headers."""
    return _exports(report, _FINANCIAL_SOURCES, FINANCIAL_SHEET_HEADERS)


def debtor_exports(report: DataFrame) -> dict[str, DataFrame]:
    """The debtor sheets of a stacked report, with their published headers (id dropped)."""
    return _exports(report, _DEBTOR_SOURCES, DEBTOR_SHEET_HEADERS)


def financial_exports_of_sheets(sheets: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The financial sheets from :func:`financial_sheets`, published without re-sorting."""
    return _exports_of_numbered(sheets, _FINANCIAL_SOURCES, FINANCIAL_SHEET_HEADERS)


def debtor_exports_of_sheets(sheets: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The debtor sheets from :func:`debtor_sheets`, published without re-sorting."""
    return _exports_of_numbered(sheets, _DEBTOR_SOURCES, DEBTOR_SHEET_HEADERS)


def materialize(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write a report once and read it back, so publishing and returning it share one run."""
    report.write.mode("errorifexists").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def publish_debtor_report(customer_lines: DataFrame, payment_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write both debtor sheets under ``out_dir`` and return them as one DataFrame."""
    sheets = debtor_sheets(customer_lines, payment_lines)
    report = materialize(customer_lines.sparkSession, debtor_report_from_sheets(sheets), f"{out_dir}/report")
    publish_sheets(debtor_exports_of_sheets(sheets), f"{out_dir}/sheets")
    return report


# Names keep their outer blanks and their line breaks, and quotes are doubled as CSV readers expect.
SHEET_OPTIONS = {
    "multiLine": "true",
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def publish_sheets(sheets: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each sheet as a CSV dataset with a header line and no index column.

    Sheets arrive sorted (range-partitioned in report order), so the part
    files, in name order, hold the rows in report order without funnelling
    them through one task.  Returns the folder of each sheet.
    """
    paths = {}
    for sheet, df in sheets.items():
        path = f"{out_dir.rstrip('/')}/{sheet}"
        df.write.mode("errorifexists").options(**SHEET_OPTIONS).csv(path)
        paths[sheet] = path
    return paths


def read_back_sheets(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per published sheet: its header line and its data row count."""
    frames = []
    for sheet, path in paths.items():
        back = spark.read.options(**SHEET_OPTIONS).csv(path)
        header = ",".join(back.columns)
        frames.append(
            back.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(sheet).alias("sheet"), F.lit(header).alias("header"), "rows"
            )
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# -- checks between the two readings ----------------------------------------
def compare_daily_totals(payment_lines: DataFrame) -> DataFrame:
    """Per date, daily totals under the report rules beside those of the loaded rows.

    One pass: every line is parsed once and judged under both rule sets,
    aggregated per (file, date), and each file's two verdicts are window sums
    over that small aggregate.  A date appears when some file accepted under
    either rule set carries it.
    """
    parsed = split_payment_lines(payment_lines).select(
        "file_name",
        payment_reason(REPORT_RULES).isNotNull().alias("report_bad"),
        payment_reason(LOAD_RULES).isNotNull().alias("load_bad"),
        "payment_date",
        "amount",
        parse_paid_flag(field("fields", 4)).alias("paid"),
    )
    per_file_date = parsed.groupBy("file_name", "payment_date").agg(
        F.count_if("report_bad").alias("report_bad"),
        F.count_if("load_bad").alias("load_bad"),
        owed(),
        received(),
    )
    in_file = Window.partitionBy("file_name")
    judged = per_file_date.select(
        "payment_date",
        "owed",
        "received",
        (F.sum("report_bad").over(in_file) == 0).alias("report_ok"),
        (F.sum("load_bad").over(in_file) == 0).alias("load_ok"),
    ).where(F.col("report_ok") | F.col("load_ok"))

    def total(ok: str, measure: str, name: str):
        return F.coalesce(F.sum(F.when(F.col(ok), F.col(measure))), zero()).cast(TOTAL_TYPE).alias(name)

    combined = judged.groupBy("payment_date").agg(
        total("report_ok", "owed", "report_owed"),
        total("report_ok", "received", "report_received"),
        total("load_ok", "owed", "load_owed"),
        total("load_ok", "received", "load_received"),
    )
    return combined.withColumn(
        "differs",
        (F.col("report_owed") != F.col("load_owed"))
        | (F.col("report_received") != F.col("load_received")),
    )


def reconcile_reports(customer_lines: DataFrame, payment_lines: DataFrame) -> DataFrame:
    """One row: daily totals, customer balances and orphan totals, both measures.

    The payment lines are read once, for the totals per date and per customer id.
    The law daily = balances + orphans checks them against each other.
    """
    customers = report_customers(customer_lines)
    ledger, per_id = debtor.ledger_and_customer_totals(payment_lines)
    parts = {
        "daily": ledger,
        "balances": debtor.attach_totals(customers, per_id),
        "orphan": per_id.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_anti"),
    }
    stacked = None
    for part, df in parts.items():
        tagged = df.select(F.lit(part).alias("part"), "owed", "received")
        stacked = tagged if stacked is None else stacked.unionByName(tagged)

    def total(part: str, measure: str):
        return (
            F.coalesce(F.sum(F.when(F.col("part") == part, F.col(measure))), F.lit(0))
            .cast(TOTAL_TYPE)
            .alias(f"{part}_{measure}")
        )

    return stacked.agg(
        total("daily", "owed"),
        total("balances", "owed"),
        total("orphan", "owed"),
        total("daily", "received"),
        total("balances", "received"),
        total("orphan", "received"),
    )


def reconcile_report_sheets(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Why the two financial sheets differ: one row for 'owed' and one for 'received'.

    The totals are those of the sheets themselves.  The causes come from sums per
    customer id, joined with the number of named rows stored for the id, so the
    law by_name = by_date + undated - unknown_customer - nameless + repeated_id
    checks the sheets.
    """
    undated = F.when(F.col("payment_date").isNull(), F.col("amount"))
    per_id = payments.where("paid IS NOT NULL").groupBy("customer_id", "paid").agg(
        F.sum("amount").alias("total"), F.sum(undated).alias("undated")
    )
    stored = customers.groupBy("id").agg(F.count("name").alias("named"))
    named = F.col("named")
    causes = per_id.join(stored, F.col("customer_id") == F.col("id"), "left").select(
        F.when(F.col("paid"), "received").otherwise("owed").alias("measure"),
        "undated",
        F.when(named.isNull(), F.col("total")).alias("unknown_customer"),
        F.when(named == 0, F.col("total")).alias("nameless"),
        F.when(named > 1, F.col("total") * (named - 1)).alias("repeated_id"),
    )

    def sheet_total(sheet: DataFrame, name: str) -> DataFrame:
        return sheet.agg(F.sum("owed").alias("owed"), F.sum("received").alias("received")).select(
            F.expr("stack(2, 'owed', owed, 'received', received)").alias("measure", name)
        )

    by_date = sheet_total(financial.daily_summary(payments), "by_date_total")
    by_name = sheet_total(financial.summary_by_name(payments, customers), "by_name_total")
    # Two rows, whatever the payments hold.
    parts = by_date.unionByName(by_name, allowMissingColumns=True).unionByName(causes, allowMissingColumns=True)
    columns = ["by_date_total", "undated", "unknown_customer", "nameless", "repeated_id", "by_name_total"]
    return parts.groupBy("measure").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE).alias(c) for c in columns])
