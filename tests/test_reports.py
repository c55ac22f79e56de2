"""Both reports on hand-built inputs, including a ledger that tells them apart."""

import datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from arledger.operators import debtor, financial
from arledger.operators.landed import payment_facts, read_customers, report_customers
from arledger.plans import load, reports
from arledger.sources.tables import create_database
from tests.helpers import line_frame

D = Decimal


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


# -- the financial report's own examples -------------------------------------------
def test_daily_summary_fills_zero_and_orders_by_date(spark):
    payments = spark.createDataFrame(
        [("2024-04-01", True, 100), ("2024-04-01", False, 50), ("2024-04-02", True, 200)],
        "payment_date string, paid boolean, amount bigint",
    )
    got = rows(financial.daily_summary(payments).orderBy("payment_date"), "payment_date", "owed", "received")
    assert got == [("2024-04-01", D("50.00"), D("100.00")), ("2024-04-02", D("0.00"), D("200.00"))]


def test_daily_summary_needs_the_flag_column(spark):
    payments = spark.createDataFrame([("2024-04-01", 100)], "payment_date string, amount bigint")
    with pytest.raises(AnalysisException, match="paid"):
        financial.daily_summary(payments).collect()


def test_summary_by_name(spark):
    customers = spark.createDataFrame([(3, "Carlos"), (1, "João"), (2, "Maria")], "id bigint, name string")
    payments = spark.createDataFrame(
        [(3, True, 70), (1, True, 100), (1, False, 30), (2, False, 50)],
        "customer_id bigint, paid boolean, amount bigint",
    )
    got = rows(financial.summary_by_name(payments, customers).orderBy("name"), "name", "owed", "received")
    assert got == [("Carlos", D("0.00"), D("70.00")), ("João", D("30.00"), D("100.00")), ("Maria", D("50.00"), D("0.00"))]


def test_financial_report_and_missing_status_column(spark):
    customers = spark.createDataFrame([(1, "Cliente A")], "id bigint, name string")
    payments = spark.createDataFrame(
        [(1, datetime.date(2025, 1, 1), True, D("100.00"))],
        "customer_id bigint, payment_date date, paid boolean, amount decimal(18,2)",
    )
    report = reports.financial_report(payments, customers)
    got = sorted(rows(report, "sheet", "row_no", "payment_date", "name", "owed", "received"))
    assert got == [
        ("by_date", 1, datetime.date(2025, 1, 1), None, D("0.00"), D("100.00")),
        ("by_name", 1, None, "Cliente A", D("0.00"), D("100.00")),
    ]
    assert financial.label_status_columns(payments).columns == ["payment_date", "received"]


def test_customer_reader_without_trailing_separator(spark):
    lines = line_frame(spark, {"c.txt": ["1;1234;5678;123456789;João", "2;2345;6789;987654321;Maria"]})
    got = rows(read_customers(lines).orderBy("line_id"), "id_text", "name")
    assert got == [("1", "João"), ("2", "Maria")]


# -- a ledger on which the two reports differ (names and amounts made up for the test) --
CUSTOMER_LINES = ["2;;;;Bia;", "1;0000;;0012;Ana;", "3;;;;Ana;", "4;;;;Davi;", "2;;;;Beatriz;"]
PAYMENT_LINES = [
    "1;1022015;0;10.00;t;",
    "1;01022015;0;5.50;f;",
    "2;15012015;0;20.00;f;",
    "3;15012015;0;7.00;t;",
    "9;2032015;0;3.00;T;",
]


@pytest.fixture()
def ledger(spark):
    return (
        line_frame(spark, {"inbox/c.txt": CUSTOMER_LINES}),
        line_frame(spark, {"inbox/p.txt": PAYMENT_LINES}, start_id=100),
    )


def test_debtor_report_balances_in_first_seen_order(spark, ledger):
    c_lines, p_lines = ledger
    sheets = reports.debtor_sheets(c_lines, p_lines)
    got = rows(sheets["debtors"].orderBy("row_no"), "row_no", "id", "name", "owed", "received")
    assert got == [
        (1, "2", "Beatriz", D("20.00"), D("0.00")),
        (2, "1", "Ana", D("5.50"), D("10.00")),
        (3, "3", "Ana", D("0.00"), D("7.00")),
        (4, "4", "Davi", D("0.00"), D("0.00")),
    ]
    dates = rows(sheets["dates"].orderBy("row_no"), "row_no", "date_label", "owed", "received")
    assert dates == [
        (1, "15/01/2015", D("20.00"), D("7.00")),
        (2, "01/02/2015", D("5.50"), D("10.00")),
        (3, "02/03/2015", D("3.00"), D("0.00")),
    ]


def test_load_then_financial_report_merges_names_and_counts_duplicates(spark, ledger, tmp_path):
    c_lines, p_lines = ledger
    database = create_database(spark, "load_then_report", str(tmp_path / "tables"))
    verdicts = load.load_ledger(database, c_lines, p_lines)
    assert sorted(rows(verdicts, "file_name", "accepted", "loaded_rows")) == [
        ("inbox/c.txt", True, 5),
        ("inbox/p.txt", True, 5),
    ]
    customers = spark.table(f"{database}.{load.CUSTOMERS}")
    assert (1, 0, -1, "12", "Ana") in rows(customers, "id", "extra1", "extra2", "phone", "name")
    by_name = reports.financial_sheets(spark.table(f"{database}.{load.PAYMENTS}"), customers)["by_name"]
    got = rows(by_name.orderBy("row_no"), "name", "owed", "received")
    assert got == [("Ana", D("5.50"), D("17.00")), ("Beatriz", D("20.00"), D("0.00")), ("Bia", D("20.00"), D("0.00"))]


def test_text_ids_differ_in_debtor_report_but_match_after_load(spark):
    c_lines = line_frame(spark, {"c.txt": ["7;;;;Sete;"]})
    p_lines = line_frame(spark, {"p.txt": ["07;01022015;1;2.00;f;"]}, start_id=50)
    customers = report_customers(c_lines)
    assert rows(debtor.orphan_payment_lines(p_lines, customers), "customer_id", "lines") == [("07", 1)]
    loaded = load.stored_payments(p_lines)
    stored_customers = load.stored_customers(c_lines)
    assert rows(financial.summary_by_name(loaded, stored_customers), "name", "owed") == [("Sete", D("2.00"))]


def test_one_malformed_line_rejects_its_whole_file(spark):
    p_lines = line_frame(
        spark,
        {
            "good.txt": ["1;01022015;1;2.00;t;", "2;01022015;1;3.00;f"],
            "bad.txt": ["1;01022015;1;2.00;t;", "1;31022015;1;9.00;t;"],
            "short.txt": ["1;01022015;1;2.00;t;", "   "],
        },
    )
    facts = payment_facts(p_lines)
    assert sorted(rows(facts, "customer_id", "amount")) == [("1", D("2.00")), ("2", D("3.00"))]
    assert load.stored_payments(p_lines).count() == 2


def test_null_flag_is_left_out_of_daily_summary_but_lists_name_with_zeros(spark):
    customers = spark.createDataFrame([(5, "Eva")], "id bigint, name string")
    payments = spark.createDataFrame(
        [(5, datetime.date(2015, 1, 1), D("4.00"), None)],
        "customer_id bigint, payment_date date, amount decimal(18,2), paid boolean",
    )
    assert financial.daily_summary(payments).count() == 0
    assert rows(financial.summary_by_name(payments, customers), "name", "owed", "received") == [
        ("Eva", D("0.00"), D("0.00"))
    ]


def test_one_pass_totals_match_the_per_key_totals(spark):
    from arledger.operators.landed import payment_totals, payment_totals_sets

    # A rejected file (bad amount), a repeated line, an id with leading zero and a one-digit day.
    lines = line_frame(
        spark,
        {
            "a.txt": ["1;01012015;0;10.5;t", "1;01012015;0;10.5;t", "017;1022015;0;3;f", "2;02012015;0;7;f"],
            "b.txt": ["1;01012015;0;100;t", "2;03012015;0;x;f"],
            "c.txt": ["17;01012015;0;4;f", "   2;03012015;0;1;t  "],
        },
    )
    sets = [["payment_date"], ["customer_id"]]
    both = payment_totals_sets(lines, sets)
    cols = ["lines", "owed", "received", "first_date", "last_date"]
    for index, keys in enumerate(sets):
        one_pass = sorted(rows(both.where(f"key_set = {index}"), *keys, *cols))
        alone = sorted(rows(payment_totals(lines, keys), *keys, *cols))
        assert one_pass == alone
    ledger, per_id = debtor.ledger_and_customer_totals(lines)
    assert sorted(rows(per_id, "customer_id", "owed", "received")) == [
        ("017", D("3.00"), D("0.00")),
        ("1", D("0.00"), D("21.00")),
        ("17", D("4.00"), D("0.00")),
        ("2", D("7.00"), D("1.00")),
    ]
    assert sorted(rows(ledger, "date_label", "owed", "received")) == [
        ("01/01/2015", D("4.00"), D("21.00")),
        ("01/02/2015", D("3.00"), D("0.00")),
        ("02/01/2015", D("7.00"), D("0.00")),
        ("03/01/2015", D("0.00"), D("1.00")),
    ]


def test_published_sheets_keep_report_order_without_a_second_sort(spark, tmp_path):
    import glob

    start = datetime.date(2015, 1, 1)
    # 400 dates, listed newest first and spread over several partitions.
    payments = spark.createDataFrame(
        [(1, start + datetime.timedelta(days=i), i % 3 == 0, D(f"{i}.50")) for i in reversed(range(400))],
        "customer_id bigint, payment_date date, paid boolean, amount decimal(18,2)",
    ).repartition(5)
    customers = spark.createDataFrame([(1, "Ana")], "id bigint, name string")
    # Keep the sort's partitions apart so the sheet spans several part files.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sheets = reports.financial_sheets(payments, customers)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    exports = reports.financial_exports_of_sheets(sheets)
    # The sorted rows come from the numbering's checkpoint: publishing adds no global sort.
    assert "rangepartitioning" not in exports["Resumo por Data"]._jdf.queryExecution().executedPlan().toString()
    paths = reports.publish_sheets(exports, str(tmp_path / "sheets"))
    lines = []
    for part in sorted(glob.glob(f"{paths['Resumo por Data']}/part-*.csv")):
        with open(part, encoding="utf-8") as handle:
            body = handle.read().splitlines()
        lines.extend(body[1:])
        assert body[0] == "data_pagamento,Valor Dívida,Valor Recebido"
    expected = [(start + datetime.timedelta(days=i)).isoformat() for i in range(400)]
    assert [line.split(",")[0] for line in lines] == expected
    assert len(glob.glob(f"{paths['Resumo por Data']}/part-*.csv")) > 1
