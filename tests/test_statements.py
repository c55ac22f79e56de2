import datetime

from arledger import jobs
from arledger.operators.statements import customer_statements, debt_ranking, repeated_payments
from arledger.plans.load import CUSTOMERS, PAYMENTS, load_new_files
from arledger.plans.reports import reconcile_report_sheets, reconcile_reports
from arledger.sources.tables import create_database
from tests.helpers import d, line_frame

JAN, FEB = datetime.date(2015, 1, 1), datetime.date(2015, 2, 1)
CHARGES = "customer_id long, payment_date date, extra long, amount decimal(18,2), paid boolean"


def _stored(spark):
    charges = [
        (1, JAN, 0, d("5"), False), (1, JAN, 0, None, False), (1, FEB, 0, d("2"), False), (1, FEB, 0, d("9"), True),
        (1, None, 0, d("4"), False), (2, JAN, 0, d("11"), False), (3, JAN, 0, d("-1"), False),
        (9, JAN, 0, d("50"), False), (None, JAN, 0, d("60"), False), (4, JAN, 0, d("7"), None),
    ]
    accounts = [(1, "Ana"), (1, "Ana B"), (2, None), (3, "Caio"), (4, "Davi"), (None, "Eva")]
    return spark.createDataFrame(charges, CHARGES), spark.createDataFrame(accounts, "id long, name string")


def test_statement_of_an_id_stored_twice_counts_once(spark):
    found = {tuple(r)[:2]: tuple(r)[2:] for r in customer_statements(*_stored(spark)).collect()}
    assert found[1, JAN] == (2, d("5"), d("0"), d("5"), d("0"))
    assert found[1, FEB] == (2, d("2"), d("9"), d("7"), d("9"))
    assert set(found) == {(1, JAN), (1, FEB), (2, JAN), (3, JAN)}


def test_ranking_of_debts(spark):
    rows = [tuple(r) for r in debt_ranking(*_stored(spark)).orderBy("position").collect()]
    # Equal debts of 11: the smaller id comes first.
    assert rows == [(1, 1, d("11"), d("11"), 0.5), (2, 2, d("11"), d("22"), 1.0)]


def test_causes_explain_the_sheets(spark):
    charges, accounts = _stored(spark)
    found = {r["measure"]: r for r in reconcile_report_sheets(charges, accounts).collect()}
    assert tuple(found["owed"])[1:] == (d("127"), d("4"), d("110"), d("11"), d("11"), d("21"))
    assert tuple(found["received"])[1:] == (d("9"), d("0"), d("0"), d("0"), d("9"), d("18"))
    empty = reconcile_report_sheets(charges.where("false"), accounts.where("false")).collect()
    assert sorted(r["measure"] for r in empty) == ["owed", "received"]


def test_repeated_payments_across_files(spark):
    lines = line_frame(spark, {
        "a.txt": ["017;1012015;1;5;f", "17;01012015;1;5.00;", "17;01012015;1;6;f"],
        "b.txt": ["17;01012015;1;5;f;"],
        "c.txt": ["17;01012015;1;6;f", "x"],
    })
    assert [tuple(r) for r in repeated_payments(lines).collect()] == [(17, JAN, 1, d("5"), False, 3, 2, d("10"))]


def test_daily_totals_are_balances_and_orphans(spark):
    customers = line_frame(spark, {"c.txt": ["1;;;;Ana", "2;;;;Bea"]})
    payments = line_frame(spark, {"p.txt": ["1;01012015;1;5;f", "01;01012015;1;3;f", "2;01012015;1;4;t"]}, 10)
    assert tuple(reconcile_reports(customers, payments).first()) == (d("8"), d("5"), d("3"), d("4"), d("4"), d("0"))


def test_rejected_files_load_once_they_are_corrected(spark, tmp_path):
    database = create_database(spark, "corrected_files", str(tmp_path / "tables"))
    customers = line_frame(spark, {"c.txt": ["1;;;;Ana"]})
    good, bad, corrected = ["1;01012015;1;5;f"], ["2;01012015;1;5;f", "x"], ["2;01012015;1;5;f"]
    load_new_files(database, customers, line_frame(spark, {"good.txt": good, "bad.txt": bad}), "first")
    for run in ("second", "third"):
        again = line_frame(spark, {"good.txt": good, "bad.txt": corrected})
        load_new_files(database, customers, again, run, retry_rejected=True)
    assert sorted(r["customer_id"] for r in spark.table(f"{database}.{PAYMENTS}").collect()) == [1, 2]
    assert spark.table(f"{database}.{CUSTOMERS}").count() == 1


def test_debtor_report_of_text_files(spark, tmp_path):
    folder = tmp_path / "customers"
    folder.mkdir()
    # A carriage return inside a line doesn't end it.
    (folder / "a.txt").write_bytes("2;;;;Zoé\r\n1;;;;An\ra\n".encode())
    (folder / "b.txt").write_bytes(b"3;;;;Bea\n\n")
    report = jobs.debtor_report_of_text_files(spark, str(folder), str(tmp_path / "missing"))
    assert [(r["row_no"], r["id"], r["name"]) for r in report.orderBy("row_no").collect()] == [(1, "2", "Zoé"), (2, "1", "An\ra")]
