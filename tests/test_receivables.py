import datetime

from pyspark.sql import functions as F

from arledger.functions.parsing import parse_amount, parse_int64
from arledger.operators.aging import customer_aging, late_payment_lines, monthly_ledger
from arledger.operators.financial import enrich_payments
from arledger.plans.reports import SHEET_OPTIONS, publish_sheets, read_back_sheets
from tests.helpers import d, line_frame

DAY = datetime.date(2015, 12, 31)


def test_numbers_end_where_the_text_ends(spark):
    texts = ["17", "17\r", "17\n", "5.00\r", "1e-300000000", "1e300000000", "0e300000000", "3e2", "-2.5e-1", "1e-99999999999999999999"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_int64("t"), parse_amount("t")).collect()
    found = {t: (whole, amount) for t, whole, amount in rows}
    assert found["17"] == (17, d("17.00"))
    assert found["17\r"] == found["17\n"] == found["5.00\r"] == found["1e300000000"] == (None, None)
    assert found["1e-300000000"] == found["0e300000000"] == found["1e-99999999999999999999"] == (None, d("0.00"))
    assert (found["3e2"][1], found["-2.5e-1"][1]) == (d("300.00"), d("-0.25"))


def test_published_names_are_unchanged(spark, tmp_path):
    names = ["Ana", "Ana ", " Ana", 'An "a" b', "An,a", "An\ra", "An\na", "An\r\na", "An\\a", 'An\\"', '"\n', "An\\"]
    sheet = spark.createDataFrame([(n, 1) for n in names], "name string, n int")
    paths = publish_sheets({"sheet": sheet}, str(tmp_path))
    assert sorted(r["name"] for r in spark.read.options(**SHEET_OPTIONS).csv(paths["sheet"]).collect()) == sorted(names)
    assert tuple(read_back_sheets(spark, paths).first()) == ("sheet", "name,n", len(names))


def test_aging_by_days(spark):
    schema = "customer_id long, payment_date date, extra long, amount decimal(18,2), paid boolean"
    ages = [(0, "1"), (30, "2"), (31, "4"), (60, "8"), (61, "16"), (90, "32"), (91, "64"), (-1, "128")]
    rows = [(1, DAY - datetime.timedelta(days=age), 0, d(amount), False) for age, amount in ages]
    rows += [(1, DAY, 0, d("5"), True), (1, DAY, 0, d("5"), None), (None, DAY, 0, d("5"), False), (2, DAY, 0, None, False)]
    accounts = spark.createDataFrame([(1, "B"), (1, "A"), (1, None)], "id long, name string")
    found = {r[0]: tuple(r)[1:] for r in customer_aging(spark.createDataFrame(rows, schema), accounts, DAY).collect()}
    zero = d("0.00")
    assert found == {1: ("A", d("3"), d("12"), d("48"), d("64"), d("127")), 2: (None, zero, zero, zero, zero, zero)}


def test_months_and_late_lines(spark):
    # Files land on 1 March 2015.
    lines = line_frame(spark, {"a.txt": ["1;30012015;1;2.00;t", "1;29012015;1;3.00;f"], "b.txt": ["1;01012015;1;x;f"]})
    months = {r["month"]: (r["owed"], r["received"]) for r in monthly_ledger(lines).collect()}
    assert months == {datetime.date(2015, 1, 1): (d("3.00"), d("2.00"))}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "Pacific/Kiritimati", "Pacific/Midway"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [(r["line_no"], r["days_late"]) for r in late_payment_lines(lines, 30).collect()] == [(2, 31)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_every_payment_stays_when_customers_join(spark):
    payments = [(17, i) for i in range(50)] + [(None, i) for i in range(50)] + [(3, 0)]
    frame = spark.createDataFrame(payments, "customer_id long, extra long").withColumns(
        {"payment_date": F.lit(DAY), "amount": F.lit(1).cast("decimal(18,2)"), "paid": F.lit(True)}
    )
    customers = spark.createDataFrame([(17, "a"), (17, "b")], "id long, name string").withColumns(
        {"extra1": F.lit(1), "extra2": F.lit(1), "phone": F.lit("1")}
    )
    assert enrich_payments(frame, customers).count() == 50 * 2 + 50 + 1
