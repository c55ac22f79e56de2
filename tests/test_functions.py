"""Column expressions: parsing and rendering of single values."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from arledger import functions as lf


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strip_line_removes_unicode_white_space_at_both_ends_only(spark):
    values = ["  a ; b \r", "\ta;b\t", " x;y　", "   ", "a\r\n", "\x1fz\x1c"]
    assert one_column(spark, values, lf.strip_line) == ["a ; b", "a;b", "x;y", "", "a", "z"]


def test_split_fields_keeps_empty_fields(spark):
    got = one_column(spark, ["a;;b;", "", "x"], lf.split_fields)
    assert got == [["a", "", "b", ""], [""], ["x"]]


def test_pad_compact_date_pads_only_seven_characters(spark):
    got = one_column(spark, ["1022015", "01022015", "112015", "010220159", ""], lf.pad_compact_date)
    assert got == ["01022015", "01022015", "112015", "010220159", ""]


def test_parse_compact_date_validates_day_month_and_year(spark):
    values = ["1122015", "01022015", "29022016", "31022015", "112015", "010220159", "01010000", "2015-03-01", ""]
    got = one_column(spark, values, lf.parse_compact_date)
    assert got == [
        datetime.date(2015, 12, 1),
        datetime.date(2015, 2, 1),
        datetime.date(2016, 2, 29),
        None,
        None,
        None,
        None,
        None,
        None,
    ]


def test_slash_compact_date_does_not_validate(spark):
    got = one_column(spark, ["", "112015", "1022015", "31022015"], lf.slash_compact_date)
    assert got == ["//", "11/20/15", "01/02/2015", "31/02/2015"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("-5", Decimal("-5.00")),
        ("1e2", Decimal("100.00")),
        ("3E-1", Decimal("0.30")),
        ("1.005", Decimal("1.01")),
        ("-1.005", Decimal("-1.01")),
        ("12345678901234.567", Decimal("12345678901234.57")),
        ("9999999999999999.99", Decimal("9999999999999999.99")),
        ("9999999999999999.995", None),
        ("1,5", None),
        ("nan", None),
        ("inf", None),
        ("", None),
        ("12.3.4", None),
        ("R$ 10,00", None),
        (" 5", None),
    ],
)
def test_parse_amount(spark, raw, expected):
    assert one_column(spark, [raw], lf.parse_amount) == [expected]


def test_parse_paid_flag_only_exact_t_is_paid(spark):
    values = ["t", "T", "true", "1", "f", "", None]
    assert one_column(spark, values, lf.parse_paid_flag) == [True, False, False, False, False, False, False]


def test_parse_int64_rejects_non_digits_and_overflow(spark):
    values = ["017", "0000", "9223372036854775807", "9223372036854775808", "-1", "1 ", "", "１"]
    got = one_column(spark, values, lf.parse_int64)
    assert got == [17, 0, 9223372036854775807, None, None, None, None, None]


def test_normalize_phone(spark):
    values = ["0012", "000", "55-1234", "", "12"]
    assert one_column(spark, values, lf.normalize_phone) == ["12", "0", "55-1234", "", "12"]


def test_display_and_iso_dates(spark):
    dates = [datetime.date(2015, 1, 5), datetime.date(1, 2, 3), None]
    assert one_column(spark, dates, lf.display_date, "date") == ["05/01/2015", "03/02/0001", None]
    assert one_column(spark, dates, lf.format_iso_date, "date") == ["2015-01-05", "0001-02-03", None]


def test_payment_label_formats_and_nulls(spark):
    rows = [(7, datetime.date(2015, 2, 1), Decimal("5.50"), False), (8, datetime.date(2015, 2, 1), Decimal("-3.00"), True),
            (9, None, Decimal("1.00"), True), (10, datetime.date(2015, 2, 1), Decimal("1.00"), None)]
    df = spark.createDataFrame(rows, "customer_id bigint, payment_date date, amount decimal(18,2), paid boolean")
    got = [r[0] for r in df.select(lf.payment_label("customer_id", "payment_date", "amount", "paid")).collect()]
    assert got == ['[7] "2015-02-01" "5.50" "False"', '[8] "2015-02-01" "-3.00" "True"', None, None]


def test_customer_label_keeps_raw_fields(spark):
    df = spark.createDataFrame([("1", 'D"Avila', "")], "i string, n string, p string")
    assert df.select(lf.customer_label("i", "n", "p")).first()[0] == '[1] "D"Avila" ""'
