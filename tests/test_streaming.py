"""Streams of landed files and of payment rows, on small inputs."""

import datetime
import uuid
from decimal import Decimal

import pytest

from arledger.plans import load, reports
from arledger.schemas import LINE_SCHEMA, PAYMENTS_SCHEMA
from arledger.sources.tables import create_database
from arledger.streaming import file_jobs, files
from arledger.streaming import jobs as streams
from tests.helpers import BASE_TIME, counted_reads, line_rows

D = Decimal


@pytest.fixture()
def database(spark, tmp_path):
    return create_database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))


def land(spark, folder, rows):
    spark.createDataFrame(rows, LINE_SCHEMA).write.mode("append").parquet(str(folder))


def names(spark, database):
    return sorted(row["file_name"] for row in spark.table(f"{database}.{files.COMPLETE_FILES}").collect())


def test_a_file_waits_until_it_is_complete(spark, tmp_path, database):
    rows = line_rows(
        {
            "p1.txt": ["1;01022015;1;2.00;t;", "1;02022015;1;3.00;f;"],
            "p2.txt": ["2;01022015;1;5.00;f;", "2;31022015;1;5.00;f;"],
            "p3.txt": ["3;03022015;1;7.00;t"],
        }
    )
    landing = {"payments": str(tmp_path / "payments")}
    file_jobs.create_tables(spark, database)

    def run(*arrived):
        land(spark, landing["payments"], arrived)
        work = [file_jobs.daily_totals, file_jobs.load_tables]
        files.start_file_jobs(spark, landing, database, work, str(tmp_path / "checkpoint")).awaitTermination()
        return {r["date_label"]: (r["owed"], r["received"]) for r in file_jobs.read_daily_ledger(spark, database).collect()}

    assert run(rows[0]) == {}
    first = {"01/02/2015": (D("0.00"), D("2.00")), "02/02/2015": (D("3.00"), D("0.00"))}
    assert run(*rows[1:]) == first
    assert names(spark, database) == ["p1.txt", "p2.txt"]
    files.heartbeat(spark, BASE_TIME + datetime.timedelta(days=1)).write.mode("append").parquet(landing["payments"])
    assert run() == first | {"03/02/2015": (D("0.00"), D("7.00"))}
    assert names(spark, database) == ["p1.txt", "p2.txt", "p3.txt"]
    assert sorted(r["line_id"] for r in spark.table(f"{database}.{load.PAYMENTS}").collect()) == [1, 2, 5]


def test_both_kinds_give_the_batch_report(spark, tmp_path, database):
    # Customer 2 lands after its payments; the second payment file holds a malformed amount.
    customers = line_rows({"c1.txt": ["1;;;;Ana"], "c2.txt": ["2;;;;Bea", "1;;;;Anna"]}, minutes_apart=600)
    payments = line_rows({f"p{i}.txt": [f"{i % 3};0{i + 1}022015;1;{'x' if i == 1 else i}.50;f"] for i in range(5)}, 100)
    landing = {"customers": str(tmp_path / "customers"), "payments": str(tmp_path / "payments")}
    file_jobs.create_tables(spark, database)
    work = [file_jobs.daily_totals, file_jobs.customer_totals, file_jobs.publish_debtor_report(str(tmp_path / "sheets"))]
    beat = files.heartbeat(spark, BASE_TIME + datetime.timedelta(days=2)).collect()
    for some_customers, some_payments in ((customers[:1], payments[:2]), (customers[1:] + beat, payments[2:] + beat)):
        land(spark, landing["customers"], some_customers)
        land(spark, landing["payments"], some_payments)
        files.start_file_jobs(spark, landing, database, work, str(tmp_path / "checkpoint")).awaitTermination()
    wanted = reports.debtor_sheets(spark.createDataFrame(customers, LINE_SCHEMA), spark.createDataFrame(payments, LINE_SCHEMA))
    found = file_jobs.read_debtor_report(spark, database)
    assert sorted(map(str, found.collect())) == sorted(map(str, reports.debtor_report_from_sheets(wanted).collect()))
    assert found.where("name = 'Anna'").count() == 1
    assert len(list((tmp_path / "sheets").iterdir())) >= 1


def test_a_repeated_batch_replaces_its_totals(spark, database):
    lines = spark.createDataFrame(line_rows({"p.txt": ["1;01022015;1;2.00;t"]}), LINE_SCHEMA)
    none = lines.limit(0)
    file_jobs.create_tables(spark, database)
    for batch in (4, 4, 5):
        file_jobs.daily_totals(database, batch, none, lines)
    assert file_jobs.read_daily_ledger(spark, database).first()["received"] == D("4.00")


def test_both_debtor_totals_read_the_payments_once(spark, database):
    texts = {"p.txt": ["1;01022015;1;2.00;t", ";01022015;1;3.00;f", "1;02022015;1;4.00;f"], "q.txt": ["1;01022015;1;x;t"]}
    rows = spark.createDataFrame(line_rows(texts), LINE_SCHEMA)
    customers = spark.createDataFrame(line_rows({"c.txt": ["1;;;;Ana", ";;;;"]}), LINE_SCHEMA)
    counted, read = counted_reads(rows)
    file_jobs.create_tables(spark, database)
    file_jobs.debtor_totals(database, 0, customers, counted)
    assert read.value == 4
    tables = [file_jobs.DAILY_TOTALS, file_jobs.ID_TOTALS, file_jobs.DIRECTORY_ENTRIES]
    found = [sorted(map(str, spark.table(f"{database}.{table}").drop("batch").collect())) for table in tables]
    for job in (file_jobs.daily_totals, file_jobs.customer_totals):
        job(database, 0, customers, rows)
    assert found == [sorted(map(str, spark.table(f"{database}.{table}").drop("batch").collect())) for table in tables]
    assert [len(lines) for lines in found] == [2, 2, 2]


def test_daily_summary_stream_counts_late_rows(spark, tmp_path, database):
    early = [(1, datetime.date(2015, 3, 1), 0, D("1.00"), True)]
    late = [(2, datetime.date(2013, 1, 1), 0, D("2.00"), False), (2, datetime.date(2015, 3, 1), 0, D("4.00"), False)]
    for rows in (early, late):
        spark.createDataFrame(rows, PAYMENTS_SCHEMA).write.mode("append").parquet(str(tmp_path / "in"))
        source = spark.readStream.schema(PAYMENTS_SCHEMA).parquet(str(tmp_path / "in"))
        streams.start_daily_summary(source, database, str(tmp_path / "ckpt")).awaitTermination()
    got = {r["payment_date"]: (r["owed"], r["received"]) for r in streams.read_daily_summary(spark, database).collect()}
    assert got == {
        datetime.date(2015, 3, 1): (D("4.00"), D("1.00")),
        datetime.date(2013, 1, 1): (D("2.00"), D("0.00")),
    }
