"""Catalog tables that are replaced or added to in one step."""

import uuid

import pytest

from arledger.plans import load
from arledger.sources.tables import create_database, create_table, replace_table, switch_table, write_aside, write_run
from tests.helpers import counted_reads, line_frame


@pytest.fixture()
def database(spark, tmp_path):
    return create_database(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))


def values(spark, table):
    return sorted(tuple(row) for row in spark.table(table).collect())


def test_readers_see_old_rows_until_the_switch(spark, database):
    table = f"{database}.t"
    create_table(spark, table, "v INT")
    assert values(spark, table) == []
    replace_table(spark.createDataFrame([(1,), (2,)], "v int"), table)
    create_table(spark, table, "v INT")
    before = spark.table(table)
    folder = write_aside(before.selectExpr("v + 10 AS v"), table)
    assert values(spark, table) == [(1,), (2,)]
    switch_table(spark, table, folder)
    assert values(spark, table) == [(11,), (12,)]
    assert before.count() == 2
    assert [found.name for found in spark.catalog.listTables(database)] == ["t"]


def test_fixed_width_text_is_padded_and_checked(spark, database):
    table = f"{database}.t"
    create_table(spark, table, "v CHAR(4)")
    replace_table(spark.createDataFrame([("é ",), (None,)], "v string"), table)
    assert {row["v"] for row in spark.table(table).collect()} == {"é   ", None}
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        replace_table(spark.createDataFrame([("12345",)], "v string"), table)
    assert spark.table(table).count() == 2


def test_a_repeated_run_replaces_its_own_rows(spark, database):
    table = f"{database}.t"
    create_table(spark, table, "v INT", "run STRING")
    for run, rows in (("a", [(1,), (2,)]), ("b", [(3,)]), ("a", [(4,)]), ("c", [])):
        write_run(spark.createDataFrame(rows, "v int"), table, run)
    assert values(spark, table) == [(3, "b"), (4, "a")]


def test_a_stopped_run_is_repeated_and_a_finished_one_adds_nothing(spark, database):
    customers = line_frame(spark, {"c.txt": ["1;;;;Ana"]})
    payments = line_frame(spark, {"p.txt": ["1;01012015;1;5;f"], "q.txt": ["x"]}, 10)
    first = load.load_new_files(database, customers, payments, "monday")
    assert {row["file_name"]: row["accepted"] for row in first.collect()} == {"c.txt": True, "p.txt": True, "q.txt": False}
    # A run without its record stopped before the end.
    spark.sql(f"ALTER TABLE {database}.{load.LOADED_FILES} DROP PARTITION (run = 'monday')")
    for _ in range(2):
        assert load.load_new_files(database, customers, payments, "monday").count() == 3
    assert load.load_new_files(database, customers, payments, "tuesday").count() == 0
    assert spark.table(f"{database}.{load.PAYMENTS}").count() == spark.table(f"{database}.{load.CUSTOMERS}").count() == 1


def test_a_load_reads_its_lines_once(spark, database):
    # An empty line, a repeated line and a file with a malformed line are among them.
    customers, customers_read = counted_reads(line_frame(spark, {"c.txt": ["1;;;;Ana", "1;;;;Ana"], "d.txt": [""]}))
    payments, payments_read = counted_reads(line_frame(spark, {"p.txt": ["1;01012015;1;5;f"], "q.txt": ["x", "1;01012015;1;5;f"]}, 10))
    for run, files in (("monday", 4), ("tuesday", 0)):
        assert load.load_new_files(database, customers, payments, run).count() == files
    assert (customers_read.value, payments_read.value) == (2 * 3, 2 * 3)
    assert spark.table(f"{database}.{load.PAYMENTS}").count() == 1
    assert spark.table(f"{database}.{load.CUSTOMERS}").count() == 2
