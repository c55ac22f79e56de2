"""Distributed row numbering against a sort on the driver."""

from pyspark.sql import functions as F

from arledger.operators.ordering import number_rows


def test_number_rows_matches_sorted_positions(spark):
    rows = [(i * 7919 % 1000, f"k{i % 13}") for i in range(1000)]
    df = spark.createDataFrame(rows, "v int, k string").repartition(7)
    numbered = number_rows(df, ["v", "k"]).collect()
    assert [r["row_no"] for r in numbered] == list(range(1, 1001))
    assert [(r["v"], r["k"]) for r in numbered] == sorted(rows)


def test_number_rows_on_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "v int")
    assert number_rows(empty, ["v"]).count() == 0
    one = spark.createDataFrame([(5,)], "v int")
    assert [tuple(r) for r in number_rows(one, ["v"]).collect()] == [(5, 1)]


def test_number_rows_with_ties_gives_a_permutation(spark):
    df = spark.range(200).select((F.col("id") % 3).alias("v")).repartition(5)
    numbered = number_rows(df, ["v"]).collect()
    assert sorted(r["row_no"] for r in numbered) == list(range(1, 201))
    assert [r["v"] for r in numbered] == sorted(r["v"] for r in numbered)
