"""Parallel range predicates read every row exactly once."""

from functools import reduce

from pyspark.sql import functions as F

from arledger.sources.jdbc import range_predicates

BIG = 9223372036854775807


def test_ranges_cover_every_value_once(spark):
    ids = [None, None, -BIG - 1, -5, 0, 0, 1, 17, 17, 10**12, BIG]
    df = spark.createDataFrame([(i,) for i in ids], "customer_id bigint")
    for lower, upper, parts in [(-5, 100, 4), (0, 0, 3), (-BIG - 1, BIG, 5), (10, 20, 50)]:
        predicates = range_predicates("customer_id", lower, upper, parts)
        hits = reduce(
            lambda a, b: a + b, [F.when(F.expr(p), 1).otherwise(0) for p in predicates]
        )
        counts = [r[0] for r in df.select(hits).collect()]
        assert counts == [1] * len(ids), (lower, upper, parts, predicates)
