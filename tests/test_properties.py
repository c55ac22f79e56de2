"""Laws of the summaries over generated ledgers."""

import datetime
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from arledger.operators import financial

row = st.tuples(
    st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
    st.one_of(st.none(), st.dates(min_value=datetime.date(2014, 1, 1), max_value=datetime.date(2014, 1, 6))),
    st.one_of(st.none(), st.decimals(min_value=-1000, max_value=1000, places=2, allow_nan=False)),
    st.one_of(st.none(), st.booleans()),
)
SCHEMA = "customer_id bigint, payment_date date, amount decimal(18,2), paid boolean"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=40), st.integers(min_value=1, max_value=5))
def test_daily_totals_equal_kept_row_totals_whatever_the_partitioning(spark, rows, partitions):
    payments = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    summary = financial.daily_summary(payments).collect()
    kept = [r for r in rows if r[1] is not None and r[3] is not None]
    owed = sum((r[2] for r in kept if r[3] is False and r[2] is not None), Decimal("0"))
    received = sum((r[2] for r in kept if r[3] is True and r[2] is not None), Decimal("0"))
    assert sum((r["owed"] for r in summary), Decimal("0")) == owed
    assert sum((r["received"] for r in summary), Decimal("0")) == received
    assert len(summary) == len({r[1] for r in kept})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, max_size=40), st.lists(st.tuples(st.integers(0, 5), st.sampled_from(["Ana", "ana", "Bia", None])), max_size=8))
def test_summary_by_name_equals_pairwise_join(spark, rows, customers):
    payments = spark.createDataFrame(rows, SCHEMA)
    accounts = spark.createDataFrame(customers, "id bigint, name string")
    got = {r["name"]: (r["owed"], r["received"]) for r in financial.summary_by_name(payments, accounts).collect()}
    expected: dict = {}
    for cid, _, amount, paid in rows:
        for aid, name in customers:
            if cid is None or cid != aid or name is None:
                continue
            o, r = expected.get(name, (Decimal("0"), Decimal("0")))
            if amount is not None and paid is False:
                o += amount
            if amount is not None and paid is True:
                r += amount
            expected[name] = (o, r)
    assert got == expected
