"""Compare a Spark query result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

TABLES = ("customer_lines", "payment_lines", "debtor_accounts", "ledger_entries")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01")) if value == value else value
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def compare(spark_df, data_dir: str, sql: str, ordered_by: str | None = None) -> list[str]:
    """Return differences between the Spark result and the SQL result (empty when equal)."""
    problems = []
    cols, expected = duckdb_rows(data_dir, sql)
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark={spark_df.columns} sql={cols}")
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalize(actual), normalize(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        problems.append(
            f"rows differ: spark={len(actual)} sql={len(expected)} missing={missing} extra={extra}"
        )
    return problems
