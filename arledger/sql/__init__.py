"""DuckDB SQL stating what each query returns, used to test the Spark jobs.

Each ``<query>.sql`` file holds the final SELECT of one query over the tables
``customer_lines``, ``payment_lines``, ``debtor_accounts`` and
``ledger_entries``.  Files that work on landed lines use the common table
expressions of ``landed_lines.sql``, which parse and validate the lines with
the same rules as the Spark readers, written independently in SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIX = "landed_lines"


def names() -> list[str]:
    """Queries that have SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PREFIX)


def query_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    if "-- uses: landed_lines" in body:
        prefix = (_HERE / f"{_PREFIX}.sql").read_text(encoding="utf-8").strip()
        return f"WITH {prefix}\n{body}"
    return body
