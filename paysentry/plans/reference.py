"""Reference SQL of the queries that have an exact answer.

Each ``sql/<name>.sql`` file states a query's result in DuckDB SQL over the
raw tables registered as views under their own names. The test suite runs
both engines on small tables and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
