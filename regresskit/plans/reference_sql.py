"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes, in DuckDB over the tables registered
as views under their own names, what the query of that name returns. The
tests compare the Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
