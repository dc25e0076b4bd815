"""Reference SQL for the reports, written for DuckDB.

Each ``sql/<report>.sql`` file holds the final SELECT of one report (optionally
preceded by extra common-table expressions starting with a comma); the shared
definitions of clean lines, the customer table and the default market's members
live in ``sql/_clean_customers.sql``.  The tests run these over the same Parquet
tables and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "_clean_customers.sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def oracle_text(name: str) -> str:
    shared = _strip_comments((SQL_DIR / SHARED).read_text()).strip()
    body = _strip_comments((SQL_DIR / f"{name}.sql").read_text()).strip()
    # A body either starts with ", extra AS (...)" (more common-table
    # expressions) or directly with its SELECT; both follow the shared ones.
    return f"WITH {shared}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_text(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.name.startswith("_")}
