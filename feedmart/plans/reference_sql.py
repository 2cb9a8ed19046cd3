"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``sql/NAME.sql`` file runs over the stored tables registered as views
under their own names.  The tests compare the Spark jobs against them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
