"""Reference SQL for DuckDB, stating what some queries return in plain SQL.

Each entry is a query over the input tables registered as views under their
own names. The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``sql/<name>.sql`` file beside the job modules."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
