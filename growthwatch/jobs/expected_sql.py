"""Expected SQL of the jobs, for testing them against an independent engine.

Each ``<job>.sql`` file beside the job modules states, in plain SQL over the
input tables (one view per table, named like the table), what the job of
the same name returns. The SQL is written for DuckDB.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Job name -> its expected SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
