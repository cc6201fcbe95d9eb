"""Reference SQL stating what some jobs return.

Each ``NAME.sql`` file is DuckDB SQL over the tables registered as views
under their own names; the tests compare the job of the same name with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def statements(folder: Path = SQL_DIR) -> dict[str, str]:
    """Map of job name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
