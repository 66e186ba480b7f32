"""Reference SQL that restates what a report returns, for checking the Spark jobs in DuckDB.

Each file reads the raw tables by name (registered as views) and returns the
report's columns; ``text(name)`` gives a file's SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
