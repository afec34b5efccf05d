"""DuckDB statements that state independently what some jobs return.

Each ``NAME.sql`` file is written against views named after the snapshot
tables, in terms of link joins rather than the array operations the Spark
jobs use, so that the two can be compared as a check of correctness.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
