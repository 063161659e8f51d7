"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each file is named after the job it describes and reads the landed tables as
views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
