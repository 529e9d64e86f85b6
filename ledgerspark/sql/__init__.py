"""DuckDB statements stating what some queries return, used to test them.

Each ``<name>.sql`` file reads the tables as views named after them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
