"""DuckDB SQL stating what each read-only job returns, used to check the jobs.

Each ``<job>.sql`` runs over views named after the input tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
