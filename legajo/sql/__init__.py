"""DuckDB statements of what some jobs return, used to test them.

Each file is named for what it computes and reads the landed tables as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
