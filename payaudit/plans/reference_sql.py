"""Plain SQL statements of what some table-backed queries return.

They state each query's result independently of the Spark code, over views
named after the tables (``pedidos``, ``pagamentos``), and serve to test it.
"""

from __future__ import annotations

from pathlib import Path

_FOLDER = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The statement stored as ``sql/<name>.sql``."""
    return (_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _FOLDER.glob("*.sql"))
