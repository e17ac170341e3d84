"""DuckDB statements that state what a job returns, one ``<job>.sql`` file each.

They run over the exported tables registered as views under their own names
and serve as independent checks of the Spark jobs.  Shared building blocks
(the silver tables, gold tables and detections) are kept in ``_common.sql``
as ``WITH`` clauses and prefixed to each statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def common_sql() -> str:
    """The shared WITH clauses: silver tables, gold tables and detections."""
    return (_HERE / "_common.sql").read_text()


def statement(name: str) -> str:
    """The full statement for job ``name`` (common clauses included)."""
    body = (_HERE / f"{name}.sql").read_text().strip().rstrip(";")
    head = common_sql().strip()
    if body.upper().startswith("WITH RECURSIVE "):
        return f"WITH RECURSIVE {head[len('WITH'):].lstrip()},\n{body[len('WITH RECURSIVE '):]}"
    if body.upper().startswith("WITH "):
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"


def statements() -> dict[str, str]:
    """Every job with a statement, mapped to it."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql"))
            if not p.stem.startswith("_")}
