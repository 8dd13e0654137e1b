"""SQL statements of what some jobs return, for checking the Spark plans
against an independent engine (DuckDB) over the same input tables.

Each ``<job>.sql`` holds the final SELECT of one job; statements that build
on the harmonised tables are prefixed with ``harmonized_tables.sql``, a
chain of common table expressions (``si_all``, ``ss_all``, ``si``, ``ss``).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PREFIX = _HERE.parent / "harmonized_tables.sql"


def statement(name: str) -> str:
    """Complete SQL statement of job ``name``.

    A ``/*job*/`` marker inside a statement stands for the complete
    statement of that job, so a statement can build on others.
    """
    import re
    body = (_HERE / f"{name}.sql").read_text()
    if body.startswith("-- "):
        body = body.split("\n", 1)[1]
    markers = set(re.findall(r"/\*([a-z_]+)\*/", body))
    if markers:
        for marker in markers:
            body = body.replace(f"/*{marker}*/", statement(marker))
        return body
    return _PREFIX.read_text() + body


def statements() -> dict[str, str]:
    """All statements, by job name."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql"))}
