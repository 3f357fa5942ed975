"""Reference SQL (DuckDB dialect) stating what several reports and jobs return.

Each ``sql/<report>.sql`` file next to the report's code (``operators/sql``
for reports, ``plans/sql`` for jobs) derives the result straight from the
input tables, registered as views under their own names;
``operators/sql/macros.sql`` holds the shared value parsers.  The tests run
both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = (Path(__file__).with_name("sql"), Path(__file__).parents[1] / "plans" / "sql")
MACROS = SQL_DIRS[0] / "macros.sql"


def _path(name: str) -> Path:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """Macros plus the reference query for ``name``."""
    return MACROS.read_text() + "\n" + _path(name).read_text()


def reference_names() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql") if p.stem != "macros")
