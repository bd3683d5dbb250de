"""Jobs that bind the input tables of a data folder to the operators.

``sql/NAME.sql`` holds, for jobs whose result plain SQL can state, a DuckDB
query over the input tables (registered as views under their own names) that
computes the same rows; the tests compare each job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_names() -> list[str]:
    """Jobs with a SQL statement; files starting with ``_`` are shared parts."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def sql_text(name: str) -> str:
    """The statement for job ``name``; a line ``-- include: _part`` is replaced
    by the common table expressions of ``sql/_part.sql``."""
    lines = []
    for line in (SQL_DIR / f"{name}.sql").read_text().splitlines():
        if line.startswith("-- include: "):
            lines.append((SQL_DIR / f"{line.removeprefix('-- include: ').strip()}.sql").read_text().rstrip())
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"
