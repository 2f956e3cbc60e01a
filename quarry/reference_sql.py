"""Reference SQL (DuckDB dialect) that states what a query returns.

Each ``<query>.sql`` file sits beside the module that implements the query and
reads the landed tables as views named after them. ``{name}`` in it stands for the
file of that name in ``shared_sql``, which holds what several queries begin with.
Tests run the SQL on DuckDB and compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_SHARED = "shared_sql"


def queries_in(folder: Path) -> dict[str, str]:
    """The SQL of every query below ``folder``, shared parts filled in."""
    shared = {p.stem: p.read_text().rstrip() for p in _ROOT.rglob(f"{_SHARED}/*.sql")}
    found = {}
    for path in sorted(folder.rglob("*.sql")):
        if path.parent.name != _SHARED:
            sql = path.read_text()
            for name, part in shared.items():
                sql = sql.replace(f"{{{name}}}", part)
            found[path.stem] = sql
    return found


def reference_queries() -> dict[str, str]:
    return queries_in(_ROOT)
