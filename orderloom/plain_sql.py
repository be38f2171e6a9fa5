"""Independent reference implementations of the built-in queries in plain DuckDB SQL.

Each query's SQL file is named after the query and stored in the ``sql`` directory next to its
module. A first line such as ``-- uses: current_lines`` lists the common table expressions (CTEs)
it needs from this package's own ``sql`` directory. The tests compare each query with its SQL.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"
_USES_DIRECTIVE = "-- uses:"


def load_plain_sql(query: Callable) -> str | None:
    """Return the SQL equivalent of ``query`` over the landed tables, or None if there is none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    ctes: dict[str, str] = {}
    body = _read_statement(path, ctes)
    if not ctes:
        return body
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{body})"


def _read_statement(path: Path, ctes: dict[str, str]) -> str:
    """Read a SQL statement and add the CTEs it uses to ``ctes``, in dependency order."""
    sql = path.read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    header, _, body = sql.partition("\n")
    for name in header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
        if name not in ctes:
            ctes[name] = _read_statement(_SHARED_SQL_DIR / f"{name}.sql", ctes)
    return body
