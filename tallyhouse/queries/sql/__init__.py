"""Unoptimised reference implementations of the queries in plain DuckDB SQL.

The tests compare each query with its reference statement. A statement can refer to the input tables by name, and to
any other SQL files in this directory that it declares in a ``-- uses:`` line.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and its dependencies as one executable statement."""
    return prepend_dependencies(_read_sql(name))


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql(name)})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    names = [
        name
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for name in line.split(", ")
    ]
    return [
        dependency
        for name in names
        for dependency in (*_resolve_dependencies(_read_sql(name)), name)
    ]
