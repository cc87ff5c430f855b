"""Reference SQL definitions for validating query results with DuckDB.

Each statement is stored in a `.sql` file next to the query's code. A `-- uses: a, b` line declares
dependencies, which are included as CTEs. A `{{name}}` placeholder inlines a statement as a
subquery, which can reference tables defined in the enclosing scope.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """Load the named statement as a self-contained query over the source tables."""
    return expand_dependencies(_load_statement(name))


def expand_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    dependencies = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            sql = _load_statement(name)
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies


def _load_statement(name: str) -> str:
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"({load_sql_definition(match[1])})", sql
    )
