"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

The tests compare query results against these statements. ``sql/<query>.sql`` may contain a ``{{name}}``
placeholder, which expands to the common table expression (CTE) in ``sql/shared/<name>.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """List the names of the queries that have an exact SQL equivalent."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_query_sql(query_name: str) -> str:
    """Load a query's SQL with its shared CTEs expanded."""
    return expand_shared_ctes(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def expand_shared_ctes(statement: str) -> str:
    """Recursively replace ``{{name}}`` placeholders with the shared CTE definitions."""

    def render_cte(name: str) -> str:
        body = (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
        return f"{name} AS (\n{expand_shared_ctes(body)})"

    return re.sub(r"\{\{(\w+)\}\}", lambda match: render_cte(match[1]), statement)
