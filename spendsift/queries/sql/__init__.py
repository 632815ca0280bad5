"""DuckDB SQL reference implementations, used to verify the query results independently.

Each file is named after the query it implements; files with a leading underscore are shared CTEs.
A file may select from the input tables and, by name, from any other file.
"""

import re
from importlib.resources import files

STATEMENTS = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in files(__name__).iterdir()
    if entry.name.endswith(".sql")
}


def names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(name for name in STATEMENTS if not name.startswith("_"))


def has_all_columns(sql: str) -> bool:
    """Return False if the SQL is marked as omitting nondeterministic columns, such as the run id."""
    return not sql.startswith("-- Partial")


def resolve_dependencies(sql: str) -> dict[str, str]:
    """Return a statement's transitive dependencies as {name: SQL}, in topological order."""
    dependencies: dict[str, str] = {}
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if source in STATEMENTS and source not in dependencies:
            dependencies |= resolve_dependencies(STATEMENTS[source]) | {
                source: STATEMENTS[source]
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Inline a statement's dependencies as CTEs so that it needs only the input tables."""
    statements = resolve_dependencies(sql) | {"final_result": sql}
    ctes = (
        f"{name} AS MATERIALIZED (\n{statement})"
        for name, statement in statements.items()
    )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM final_result"
