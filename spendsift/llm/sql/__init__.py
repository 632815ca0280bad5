"""DuckDB SQL reference implementations of some corpus queries, used as an independent check."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
