"""Reference DuckDB SQL for the queries, written for clarity and used by the tests to verify query results.

``<query>.sql`` may reference the input tables, as views with the same names, and any CTE in ``layers.sql``.
"""

from importlib.resources import files

_SHARED_SQL_NAME = "layers"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    names = [
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    ]
    return sorted(name for name in names if name != _SHARED_SQL_NAME)


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a SELECT to build a self-contained statement."""
    return f"{_text(_SHARED_SQL_NAME)}\nSELECT * FROM (\n{select_sql}\n)"


def load_statement(query_name: str) -> str:
    """Load a query's reference SQL as a self-contained statement."""
    return with_shared_ctes(_text(query_name))
