"""DuckDB SQL reference implementations that tests compare with the job outputs.

Each file is named after the result it computes. It reads the raw tables as views, along with the
results of the dependencies listed on its ``-- uses:`` line.
"""

from functools import cache
from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_queries() -> dict[str, str]:
    sql_files = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def names() -> list[str]:
    """Return the sorted names of the reference queries."""
    return sorted(_load_queries())


def _resolve_dependencies(query: str) -> list[str]:
    """Return a query's transitive dependencies in topological order."""
    dependency_lines = (
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in query.splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    direct_deps = [
        name.strip() for line in dependency_lines for name in line.split(",")
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in [*_resolve_dependencies(_load_queries()[name]), name]
        )
    )


def compose_query(query: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_queries()[name]})"
        for name in _resolve_dependencies(query)
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{query})"])
        + "\nSELECT * FROM result"
    )


def build_statement(name: str) -> str:
    """Build the self-contained SQL statement for the named query."""
    return compose_query(_load_queries()[name])
