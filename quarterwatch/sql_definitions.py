"""Independent reference implementations of each query in DuckDB SQL.

The statements are stored in the ``sql`` directory next to each query's code. They reference the input tables
and each other by name, and are written for clarity rather than scale. Tests compare Spark results against them.
"""

import re
from functools import cache
from pathlib import Path


@cache
def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by query name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def get_query_sql(name: str) -> str:
    """Return a query's SQL with dependencies inlined, so it requires only the input tables."""
    return inline_dependencies(load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    ctes = [
        f"{name} AS (\n{load_statements()[name]})"
        for name in resolve_dependencies(statement)
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's transitive dependencies in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement)
        if name in load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*resolve_dependencies(load_statements()[name]), name)
        )
    )
