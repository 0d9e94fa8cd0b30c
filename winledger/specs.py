"""Load the reference implementations of the queries, written in plain SQL for DuckDB.

Each package keeps these statements in its ``sql`` folder. The tests run them against the raw tables and
compare the results with the Spark jobs' output. A statement declares its dependencies in a line
``-- uses: first, second``.
"""

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_spec_names() -> list[str]:
    return list(_load_statements())


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies in topological order."""
    direct_deps = [
        name for line in _USES_PATTERN.findall(statement) for name in line.split(", ")
    ]
    all_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_load_statements()[name]), name)
    ]
    return list(dict.fromkeys(all_deps))


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs so that it reads only raw tables."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def get_spec_sql(name: str) -> str:
    """Return the named spec as a standalone SQL statement."""
    return inline_dependencies(_load_statements()[name])
