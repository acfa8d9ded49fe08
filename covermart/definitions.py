"""Reference SQL definitions of the queries.

Each package keeps its definitions in its ``sql`` folder, in the DuckDB dialect. They favour
readability over scalability, so they serve as both documentation and an independent check.
A statement can reference source tables and other statements by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Load all of the library's SQL statements, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def inline_dependencies(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs, so that it needs only the source tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{statements()[name]})" for name in _resolve_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def get_definition(name: str) -> str:
    """Return the named statement, ready to run against the source tables."""
    return inline_dependencies(statements()[name])


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of the transitive dependencies of ``sql`` in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql)
        if name in statements()
    ]
    all_deps = [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(statements()[name]), name)
    ]
    return list(dict.fromkeys(all_deps))
