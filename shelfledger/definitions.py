"""Reference SQL definitions of job results, written in the DuckDB dialect for the default rules.

Each definition is stored next to its job as ``<result>.sql`` and favours clarity over scalability.
A ``-- builds on: a, b`` header on the first line declares dependencies on other definitions, which
can then be queried as tables. The tests validate the Spark jobs against these definitions.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- builds on:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the named result has a SQL definition."""
    return name in _files()


def load_definition(name: str) -> str:
    """Load the named definition as a single SQL query over the source tables."""
    return inline_dependencies(_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend all dependencies of ``sql`` as CTEs."""
    ctes = [
        f"{name} AS (\n{query})" for name, query in _resolve_dependencies(sql).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Map each transitive dependency of ``sql`` to its query, in topological order."""
    header = sql.partition("\n")[0]
    dependencies: dict[str, str] = {}
    if header.startswith(_DEPENDENCY_PREFIX):
        for name in header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split():
            query = _files()[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies
