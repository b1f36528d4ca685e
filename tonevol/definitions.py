"""Reference SQL definitions of the job outputs, in DuckDB's dialect.

The files in the ``sql`` directories favor clarity over scalability, and the tests validate the
jobs against them. A file can declare dependencies on other files in a ``-- uses:`` line.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("tonevol.plans", "tonevol.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a definition's transitive dependencies in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    ordered_deps = [
        step for dep in direct_deps for step in (*_resolve_dependencies(dep), dep)
    ]
    return list(dict.fromkeys(ordered_deps))


def names() -> list[str]:
    """Return all definition names, including intermediate steps that are not jobs."""
    return sorted(_load_sql_files())


def sql(name: str) -> str:
    """Return a definition as a single query over the input tables, with its dependencies as CTEs."""
    ctes = [
        f"{step} AS (\n{_load_sql_files()[step]})"
        for step in (*_resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
