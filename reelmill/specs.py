"""Reference implementations of the jobs in plain DuckDB SQL.

Each `sql/<name>.sql` file next to the jobs contains one query over the source tables and other
specs, which it references by name. Specs favour readability over scalability; the tests compare
job output against them.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for the spec `name`, with its dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _find_dependencies(current)
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = (
        f"{table} AS (\n{_files()[table]})"
        for table in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _find_dependencies(name: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _files()[name])) & _files().keys()
    )


@cache
def _files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }
