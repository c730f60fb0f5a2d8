"""Reference SQL definitions of the queries.

Every package has one ``sql/<query>.sql`` file per query, in the DuckDB dialect. The statements share
no code with the Spark jobs, so the tests use them as an independent oracle. A statement may reference
another one by name, as if it were a view.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_RELATION = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    dependencies: list[str] = []
    for relation in _RELATION.findall(_load_statements()[name]):
        if relation in _load_statements():
            dependencies += [*_resolve_dependencies(relation), relation]
    return list(dict.fromkeys(dependencies))


def has_definition(name: str) -> bool:
    """Return whether the query has a SQL definition. Approximate queries and ML models have none."""
    return name in _load_statements()


def sql_definition(name: str) -> str:
    """Build self-contained SQL for query ``name`` over the raw tables, with dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]}\n)"
        for cte in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
