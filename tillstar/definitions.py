"""Reference SQL definitions of each job's result.

A job's definition is stored as ``sql/<job name>.sql`` in its package. Definitions use the DuckDB
dialect and favour clarity over scalability. The tests validate job output against them.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_sql_definition(job: Callable) -> str | None:
    """Return the job's equivalent SQL query over the source tables, or None if it has none."""
    path = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    if not path.is_file():
        return None
    query = path.read_text(encoding="utf-8")
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in get_shared_relations().items()
        if re.search(rf"\b{name}\b", query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def get_shared_relations() -> dict[str, str]:
    """Return the SQL of relations shared across definitions, such as the star view, by name."""
    paths = sorted(
        (files("tillstar.plans") / "sql").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for path in paths
    }
