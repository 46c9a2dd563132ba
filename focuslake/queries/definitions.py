"""Reference implementations of the queries in DuckDB SQL.

Each file in ``sql/`` is named after its result and may reference the input tables or other files'
results by name. The SQL is written for clarity, not for scale, and the tests compare the Spark
queries against it.
"""

import re
from collections.abc import Collection
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_sql_sources() -> dict[str, str]:
    sql_dir = files(__package__) / "sql"
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sql_dir.iterdir()
    }


def names() -> list[str]:
    return sorted(_load_sql_sources())


def build_statement(name: str, existing_tables: Collection[str] = ()) -> str:
    """Build a query over the input tables and ``existing_tables``, with dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        table_refs = re.findall(
            r"\b(?:from|join)\s+(\w+)", _load_sql_sources()[current]
        )
        dependencies[current] = sorted(
            (_load_sql_sources().keys() & table_refs) - set(existing_tables)
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte} as materialized (\n{_load_sql_sources()[cte]})" for cte in cte_order
    )
    return f"with {ctes}\nselect * from {name}"
