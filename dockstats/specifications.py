"""Reference DuckDB statements that define the expected query results for the tests.

A query's statement is the `.sql` file of the same name next to its module. It favors clarity over
speed, and may select from the input tables and from any other `.sql` file by that file's name.
"""

import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    sql_files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}


def _find_dependencies(statement: str) -> list[str]:
    return sorted(
        set(re.findall(r"\b(?:FROM|JOIN) (\w+)", statement)) & _load_statements().keys()
    )


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive `.sql` dependencies as CTEs."""
    dependencies = {}
    pending = _find_dependencies(statement)
    while pending:
        name = pending.pop()
        dependencies[name] = _find_dependencies(_load_statements()[name])
        pending += dependencies[name]
    ordered_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})" for name in ordered_names
    )
    return f"WITH {ctes}\n{statement}" if ctes else statement


def get_sql_specification(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it relies on a model, sketch or random sample."""
    name = query.__name__
    return (
        inline_dependencies(f"SELECT * FROM {name}")
        if name in _load_statements()
        else None
    )
