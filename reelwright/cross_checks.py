"""DuckDB reference queries that the tests use to verify the output of most jobs.

Each ``.sql`` file is stored next to the code it checks and named after the result it computes. A
``-- uses: a, b`` line declares dependencies on other SQL files, which it can then query as tables.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

from reelwright.jobs import entry_points


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _get_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.*)$", _load_sql_files()[name], re.MULTILINE)
    return [dependency for line in lines for dependency in line.split(", ")]


def list_cross_checks() -> list[str]:
    """List the entry points that have a reference ``.sql`` file of the same name."""
    return [name for name in entry_points() if name in _load_sql_files()]


def build_cross_check_sql(name: str) -> str:
    """Build one DuckDB query over the source tables, with its ``-- uses`` dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _get_dependencies(current)
        pending += dependencies[current]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
