"""Reference SQL implementations of each query, in DuckDB's dialect.

The ``sql/`` folder next to a query's code has one file per result, written without regard to scale
and independently of the Spark code; the tests compare the two. A file declares its dependencies
with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

from graphlib import TopologicalSorter
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class PlainSql:
    """The SQL files in this package and any extra folders, indexed by name."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._files = {
            path.stem: path for folder in folders for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def text(self, name: str) -> str:
        return self._files[name].read_text(encoding="utf-8").strip()

    def uses(self, name: str) -> list[str]:
        """Return the direct dependencies declared in a SQL file."""
        lines = (
            line
            for line in self.text(name).splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        return [
            dep.strip()
            for line in lines
            for dep in line.removeprefix(_USES_DIRECTIVE).split(",")
        ]

    def statement(self, name: str) -> str:
        """Build a self-contained statement over the input tables, with dependencies as CTEs."""
        graph, pending = {}, [name]
        while pending:
            node = pending.pop()
            graph[node] = self.uses(node)
            pending += [dep for dep in graph[node] if dep not in graph]
        ctes = (
            f"{node} AS (\n{self.text(node)}\n)"
            for node in TopologicalSorter(graph).static_order()
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
