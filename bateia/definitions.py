"""Reference SQL definitions for jobs, loaded from each package's `sql` folder.

Each definition specifies a job's expected output in plain DuckDB SQL and is not tuned for scale. Tests
run both and compare the results. A definition can reference raw tables and other definitions by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


class DefinitionRegistry:
    """Registry of the built-in SQL definitions and any found in additional folders."""

    def __init__(self, *folders: Path):
        paths = [
            path
            for folder in (Path(__file__).parent, *folders)
            for path in sorted(folder.rglob("*.sql"))
        ]
        self._texts = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained query for a definition, with its transitive dependencies as CTEs."""
        dependencies, pending = {}, [name]
        while pending:
            current = pending.pop()
            referenced_tables = re.findall(
                r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[current]
            )
            dependencies[current] = [
                table for table in referenced_tables if table in self
            ]
            pending += [
                table for table in dependencies[current] if table not in dependencies
            ]
        ctes = [
            f"{table} AS (\n{self._texts[table]})"
            for table in TopologicalSorter(dependencies).static_order()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
