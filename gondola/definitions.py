"""Reference SQL queries for the job outputs, stored in each package's `sql` directory.

The queries are written for readability in the DuckDB dialect and used to cross-check the Spark
jobs. A query may select from the source tables and reference other queries by file name.
"""

from __future__ import annotations

import re
from pathlib import Path

TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Return all queries keyed by name, each with its dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8")
        for search_dir in (Path(__file__).parent, *extra_dirs)
        for path in search_dir.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> dict[str, str]:
        dependencies = {}
        for table_name in TABLE_REFERENCE_PATTERN.findall(queries[name]):
            if table_name in queries:
                dependencies |= resolve_dependencies(table_name)
        return dependencies | {name: queries[name]}

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql})"
            for cte_name, sql in resolve_dependencies(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
