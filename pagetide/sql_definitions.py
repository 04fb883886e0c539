"""Reference SQL implementations of the queries, in the DuckDB dialect.

They are written for clarity on small data, independently of the Spark code, and the tests compare the
two. Each is stored in the ``sql`` directory next to its query's code. A ``-- uses: a, b`` line declares
dependencies on other statements. Input tables must be registered as views with the same names.
"""

from __future__ import annotations

import re
from pathlib import Path

USES_LINE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _files()


def sql_definition(name: str) -> str:
    """Return the named SQL statement with its dependencies recursively inlined as CTEs."""
    sql = _files()[name].read_text(encoding="utf-8")
    uses_match = USES_LINE.search(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{sql_definition(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
