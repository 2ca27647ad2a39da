"""Reference queries in DuckDB SQL, used by the tests to verify the Spark results.

The queries live in the ``sql`` folder next to their entry points and read the input tables by name.
A query declares its dependencies with a ``-- uses: first, second`` line. ``first as other`` defines
an alias, so subsequent queries that reference ``other`` read the result of ``first``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_sql_query(name: str) -> bool:
    """Check whether a reference query with this name exists."""
    return name in _read_sql_files()


def statement(name: str) -> str:
    """Build the full SQL for a reference query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_sql_dependencies(name: str) -> dict[str, str]:
    ctes = {}
    for dependency in (
        entry
        for line in _USES_PATTERN.findall(_read_sql_files()[name])
        for entry in line.split(", ")
    ):
        dep_name, _, alias = dependency.partition(" as ")
        ctes |= _resolve_sql_dependencies(dep_name) | (
            {alias: f"SELECT * FROM {dep_name}"} if alias else {}
        )
    return ctes | {name: _read_sql_files()[name]}


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
