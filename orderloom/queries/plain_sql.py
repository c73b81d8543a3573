"""Assembles the `.sql` files in the query packages into standalone DuckDB statements over the input tables.

Each file contains one SELECT and is named after its result. An optional first line `-- uses: a, b AS c` declares
its dependencies, which are prepended as common table expressions (CTEs). Aliases let the order rule files,
which read `given_requests` and `given_lines`, be reused for orders from any source.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(entry: str) -> dict[str, str]:
    """Return the statements required by one `uses` entry, keyed by CTE name, in dependency order."""
    name, _, alias = entry.strip().partition(" AS ")
    first_line = _load_statements()[name].splitlines()[0]
    ctes = {}
    if first_line.startswith(_USES_DIRECTIVE):
        for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
            ctes |= _resolve_dependencies(dependency)
    return ctes | {alias or name: _load_statements()[name]}


def plain_sql(name: str) -> str:
    """Build the standalone SQL statement for the query `name`."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement})"
        for cte_name, statement in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
