"""Reference SQL definitions of the jobs, in the DuckDB dialect.

Each package stores its definitions in its `sql` folder. They favour clarity over performance, and
the tests compare every job against its definition. A first line of `-- uses: a, b` declares
dependencies on other definitions, which are exposed as CTEs. Appending `_after_changes` to any name
evaluates that definition against the extracts with their CDC feeds applied.
"""

from __future__ import annotations

from pathlib import Path

from starmart.sources.extracts import CDC_FEEDS

USES_DIRECTIVE = "-- uses:"
AFTER_CHANGES_SUFFIX = "_after_changes"


def build_sql_definition(name: str) -> str:
    """Build the named query with its dependencies as CTEs, so it reads only source tables."""
    statements: dict[str, str] = {}
    _collect_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    sql = _load_statement(name)
    if sql.startswith(USES_DIRECTIVE):
        for dependency in sql.splitlines()[0].removeprefix(USES_DIRECTIVE).split(","):
            _collect_dependencies(dependency.strip(), statements)
    statements[name] = sql


def _load_statement(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    if not name.endswith(AFTER_CHANGES_SUFFIX):
        raise LookupError(f"no SQL definition is named {name}")
    dependencies = ", ".join(extract + AFTER_CHANGES_SUFFIX for extract in CDC_FEEDS)
    alias_ctes = ", ".join(
        f"{extract} AS (FROM {extract}{AFTER_CHANGES_SUFFIX})" for extract in CDC_FEEDS
    )
    base_query = build_sql_definition(name.removesuffix(AFTER_CHANGES_SUFFIX))
    return f"{USES_DIRECTIVE} {dependencies}\nWITH {alias_ctes} FROM ({base_query})\n"
