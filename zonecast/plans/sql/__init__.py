"""DuckDB SQL equivalents of the queries, used to validate their results against a second engine.

Most are named after their query; the others are shared steps or the exact part of an approximate query.
A statement whose first line is `-- uses: a, b` references the statements `a.sql` and `b.sql` as CTEs.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses: "


def equivalent_sql(name: str) -> str:
    """Return a self-contained SQL statement over the input tables, with its dependencies inlined as CTEs."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_USES_DIRECTIVE):
        return sql
    dependencies, _, statement = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
    ctes = ",\n".join(
        f"{dependency} AS (\n{equivalent_sql(dependency)})"
        for dependency in dependencies.split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})\n"
