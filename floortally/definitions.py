"""Reference DuckDB SQL definitions of the queries that return exact results.

Each is stored in the ``sql`` directory next to its query's code. A first line of ``-- uses: a, b``
declares the other definitions it depends on, which it reads as tables.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained statement for ``name`` over the archive's tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        statement = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        if statement.startswith(_USES_DIRECTIVE):
            dependencies, statement = statement.removeprefix(_USES_DIRECTIVE).split(
                "\n", 1
            )
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, statement)

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS (\n{statement})" for cte_name, statement in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
