"""Reference DuckDB SQL used to validate query results.

``sql/<query>.sql`` is the most direct implementation of a query and is not optimized for scale. It
may reference the tables of a data folder and the CTEs defined in ``sql/shared``.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL = files(__package__) / "sql"


def _read_sql_files(folder: Traversable) -> dict[str, str]:
    scripts = sorted(
        (f for f in folder.iterdir() if f.name.endswith(".sql")), key=lambda f: f.name
    )
    return {
        f.name.removesuffix(".sql"): f.read_text(encoding="utf-8").strip()
        for f in scripts
    }


def _with_shared_ctes(statement: str, shared_ctes: dict[str, str]) -> str:
    required_ctes: dict[str, str] = {}

    def add_referenced_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in shared_ctes and name not in required_ctes:
                add_referenced_ctes(shared_ctes[name])
                required_ctes[name] = f"{name} AS (\n{shared_ctes[name]}\n)"

    add_referenced_ctes(statement)
    if not required_ctes:
        return statement
    cte_sql = ",\n".join(required_ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)"


def sql_definitions(folder: Traversable = _SQL) -> dict[str, str]:
    """Return a self-contained statement for each query that has an exact SQL equivalent."""
    ctes = _read_sql_files(_SQL / "shared")
    return {
        name: _with_shared_ctes(sql, ctes)
        for name, sql in _read_sql_files(folder).items()
    }
