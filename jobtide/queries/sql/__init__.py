"""DuckDB SQL reference implementations of the queries, used by tests to verify results.

``NAME.sql`` implements the query of that name and reads the input tables as views. A
``-- with NAME`` directive includes the common table expressions from ``shared/NAME.sql``.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"^-- with (\w+)$", re.MULTILINE)


def has_duckdb_sql(query_name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (files(__name__) / f"{query_name}.sql").is_file()


def duckdb_sql(query_name: str) -> str:
    """Return the query's SQL as a single statement with all includes resolved."""
    shared_ctes: dict[str, str] = {}

    def load_sql(path: str) -> str:
        sql = (files(__name__) / path).read_text(encoding="utf-8")
        for name in _INCLUDE_PATTERN.findall(sql):
            if name not in shared_ctes:
                shared_ctes[name] = load_sql(f"shared/{name}.sql")
        return _INCLUDE_PATTERN.sub("", sql).strip()

    statement = load_sql(f"{query_name}.sql")
    if not shared_ctes:
        return statement
    cte_definitions = ",\n".join(shared_ctes.values())
    return f"WITH\n{cte_definitions}\nSELECT * FROM (\n{statement}\n)"
