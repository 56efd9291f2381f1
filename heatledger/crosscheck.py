"""Reference SQL queries for cross-checking job results against DuckDB.

Each ``.sql`` file in the package is stored next to the code it mirrors and contains one ``SELECT``. A query
can read the inspection tables and reference other queries by file name.
"""

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b")


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the SQL files in the package and in ``extra_dirs``, keyed by file stem."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in sorted(directory.rglob("*.sql"))
    }


def build_sql_statement(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained statement for the named query, with all its dependencies included as CTEs."""
    sql_files = find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for relation in _TABLE_REFERENCE_PATTERN.findall(sql):
            if relation in sql_files and relation not in ctes:
                add_cte(relation)
        ctes[cte_name] = sql

    add_cte(name)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"
