"""DuckDB reference SQL that defines expected query results independently of Spark.

Each file in `sql/` is a single SELECT over the input tables. A `-- uses: a, b` line declares
dependencies on other files, whose results can then be referenced by name.
"""

import re
from importlib.resources import files

SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(file.name.removesuffix(".sql") for file in SQL_DIR.iterdir())


def build_statement(name: str) -> str:
    """Build a standalone SQL statement with its dependencies inlined as CTEs."""
    *dependencies, (_, sql) = _load_with_dependencies(name).items()
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})" for cte_name, cte_sql in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    sql_by_name = {}
    for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in dependencies.split(", "):
            sql_by_name |= _load_with_dependencies(dependency)
    return sql_by_name | {name: sql}
