"""Load the DuckDB SQL equivalents of the queries."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a SQL file."""
    return sorted(path.stem for path in SQL_FOLDER.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a query's SQL, ready to run against views named after the input tables."""
    return prepend_ctes(_read_sql_file(name))


def prepend_ctes(sql: str) -> str:
    """Recursively resolve the ``-- uses:`` dependencies of ``sql`` and prepend them as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(statement: str) -> None:
        for name in (
            ", ".join(_USES_PATTERN.findall(statement)).replace(",", " ").split()
        ):
            if name not in ctes:
                collect_dependencies(_read_sql_file(name))
                ctes[name] = f"{name} AS (\n{_read_sql_file(name)})"

    collect_dependencies(sql)
    clauses = ",\n".join(ctes.values())
    return f"WITH {clauses}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str:
    path = SQL_FOLDER / f"{name}.sql"
    return (path if path.exists() else SQL_FOLDER / "shared" / path.name).read_text(
        encoding="utf-8"
    )
