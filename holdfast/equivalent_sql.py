"""Reference implementations of the jobs in DuckDB SQL.

Each ``sql/<job>.sql`` next to a job's module computes the same result, favouring clarity over speed, from
views named after the input tables. The tests compare job output against these queries. Shared subqueries
live in ``plans/sql/shared`` and are prepended as CTEs to the statements that reference them.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def _read_sql_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text().strip()
        for path in sorted(_PACKAGE_DIR.glob(pattern))
    }


def load_sql_statements() -> dict[str, str]:
    """Load the reference SQL statements, keyed by job name, with the shared CTEs they depend on."""
    ctes = _read_sql_files("plans/sql/shared/*.sql")

    def resolve_dependencies(sql: str) -> list[str]:
        direct_deps = [
            name for name in ctes if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
        ]
        return list(
            dict.fromkeys(
                name
                for dep in direct_deps
                for name in (*resolve_dependencies(ctes[dep]), dep)
            )
        )

    def prepend_ctes(sql: str) -> str:
        definitions = ",\n".join(
            f"{name} AS (\n{ctes[name]}\n)" for name in resolve_dependencies(sql)
        )
        return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if definitions else sql

    return {
        name: prepend_ctes(sql) for name, sql in _read_sql_files("*/sql/*.sql").items()
    }
