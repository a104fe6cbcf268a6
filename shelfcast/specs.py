"""Reference SQL implementations of the queries, for DuckDB to run over the input tables.

They use row-level logic and are not optimized, so they serve as an independent check on the Spark
jobs and as exact, readable specifications. Each is stored in the `sql` directory next to its
query and may use the shared CTEs in `terms.sql`.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statement(query_name: str) -> str:
    """Load the self-contained reference SQL for a query."""
    return with_shared_ctes(_find_sql_files()[query_name].read_text())


def list_sql_queries() -> list[str]:
    """List the names of the queries that have reference SQL."""
    return sorted(_find_sql_files())


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    return f"{(_PACKAGE_DIR / 'terms.sql').read_text()}SELECT * FROM (\n{sql})"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
