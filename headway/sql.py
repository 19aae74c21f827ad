"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each query is stored next to its job as ``<job name>.sql``. The queries favor readability over
scalability, and the tests compare job output against them.
"""

from functools import cache
from pathlib import Path

_SHARED_CTES_NAME = "shared_steps"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_jobs_with_sql() -> list[str]:
    return sorted(_find_sql_files().keys() - {_SHARED_CTES_NAME})


def load_job_sql(job_name: str) -> str:
    """Load a job's reference SQL, which expects views named after the input tables."""
    return with_shared_ctes(_find_sql_files()[job_name].read_text(encoding="utf-8"))


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs, such as ``yearly`` and ``pairs``, to a query."""
    return f"{_find_sql_files()[_SHARED_CTES_NAME].read_text(encoding='utf-8')}SELECT * FROM (\n{sql})"
