"""Equivalent DuckDB queries for validating job results on data that fits on one machine.

Each job's query is stored in `sql/JOB.sql` next to its module. It references the stored tables by
name and may use the CTEs defined in `shared.sql`.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def find_job_sql_files() -> dict[str, Path]:
    """Return the SQL file of each job that has one, keyed by job name."""
    return {path.stem: path for path in sorted(_PACKAGE.glob("**/sql/*.sql"))}


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SELECT statement to make it self-contained."""
    shared_ctes = (_PACKAGE / "shared.sql").read_text(encoding="utf-8")
    return f"WITH\n{shared_ctes}SELECT * FROM (\n{statement})"


def build_equivalent_sql(job_name: str) -> str:
    """Build a self-contained SELECT statement that returns the same result as the named job."""
    return with_shared_ctes(find_job_sql_files()[job_name].read_text(encoding="utf-8"))
