"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Every ``<job>.sql`` file here is the final SELECT of one job over the cleaned tables that
``star_tables.sql`` defines (as common table expressions over the raw sources, which
must be registered as views under their own names). ``reference_sql(job)`` returns the
complete statement.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_TABLES = "star_tables"


def reference_sql(job: str) -> str:
    """Complete DuckDB statement for ``job``: the shared table definitions, then its SELECT."""
    tables = (_HERE / f"{_TABLES}.sql").read_text().strip()
    body = (_HERE / f"{job}.sql").read_text().strip()
    if body[:15].upper() == "WITH RECURSIVE ":
        return f"WITH RECURSIVE {tables},\n{body[15:]}"
    if body[:5].upper() == "WITH ":
        return f"WITH {tables},\n{body[5:]}"
    return f"WITH {tables}\n{body}"


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _TABLES)


def all_reference_sql() -> dict[str, str]:
    return {job: reference_sql(job) for job in jobs_with_reference_sql()}
