"""Reference SQL (DuckDB dialect) stating what each job returns, for cross-checks in tests.

Each ``<job>.sql`` runs over views named like the tables and uses the job's
default parameters.  It is written for clarity, not speed: it states the
result by brute force where the Spark job factorises the work.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    """The reference statement of a job."""
    return resources.files(__name__).joinpath(f"{job}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
