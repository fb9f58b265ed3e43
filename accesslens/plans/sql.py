"""Reference SQL that states what a job returns, for checking it.

Each ``<name>.sql`` file beside this module is a DuckDB query over the log
tables registered as views under their table names. It computes the same
result as the job of that name with its default arguments (look-back
``as_of`` = newest event time, ``hours`` = 24, ``limit`` = 10). Times are
returned as UTC wall-clock timestamps.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
