"""Runnable analyses: each function takes ``(spark, folder)``, reads the tables it
needs from ``folder`` and returns the analysis as a DataFrame.

Several analyses have a DuckDB statement of the same result beside them in
``sql/`` (views named after the tables), used by the tests as an independent
oracle; :func:`oracle_sql` loads one by name.
"""

from __future__ import annotations

from importlib import resources


def oracle_sql(name: str) -> str:
    """The DuckDB statement stored as ``sql/<name>.sql``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def oracle_names() -> list[str]:
    """Names of all stored DuckDB statements."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
