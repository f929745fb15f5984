"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job reads the Parquet tables it needs from ``tables_dir`` and composes the
operators of :mod:`tidemark.operators`. Some jobs have a brute-force SQL
statement beside them (``<job>.sql``) that states the same result over the
same tables in plain SQL; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(name: str) -> str:
    """The plain-SQL statement of a job's result, or '' if it has none."""
    f = resources.files(__package__) / f"{name}.sql"
    return f.read_text() if f.is_file() else ""


def plain_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
