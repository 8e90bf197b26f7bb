"""Named jobs. Each is a function ``(spark, data_dir, **params) -> DataFrame`` over the tables of
``data_dir``; parameters default to the values used in the study.

For jobs whose result can be stated in plain SQL, ``sql/<job>.sql`` holds that statement in the
DuckDB dialect, over views named like the tables. It is a second, independent statement of what
the job returns, used to test it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
