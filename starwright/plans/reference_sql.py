"""Reference SQL: an independent statement of what each query returns, written for DuckDB.

Each ``sql/<query>.sql`` holds the query's final statement over the warehouse tables, and
``sql/warehouse_tables.sql`` restates the load rules as common table expressions over the raw
tables. Tests run the composed statement in DuckDB, with each raw table registered as a view of
its name, and compare the result with the Spark job.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "warehouse_tables"


def _read(name: str) -> str:
    return resources.files("starwright.plans").joinpath("sql", f"{name}.sql").read_text("utf-8")


def names() -> list[str]:
    """Queries that have reference SQL."""
    folder = resources.files("starwright.plans").joinpath("sql")
    out = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in out if n != _PRELUDE)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``."""
    prelude = _read(_PRELUDE).rstrip()
    body = _read(name).strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {prelude.rstrip(',')}\n{body}"
    return f"WITH {prelude}\n{body}"
