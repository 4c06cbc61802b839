"""The analyses, as lazy functions from DataFrames to DataFrames.

Next to each module lie ``<query>.sql`` files: DuckDB statements that state,
from the plain definitions and without the rewrites the Spark plans use, what
a query returns over the exported tables registered as views.  The test
suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The DuckDB statement stating what query ``name`` returns, if there is one."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
