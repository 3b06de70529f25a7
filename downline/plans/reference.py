"""Reference SQL: each query's result stated as plain SQL over the same tables.

The files in ``sql/`` are written for DuckDB with every table registered as a
view under its own name.  They use plain range joins and the literal
anti-join form of the family rule, independent of how the Spark operators
compute the same results, and serve as the test oracle for the queries.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name to SQL text for every query that has a reference statement."""
    folder = resources.files("downline.plans").joinpath("sql")
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir()
            if entry.name.endswith(".sql")}
