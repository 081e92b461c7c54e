"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside this module is a DuckDB statement over the
credit tables registered as views under their own names. The tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file of this package."""
    folder = resources.files("creditlens.plans")
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
