"""DuckDB SQL stating the results of some queries, used to test them.

Each ``sql/<query>.sql`` file computes the same result as the query of that
name, over the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text."""
    folder = resources.files("wideprep.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
