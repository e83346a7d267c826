"""Load the reference SQL statements stored alongside the library's modules.

Each defines one result in DuckDB's dialect, refers to the input tables by name, and favours clarity over
scalability. They document what is computed, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

from pathlib import Path


def load_statement(name: str) -> str:
    """Find ``<name>.sql`` anywhere in the package and return its contents."""
    paths = list(Path(__file__).parent.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one {name}.sql in the package, found {len(paths)}")
    return paths[0].read_text(encoding="utf-8")
