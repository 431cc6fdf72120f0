"""SQL statements of what some queries return, kept beside the operators.

Each ``<name>.sql`` file states one query's result in plain SQL over the stored
tables (DuckDB dialect). The test suite runs them on DuckDB and compares the
rows with the Spark job's output.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("fxloom.operators", "fxloom.plans", "fxloom.streaming")


def available() -> dict[str, str]:
    """All statements, keyed by query name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text()
    return found


def statement(name: str) -> str:
    return available()[name]
