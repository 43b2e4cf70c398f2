"""The plain-SQL statements that accompany queries as their own tests.

Each statement lives in a ``<query>.sql`` file beside the operator module it
describes and states, in DuckDB SQL over the source tables registered as
views under their own names, what the query returns.
"""

from __future__ import annotations

from importlib import resources

PACKAGES = ("hourmart.operators", "hourmart.streaming", "hourmart.plans")


def statements() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the library."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))


def statement(name: str) -> str:
    return statements()[name]
