"""DuckDB statements that restate what some queries return, used to test them.

Each statement is stored as a ``.sql`` file beside the query code in this
package and reads the raw tables as views named after them.  The shared
``warehouse_tables.sql`` defines the cleaned tables as common table expressions.
"""

from __future__ import annotations

from importlib import resources

SHARED_PRELUDE = "warehouse_tables.sql"


def _read(name: str) -> str:
    return resources.files("portolan.plans").joinpath(name).read_text()


def statement(name: str) -> str:
    """The full statement checking query ``name`` (shared tables + its final select)."""
    body = _read(f"{name}.sql")
    if body.lstrip().upper().startswith("WITH") or "-- standalone" in body:
        return body
    return _read(SHARED_PRELUDE).rstrip().rstrip(";") + "\n" + body


def statements() -> dict[str, str]:
    """Every query that has a stored statement, by name."""
    out = {}
    for entry in sorted(resources.files("portolan.plans").iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and entry.name != SHARED_PRELUDE:
            name = entry.name[: -len(".sql")]
            out[name] = statement(name)
    return out
