"""Reference SQL (DuckDB dialect) stating exactly what some jobs return.

Each ``<job>.sql`` computes the result of the job of that name over views
named after the tables. Files whose first line is ``-- with: profiles``
use the shared CTEs of ``_profiles.sql`` (the authoritative exports and
their typed rows), which are prepended here. The tests run these
statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent
_HEADER = "-- with: profiles"


def _compose(body: str) -> str:
    if not body.startswith(_HEADER):
        return body
    common = (_DIR / "_profiles.sql").read_text().strip()
    rest = body[len(_HEADER):].strip()
    sep = "\n" if rest.upper().startswith("SELECT") else ",\n"
    return f"WITH {common}{sep}{rest}"


def reference_sql() -> dict[str, str]:
    """Job name to its reference statement."""
    return {
        p.stem: _compose(p.read_text())
        for p in sorted(_DIR.glob("*.sql"))
        if not p.name.startswith("_")
    }
