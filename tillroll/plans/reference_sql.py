"""Reference SQL (DuckDB dialect) for the reports whose result SQL can state.

Each ``sql/<query>.sql`` file computes, over the stored tables registered as
views under their own names, what the query of the same name returns.  Money
is summed exactly as integer ten-thousandths of a pound and rounded half away
from zero with integer arithmetic, so both engines agree to the cent.  Tests
compare every query that has a file here with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files(__package__) / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
