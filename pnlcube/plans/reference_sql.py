"""Reference SQL for the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the job modules computes, in DuckDB's
dialect over the input tables registered as views under their own names,
what the job of the same name returns. The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``sql/<query>.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
