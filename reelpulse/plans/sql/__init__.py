"""Reference SQL of the reports, written independently for DuckDB, used to test the Spark plans.

Each ``<report>.sql`` computes the same rows as the report of that name over
tables registered as views under their own names, with the same report clock
(2025-12-31 23:59:59) and parameters as the report defaults.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Report name → its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
