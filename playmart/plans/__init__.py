"""Query plans: star builds, reports, quality checks and jobs' building blocks.

Reference SQL for checking a query sits beside its code as a ``.sql`` file
written for DuckDB over the input tables registered as views.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what query ``name`` returns."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
