"""Names for working columns that cannot clash with the caller's."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(rows: DataFrame, stem: str) -> str:
    """``stem``, with underscores added until no column of ``rows`` has that name."""
    used = {c.lower() for c in rows.columns}
    while stem.lower() in used:
        stem += "_"
    return stem
