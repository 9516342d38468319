"""Dimension helpers: one row per key, stored frames and their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import shared_dir

# Most data that is copied to every executor for a join.
BROADCAST_BYTES = 256 * 1024 * 1024


def first_per_key(dim: DataFrame, key: str, others: list[str] | None = None) -> DataFrame:
    """Reduce a dimension to one row per non-null key: the row that sorts
    first by the other columns in declared order, ascending, NULLs last.

    ``min`` over a struct of (is-null flag, value) pairs is an ordinary hash
    aggregate with map-side partial results, so a repeated key costs one
    partial row per task rather than a skewed window partition.
    """
    others = others or [c for c in dim.columns if c != key]
    fields = []
    for i, c in enumerate(others):
        fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    best = F.min(F.struct(*fields)).alias("best")
    reduced = dim.where(F.col(key).isNotNull()).groupBy(key).agg(best)
    return reduced.select(key, *[F.col(f"best.v{i}").alias(c) for i, c in enumerate(others)])


def materialize(df: DataFrame) -> DataFrame:
    """Compute a frame once into the shared checkpoint folder, so a size
    check and the join that follows do not both recompute it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def size_in_bytes(df: DataFrame) -> int:
    """About how much memory the rows take: eight bytes per value, and those of
    strings. Wide rows weigh as much as they are."""
    strings = [F.coalesce(F.octet_length(f"`{name}`"), F.lit(0)) for name, kind in df.dtypes if kind == "string"]
    size = sum(strings, F.lit(8 * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(size)).first()[0] or 0
