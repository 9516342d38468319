"""Ordered sequences per key (per user, per session) without one task per key.

A window partitioned by user alone sends all of a heavy user's rows to one
task. Here each key's timeline is cut into time buckets (an hour by default):
windows run per (key, bucket), and the links across bucket boundaries come
from a small table with one row per (key, bucket), so the largest task holds
one key's bucket rather than the key's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
BUCKET = "__bucket"


def _bucketed(df: DataFrame, ts: str, bucket_ms: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.col(ts) / F.lit(bucket_ms)))


def with_previous(df: DataFrame, keys: list[str], ts: str, order: list[str],
                  values: list[str], bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``prev`` (a struct of ``values``) holding the previous row's values
    within the same key, in ``order`` (which starts with ``ts``); NULL on a
    key's first row. Rows with a NULL key or ts should be filtered first.
    The result keeps the bucket column for a following ``running_count``."""
    b = _bucketed(df, ts, bucket_ms)
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    row = F.struct(*[F.col(v).alias(v) for v in values])
    # One sorted window gives each row's predecessor in its bucket and marks
    # the bucket's last row; the last rows form the small boundary table.
    local = b.select("*", F.lag(row).over(within).alias("__prev_local"),
                     F.lead(F.lit(1)).over(within).isNull().alias("__is_last"))
    last = local.where("__is_last").select(*keys, BUCKET, row.alias("__last"))
    earlier = last.select(*keys, BUCKET, F.lag("__last").over(
        Window.partitionBy(*keys).orderBy(BUCKET)).alias("__prev_bucket"))
    joined = local.join(earlier, [*keys, BUCKET], "left")
    return joined.select(*df.columns, F.coalesce("__prev_local", "__prev_bucket").alias("prev"),
                         BUCKET)



def with_two_previous(df: DataFrame, keys: list[str], ts: str, order: list[str],
                      values: list[str], bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``prev`` and ``prev2`` (structs of ``values``): the rows one and
    two places before this one within the same key, in ``order`` (which
    starts with ``ts``); NULL where the key has no such row. Rows with a
    NULL key or ts should be filtered first.

    As in ``with_previous`` one sorted window per (key, bucket) gives the
    predecessors inside a bucket. The boundary table holds each bucket's
    last row and the row before it (that row's own predecessor in the
    window); a bucket's first rows take their predecessors from the bucket
    before it, or the one before that when the previous bucket holds a
    single row.
    """
    b = _bucketed(df, ts, bucket_ms)
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    row = F.struct(*[F.col(v).alias(v) for v in values])
    local = b.select("*", F.lag(row, 1).over(within).alias("__p1"),
                     F.lag(row, 2).over(within).alias("__p2"),
                     F.lead(F.lit(1)).over(within).isNull().alias("__is_last"))
    last = local.where("__is_last").select(*keys, BUCKET, row.alias("__t1"),
                                           F.col("__p1").alias("__t2"))
    buckets = Window.partitionBy(*keys).orderBy(BUCKET)
    earlier = last.select(*keys, BUCKET, F.lag("__t1", 1).over(buckets).alias("__b1"),
                          F.coalesce(F.lag("__t2", 1).over(buckets),
                                     F.lag("__t1", 2).over(buckets)).alias("__b2"))
    joined = local.join(earlier, [*keys, BUCKET], "left")
    p1, p2 = F.col("__p1"), F.col("__p2")
    prev2 = F.when(p2.isNotNull(), p2).when(p1.isNotNull(), F.col("__b1")).otherwise(F.col("__b2"))
    return joined.select(*df.columns, F.coalesce(p1, F.col("__b1")).alias("prev"),
                         prev2.alias("prev2"))

def running_count(df: DataFrame, keys: list[str], ts: str, order: list[str], flag: str,
                  out: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` true from the key's first
    row up to and including this one, in ``order``; rows equal in ``order`` have
    the same number. The running count inside
    a bucket comes from a window per (key, bucket); the count of earlier
    buckets comes from per-bucket totals summed over a small table."""
    b = df if BUCKET in df.columns else _bucketed(df, ts, bucket_ms)
    within = (Window.partitionBy(*keys, BUCKET).orderBy(*order)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    flag_int = F.col(flag).cast("long")
    local = b.withColumn("__local", F.sum(flag_int).over(within))
    totals = b.groupBy(*keys, BUCKET).agg(F.sum(flag_int).alias("__n"))
    before = totals.select(*keys, BUCKET, F.coalesce(F.sum("__n").over(
        Window.partitionBy(*keys).orderBy(BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__before"))
    joined = local.join(before, [*keys, BUCKET], "left")
    return joined.select(*[c for c in df.columns if c != BUCKET],
                         (F.col("__before") + F.col("__local")).alias(out))
