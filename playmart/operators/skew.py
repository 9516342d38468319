"""Joins that no frequent key can slow down.

Listening data is heavy-tailed: one song or user can hold a large share of all
rows, and a plain shuffled join sends every row of that key to one task. A side
of proven small size is broadcast instead, so the other one never moves. Beyond
that size, each key with more than a task's fair share of rows is spread over as
many tasks as it fills: its rows get a salt, and the other side's rows for the
key are copied once per salt. Other keys join as they would anyway, and no row
is dropped or sampled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.dimensions import BROADCAST_BYTES, materialize, size_in_bytes


def all_not_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def hot_keys(df: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """(keys, salts): each key with more than 1/tasks of the rows, and how many
    such shares it fills. There are fewer of them than tasks."""
    counted = df.where(all_not_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    share = max(df.count() / tasks, 1)
    return materialize(counted.where(F.col("n") > share)
                       .select(*keys, F.ceil(F.col("n") / F.lit(share)).cast("int").alias("salts")))


def skew_safe_join(big: DataFrame, small: DataFrame, big_keys: list[str], small_keys: list[str],
                   how: str = "inner", small_source: DataFrame | None = None,
                   broadcast_bytes: int | None = None) -> DataFrame:
    """Equi-join, ``inner`` or ``left``, with big's columns and then small's; NULL
    keys never match. ``small`` is broadcast if it holds at most
    ``broadcast_bytes`` (BROADCAST_BYTES as set when called).

    ``small_source`` may name the input ``small`` is derived from by filters,
    projections, ``distinct`` and grouping, which never add data: if that is small
    enough, ``small`` need not be computed first. Otherwise it is computed once
    into the shared checkpoint folder and measured there.
    """
    limit = BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    fits = small_source is not None and size_in_bytes(small_source) <= limit
    if not fits:
        small = materialize(small)
        fits = size_in_bytes(small) <= limit
    if not fits:
        return salted_join(big, small, big_keys, small_keys, how)
    if how == "inner":
        big = big.where(all_not_null(big_keys))
    return big.join(F.broadcast(small), [big[b] == small[s] for b, s in zip(big_keys, small_keys)], how)


def salted_join(big: DataFrame, small: DataFrame, big_keys: list[str], small_keys: list[str],
                how: str = "inner", tasks: int | None = None) -> DataFrame:
    """The same join by a shuffle, with the frequent keys of ``big`` spread over
    ``tasks`` (the shuffle partitions) in proportion to their rows. In a left join,
    rows with a NULL key match nothing and are spread over all tasks."""
    tasks = tasks or int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if how == "inner":
        big = big.where(all_not_null(big_keys))
    hot = hot_keys(big, big_keys, tasks)
    salts = F.when(all_not_null(big_keys), F.coalesce("__salts", F.lit(1))).otherwise(tasks)
    salted = (big.join(F.broadcast(hot.withColumnRenamed("salts", "__salts")), big_keys, "left")
              .select(*[F.col(f"`{c}`") for c in big.columns],
                      F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]), salts).alias("__salt")))
    copied = (small.join(F.broadcast(hot.toDF(*small_keys, "__salts")), small_keys, "left")
              .select(*[F.col(f"`{c}`") for c in small.columns],
                      F.explode(F.sequence(F.lit(0), F.coalesce("__salts", F.lit(1)) - 1)).alias("__salt")))
    b, s = salted.alias("__b"), copied.alias("__s")
    same = [F.col(f"__b.{x}") == F.col(f"__s.{y}") for x, y in zip([*big_keys, "__salt"], [*small_keys, "__salt"])]
    return b.join(s, same, how).select(*[F.col(f"__b.`{c}`") for c in big.columns],
                                       *[F.col(f"__s.`{c}`") for c in small.columns])
