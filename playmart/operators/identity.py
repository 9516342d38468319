"""Identity columns: unique bigint ids, dense and ordered where that is needed.

Unique ids cost nothing: each task numbers its rows within a range of its own.
Dense ids need to know how many rows come before. A global ``row_number()``
would pull every row into one task. Instead the rows are range-partitioned and
sorted (a distributed sort), the sorted result is checkpointed to the shared
folder so its partitions stay fixed, each partition is counted, and a small
array of running offsets (one entry per partition, indexed by partition id) is
passed to the tasks. A row's id is its partition's offset plus its place within
the partition, which ``monotonically_increasing_id`` gives in its low 33 bits.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.session import shared_dir


def assign_unique_ids(df: DataFrame, id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` first, a different number from ``start`` on for every row.

    Every task has 2^33 ids of its own, so a write by a thousand tasks uses up
    about a millionth of all ids. A frame computed twice may number its rows
    differently: store it before using it twice.
    """
    return df.select((F.lit(start) + F.monotonically_increasing_id()).alias(id_col), *df.columns)


def sort_keys(columns: list[str]) -> list[Column]:
    """Ascending keys with NULLs first, the order ids follow."""
    return [F.col(c).asc_nulls_first() for c in columns]


def assign_dense_ids(df: DataFrame, order_by: list[str], id_col: str,
                     start: int = 0, step: int = 1) -> DataFrame:
    """Add ``id_col`` = start, start+step, ... in ``order_by`` order.

    The returned frame is sorted by ``order_by`` and checkpointed, so later
    actions reuse it instead of recomputing the input.
    """
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*sort_keys(order_by)).checkpoint(eager=True)
    counts = {row["pid"]: row["n"] for row in
              ordered.groupBy(F.spark_partition_id().alias("pid"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = ordered.rdd.getNumPartitions()
    # Running offsets indexed by partition id (0 .. parts - 1): an array
    # literal gives each row its offset in constant time.
    offsets = list(accumulate((counts.get(p, 0) for p in range(parts)), initial=0))[:parts]
    pid = F.spark_partition_id()
    if offsets:
        table = F.array(*[F.lit(off).cast("bigint") for off in offsets])
        offset = F.element_at(table, pid + 1)
    else:
        offset = F.lit(0).cast("bigint")
    within = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    ident = (F.lit(start).cast("bigint") + F.lit(step).cast("bigint") * (offset + within))
    return ordered.select(ident.alias(id_col), *df.columns)
