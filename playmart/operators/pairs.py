"""Co-occurrence counts of item pairs within groups.

For each unordered pair of different items, the number of groups holding both.
One group with k items has k(k-1)/2 pairs, far more than it has rows, so pairs
are never rows here. The items are numbered and cut into blocks. Each group sends
its items of two blocks to the task that counts this pair of blocks in a table of
block_size x block_size numbers, and only pairs found often enough leave the task.
Its memory is bounded by the block size, however many groups there are or items
in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.dimensions import BROADCAST_BYTES, size_in_bytes
from playmart.operators.identity import assign_dense_ids

# Items of a block at most. A task's table of counts takes four bytes per pair, 256 MB.
PAIR_BLOCK = 8192
# Fewer items have smaller blocks, so that many tasks share the work.
MIN_BLOCKS = 8
# Groups whose pairs are listed at once, unless they hold many items or pairs.
GROUPS_AT_ONCE, MANY_ITEMS, MANY_PAIRS = 100, 200, 40_000


def _add_pairs(counts: np.ndarray, left: pa.ListArray, right: pa.ListArray) -> None:
    """Add one for every pair of a left and a right item of the same group."""
    n_left, n_right = (side.value_lengths().to_numpy().astype(np.int64) for side in (left, right))
    lefts, rights = (side.flatten().to_numpy() for side in (left, right))
    from_left, from_right = np.cumsum(n_left) - n_left, np.cumsum(n_right) - n_right
    many = (n_right > MANY_ITEMS) | (n_left * n_right > MANY_PAIRS)
    for i in np.flatnonzero(many):  # a whole line of the table at a time is faster than pair by pair
        line = np.zeros(len(counts), np.int32)
        line[rights[from_right[i]:][:n_right[i]]] = 1
        for item in lefts[from_left[i]:][:n_left[i]]:
            counts[item] += line
    # Each left item of the other groups stands once beside each right item of its group.
    times = np.repeat(np.where(many, 0, n_right), n_left)
    first = np.repeat(from_right, n_left) - (np.cumsum(times) - times)
    beside = rights[np.repeat(first, times) + np.arange(times.sum())]
    np.add.at(counts.reshape(-1), np.repeat(lefts.astype(np.int64) * len(counts), times) + beside, np.int32(1))


def co_occurrence_counts(rows: DataFrame, group_cols: list[str], item_col: str,
                         block_size: int = PAIR_BLOCK, least: int = 1) -> DataFrame:
    """(item_a, item_b, n) with item_a < item_b: the number of groups holding
    both, where it is ``least`` or more. ``rows`` holds distinct (group, item)
    rows with non-null items."""
    rows = rows.select(*group_cols, F.col(item_col).alias("item"))
    # Numbered in the order of a hash, so that each block has its share of the frequent items.
    items = assign_dense_ids(rows.select("item").distinct().withColumn("hash", F.xxhash64("item")),
                             ["hash", "item"], "number").select("item", F.col("number").cast("int"))
    size = max(1, min(block_size, -(-items.count() // MIN_BLOCKS)))
    if size_in_bytes(items.select("number", F.col("item").cast("string"))) <= BROADCAST_BYTES:
        items = F.broadcast(items)

    blocks = (rows.join(items, "item").repartition(*group_cols)
              .groupBy(*group_cols, F.floor(F.col("number") / size).cast("int").alias("block"))
              .agg(F.collect_list(F.col("number") % size).alias("items"))
              .groupBy(*group_cols).agg(F.collect_list(F.struct("block", "items")).alias("blocks")))
    block_pairs = (blocks.select("blocks", F.explode("blocks").alias("a")).select("a", F.explode("blocks").alias("b"))
                   .where("a.block <= b.block")
                   .select(F.col("a.block").alias("block_a"), F.col("b.block").alias("block_b"),
                           F.col("a.items").alias("items_a"), F.col("b.items").alias("items_b")))

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_a, block_b = (block.as_py() for block in key)
        counts = np.zeros((size, size), np.int32)
        for batch in batches:
            for start in range(0, batch.num_rows, GROUPS_AT_ONCE):
                part = batch.slice(start, GROUPS_AT_ONCE)
                _add_pairs(counts, part.column("items_a"), part.column("items_b"))
        for start in range(0, size, 128):
            a, b = np.nonzero(counts[start:start + 128] >= least)
            a += start
            if block_a == block_b:  # which counts each pair both ways, and items with themselves
                a, b = a[a < b], b[a < b]
            yield pa.RecordBatch.from_arrays(
                [pa.array(block_a * size + a, pa.int32()), pa.array(block_b * size + b, pa.int32()),
                 pa.array(counts[a, b], pa.int64())], ["a", "b", "n"])

    counted = block_pairs.groupBy("block_a", "block_b").applyInArrow(count, "a int, b int, n bigint")
    one, other = (items.select(F.col("number").alias(side), F.col("item").alias(f"item_of_{side}")) for side in "ab")
    a, b = F.col("item_of_a"), F.col("item_of_b")
    return (counted.join(one, "a").join(other, "b")
            .select(F.least(a, b).alias("item_a"), F.greatest(a, b).alias("item_b"), "n"))
