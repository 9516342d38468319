"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame, factor: int = 1) -> DataFrame:
    """Spread a batch input over all cores before CPU-heavy per-row work.

    Inputs read from a few large files arrive in fewer splits than there are
    cores; a round-robin repartition then lets every core parse. Inputs that
    already have enough splits (the usual case at scale) are left as they
    are, so no shuffle is added. Streams are left alone.
    """
    if df.isStreaming:
        return df
    target = df.sparkSession.sparkContext.defaultParallelism * factor
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
