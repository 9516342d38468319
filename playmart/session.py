"""Session helpers: building a session for jobs, reading input tables, and
finding a shared folder for checkpoints and written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a job session starts with. Time is always handled as zoneless
# wall-clock values, so the session zone is pinned to UTC for report dates.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the frames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen events, running aggregates) can outgrow memory;
    # RocksDB keeps it on local disk and checkpoints it with the query.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Bytes one shuffle partition should hold: big enough to keep per-task costs
# small, small enough to sort and aggregate in executor memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Beyond this many reducers the map-output bookkeeping (mappers x reducers)
# costs more than larger partitions do.
MAX_SHUFFLE_PARTITIONS = 100_000


def build_session(app_name: str = "playmart", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the
    context's checkpoint dir). Only a local-mode session without one gets a
    fresh local folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="playmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one job run."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Bytes stored under the given files or folders, at any depth: a file
    listing through the ``binaryFile`` source, whose ``content`` column is
    never read."""
    total = 0
    for path in paths:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        total += listed.agg(F.sum("length")).first()[0] or 0
    return total


def size_shuffle_partitions(spark: SparkSession, nbytes: int,
                            target: int = TARGET_PARTITION_BYTES) -> int:
    """Raise ``spark.sql.shuffle.partitions`` so that a shuffle of ``nbytes``
    (about the input's stored size: JSON text shrinks when parsed, Parquet
    grows when decoded) gives partitions of about ``target`` bytes. A larger
    setting is kept, the count is capped at MAX_SHUFFLE_PARTITIONS, and
    adaptive execution still merges partitions that come out small."""
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    needed = min(MAX_SHUFFLE_PARTITIONS, -(-nbytes // target))
    chosen = max(current, needed)
    spark.conf.set("spark.sql.shuffle.partitions", str(chosen))
    return chosen
