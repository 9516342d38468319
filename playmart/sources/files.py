"""Raw inputs straight from files: event-log files, song files and the
JSONPaths mapping file, on any Hadoop-compatible file system.

They return the same shapes the loaders take (``path, line_no, body`` for log
lines; ``path, body`` for song files), so a load can start from files or
from tables of their text alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.dimensions import materialize


def read_log_files(spark: SparkSession, uri: str) -> DataFrame:
    """One row per text line of every file under ``uri`` (any depth): path,
    line number from 1 and the line's text.

    A large file is split over many tasks. Its lines are first counted per split;
    each line's number is its place in its split plus the lines before the split.
    That holds for splits of any size, as long as each begins where one was
    counted; otherwise the job fails rather than give wrong numbers.
    """
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        # The usual count follows the executors of the moment, and split sizes with it.
        spark.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    split = ["path", "split_start"]
    lines = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(uri)
             .select(F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_block_start").alias("split_start"), F.col("value").alias("body")))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("split_start")) - F.col("n")
    counts = materialize(lines.groupBy(*split).agg(F.count(F.lit(1)).alias("n")).select(*split, before.alias("before")))
    placed = lines.mapInArrow(_place_in_split, "path string, split_start long, body string, place long")
    unknown = F.raise_error(F.concat(F.lit("the splits changed while reading "), F.col("path")))
    # One row per split, far fewer than lines.
    return placed.join(F.broadcast(counts), split, "left").select(
        "path", (F.coalesce("before", unknown.cast("long")) + F.col("place")).alias("line_no"),
        F.regexp_replace("body", r"\r$", "").alias("body"))


def _place_in_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each split from 1. A task reads its splits one after
    the other, each from its first line to its last."""
    last, place = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        path, start = batch.column("path"), batch.column("split_start")
        new = pc.or_(pc.not_equal(path[1:], path[:-1]), pc.not_equal(start[1:], start[:-1]))
        firsts = np.append(0, np.flatnonzero(new.to_numpy(zero_copy_only=False)) + 1)
        rows = np.arange(batch.num_rows)
        places = rows - np.repeat(firsts, np.diff(np.append(firsts, len(rows)))) + 1
        if (path[0], start[0]) == last:
            places[:firsts[1] if len(firsts) > 1 else None] += place
        last, place = (path[-1], start[-1]), places[-1]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])


def stream_log_files(spark: SparkSession, uri: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Log lines of files as they land under ``uri``, one batch per group of
    new files; the stream's checkpoint records which files were read."""
    files = (spark.readStream.option("recursiveFileLookup", True)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .text(uri, wholetext=True).select(F.col("_metadata.file_path").alias("path"), "value"))
    return lines_of_files(files)


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split (path, value) whole-file rows into (path, line_no, body)."""
    # A final newline ends the last line rather than starting an empty one.
    text = F.regexp_replace("value", r"\n$", "")
    lines = files.select("path", F.posexplode(F.split(text, "\n")).alias("pos", "body"))
    return lines.select("path", (F.col("pos") + 1).cast("int").alias("line_no"),
                        F.regexp_replace("body", r"\r$", "").alias("body"))


def read_song_files(spark: SparkSession, base: str, prefix: str = "") -> DataFrame:
    """One row per song file whose path below ``base`` starts with
    ``prefix`` as plain text, at any depth: path (relative to ``base``) and
    the whole file text. The glob ``prefix*`` selects matching folders and
    files, and recursive lookup finds files below them."""
    root = base.rstrip("/")
    pattern = f"{root}/{prefix}*" if prefix else root
    files = (spark.read.option("recursiveFileLookup", True)
             .text(pattern, wholetext=True).select(F.col("_metadata.file_path").alias("full"), F.col("value").alias("body")))
    start = F.locate(f"{root}/", F.col("full"))
    relative = F.expr(f"substring(full, locate('{root}/', full) + {len(root) + 1})")
    return files.select(F.when(start > 0, relative).otherwise(F.col("full")).alias("path"), "body")


def read_jsonpaths(spark: SparkSession, uri: str) -> list[str]:
    """The ordered paths of a JSONPaths file ``{"jsonpaths": [...]}``. The
    file names one path per staging column, so it is small by definition."""
    doc = spark.read.option("multiLine", True).schema("jsonpaths array<string>").json(uri).first()
    if doc is None or doc["jsonpaths"] is None:
        raise ValueError(f"{uri} holds no jsonpaths list")
    return list(doc["jsonpaths"])


def jsonpaths_table(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The mapping as a (position, path) table, positions from 1."""
    return spark.createDataFrame([(i + 1, p) for i, p in enumerate(paths)],
                                 "position bigint, path string")
