"""Listing and moving files on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path for its calls."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    system, at = _at(spark, path)
    return system.exists(at)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, sorted; none if it is missing."""
    system, at = _at(spark, folder)
    return sorted(entry.getPath().getName() for entry in system.listStatus(at)) if system.exists(at) else []


def move(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder a new place; folders above it are made if missing."""
    system, at = _at(spark, target)
    system.mkdirs(at.getParent())
    if not system.rename(_at(spark, source)[1], at):
        raise OSError(f"could not move {source} to {target}")


def make(spark: SparkSession, folder: str) -> None:
    system, at = _at(spark, folder)
    system.mkdirs(at)
