"""Loader queries over a folder of raw input tables: parsed staging rows,
split song objects, prefix scans and raw-log validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.session import read_table
from playmart.sources import event_log, song_files


def _paths(spark: SparkSession, data_dir: str) -> list[str]:
    return event_log.jsonpaths(read_table(spark, data_dir, "log_paths"))


def load_event_staging_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_log.load_event_staging(read_table(spark, data_dir, "log_lines"),
                                        _paths(spark, data_dir))


def load_song_staging_from_dir(spark: SparkSession, data_dir: str,
                               prefix: str = song_files.DEFAULT_PREFIX) -> DataFrame:
    return song_files.load_song_staging(read_table(spark, data_dir, "song_files"), prefix)


def explode_song_objects_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_files.explode_objects(read_table(spark, data_dir, "song_files"))


def scan_prefix_from_dir(spark: SparkSession, data_dir: str,
                         prefix: str = song_files.DEFAULT_PREFIX) -> DataFrame:
    return song_files.scan_prefix(read_table(spark, data_dir, "song_files"), prefix)


def late_log_lines_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_log.late_objects(read_table(spark, data_dir, "log_lines"), _paths(spark, data_dir))


def log_file_summary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_log.file_summary(read_table(spark, data_dir, "log_lines"), _paths(spark, data_dir))
