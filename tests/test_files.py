"""Reading raw files: the tables of file text are written out as files and
read back, which must give the same lines, files and loaded rows."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from playmart.session import read_table
from playmart.sources import event_log, files, song_files
from tests.conftest import sf_dir


def write_tree(root, rows):
    for rel, text in rows.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8") as fh:
            fh.write(text)


def test_log_files_round_trip(spark):
    folder = sf_dir("sf0.001")
    table = read_table(spark, folder, "log_lines")
    by_file = defaultdict(list)
    for r in table.collect():
        by_file[r.path].append((r.line_no, r.body))
    root = tempfile.mkdtemp(prefix="logs-")
    write_tree(root, {p: "\n".join(b for _, b in sorted(v)) + "\n" for p, v in by_file.items()})
    got = files.read_log_files(spark, os.path.join(root, "log_data"))
    prefix_len = len("file:" + root) + 1
    got_rows = Counter((r.path[prefix_len:], r.line_no, r.body) for r in got.collect())
    assert got_rows == Counter((r.path, r.line_no, r.body) for r in table.collect())
    paths = event_log.jsonpaths(read_table(spark, folder, "log_paths"))
    assert (event_log.load_event_staging(got, paths).count()
            == event_log.load_event_staging(table, paths).count())


def test_song_files_prefix_round_trip(spark):
    folder = sf_dir("sf0.001")
    table = read_table(spark, folder, "song_files")
    root = tempfile.mkdtemp(prefix="songs-")
    write_tree(root, {r.path: r.body for r in table.collect()})
    for prefix in ["song_data/A/A", "song_data/B", "song_data"]:
        got = files.read_song_files(spark, root, prefix)
        want = song_files.under_prefix(table, prefix)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_jsonpaths_file(spark):
    root = tempfile.mkdtemp(prefix="paths-")
    paths = ["$['artist']", "$.gender"]
    with open(os.path.join(root, "paths.json"), "w") as fh:
        json.dump({"jsonpaths": paths}, fh, indent=2)
    assert files.read_jsonpaths(spark, os.path.join(root, "paths.json")) == paths
    table = files.jsonpaths_table(spark, paths)
    assert [(r.position, r.path) for r in table.orderBy("position").collect()] == [(1, paths[0]), (2, paths[1])]


def test_split_files_keep_every_line_and_its_number(spark, tmp_path):
    # Made-up lines of all lengths, blank ones and ones that end in a carriage return, in three files.
    texts = {f"{name}.json": [f"{name} {i} " + "é" * (i * 7 % 90) if i % 5 else "\r" * (i % 2) for i in range(n)]
             for name, n in (("a", 4000), ("b", 1), ("c", 900))}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n" * (name != "c.json"))
    want = sorted((name, i, line.removesuffix("\r")) for name, lines in texts.items() for i, line in enumerate(lines, 1))
    try:
        for size in (1_000, 77_777, 10_000_000):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            spark.conf.set("spark.sql.files.openCostInBytes", str(min(size, 5_000)))
            read = files.read_log_files(spark, str(tmp_path))
            if size == 1_000:
                assert read.select(F.spark_partition_id()).distinct().count() > 50
            rows = sorted((r.path.rsplit("/", 1)[1], r.line_no, r.body) for r in read.collect())
            assert rows == want, size
            # A filter on the path leaves files out, which deals the splits differently.
            own = read.where(F.col("path").endswith("c.json")).collect()
            assert sorted((r.line_no, r.body) for r in own) == [w[1:] for w in want if w[0] == "c.json"]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
