"""Jobs that write tables: counts, failure behaviour, reruns, appends,
resumes and the stored layout."""

from __future__ import annotations

import contextlib
import io

import pytest

from playmart import specs
from playmart.plans import star
from playmart.session import MAX_SHUFFLE_PARTITIONS, input_bytes, size_shuffle_partitions
from playmart.warehouse import Warehouse
from tests.conftest import sf_dir

SF = "sf0.01"


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_fact_table_is_bucketed_on_start_time(spark):
    wh = Warehouse.fresh(spark, "layout", fact_buckets=4)
    wh.create_tables()
    detail = {r.col_name: r.data_type for r in spark.sql(
        f"DESCRIBE TABLE EXTENDED {wh.name('songplays')}").collect()}
    assert detail.get("Num Buckets") == "4"
    assert "start_time" in detail.get("Bucket Columns", "")
    assert "start_time" in detail.get("Sort Columns", "")
    # A grouping on the bucket key reads the buckets without a shuffle.
    folder = sf_dir(SF)
    # Sixteen input tasks still write one file per bucket.
    wh.append(star.songplays_from_dir(spark, folder).repartition(16), specs.SONGPLAYS)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        wh.table("songplays").groupBy("start_time").count().explain()
    assert "Exchange" not in out.getvalue()
    files = [f for f in wh.table("songplays").inputFiles() if f.endswith(".parquet")]
    assert 0 < len(files) <= 4


def test_shuffle_partitions_follow_input_size(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "part.json").write_bytes(b"x" * 3000)
    (tmp_path / "b.json").write_bytes(b"y" * 1000)
    assert input_bytes(spark, [str(tmp_path / "a"), str(tmp_path / "b.json")]) == 4000
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        # 4000 bytes at 1000 per partition need 4: the larger setting stays.
        assert size_shuffle_partitions(spark, 4000, target=1000) == 8
        # 20,001 bytes need 21 partitions.
        assert size_shuffle_partitions(spark, 20_001, target=1000) == 21
        assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
        assert size_shuffle_partitions(spark, 10**18, target=1) == MAX_SHUFFLE_PARTITIONS
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
