"""Star builds compared with reference SQL over the input tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.plans import reference_sql, star
from playmart.session import read_table
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_songplays_match_reference(spark, sf):
    folder = sf_dir(sf)
    df = star.songplays_from_dir(spark, folder)
    assert_same_rows(df, duck(folder), reference_sql("build_songplays"))


def test_songplay_ids_are_unique_without_a_sort(spark, capsys):
    df = star.songplays_from_dir(spark, sf_dir("sf0.01"))
    ids = [r[0] for r in df.select("songplay_id").collect()]
    assert len(set(ids)) == len(ids) > 0 and min(ids) >= 0
    df.explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning" not in plan and "Sort" not in plan


@pytest.mark.parametrize("column,value", [(c, None) for c in ("ts", "user_id", "session_id")] + [("level", "x" * 11)])
def test_time_fails_where_the_facts_do(spark, tmp_path, column, value):
    folder = sf_dir("sf0.001")
    events = read_table(spark, folder, "listen_events")
    spoilt = events.withColumn(column, F.lit(value).cast(events.schema[column].dataType))
    spoilt.write.parquet(str(tmp_path / "listen_events.parquet"))
    read_table(spark, folder, "catalog_songs").write.parquet(str(tmp_path / "catalog_songs.parquet"))
    for query in (star.songplays_from_dir, star.time_from_dir):
        with pytest.raises(Exception, match="NULL in a required column|value wider than"):
            query(spark, str(tmp_path)).collect()


def test_dense_ids_with_empty_partitions(spark):
    from playmart.operators.identity import assign_dense_ids

    before = spark.conf.get("spark.sql.shuffle.partitions")
    aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        # Five distinct keys over 37 range partitions leave most of them empty.
        spark.conf.set("spark.sql.shuffle.partitions", "37")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        df = spark.createDataFrame([((i * 7) % 5, (i * 13) % 101) for i in range(300)], "a int, b int")
        got = [(r.id, r.a, r.b) for r in assign_dense_ids(df, ["a", "b"], "id", start=10).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
    got.sort()
    assert [i for i, _, _ in got] == list(range(10, 310))
    assert [(a, b) for _, a, b in got] == sorted((a, b) for _, a, b in got)
