"""Hand-sized rows with outputs worked out by hand: ten events and five
songs covering rounding ties, same-second resends, fan-out, case mismatches,
NULL keys, level changes, ISO weeks across year ends and Sunday-0 weekdays.
The names are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from playmart import specs
from playmart.operators import skew
from playmart.operators.dimensions import size_in_bytes
from playmart.plans import quality, star

SONGS = [
    ("SO1", "Alpha", "AR1", "Red Band", "Oslo", 218.93, 2001),
    ("SO1", "Alpha", "AR1", "Red Band", "Oslo", 218.93, 2001),
    ("SO2", "Beta", "AR1", "Red Band", None, 2.5, 0),
    ("SO3", "Alpha", "AR2", "Blue Trio", "Lima", 3.5, 1999),
    ("SO4", "Alpha", "AR2", "Blue Trio", "Lima", 100.2, 2005),
]
EVENTS = [
    (1541289599001, 1, "free", "Logged In", "NextSong", "Alpha", "Red Band", 10),
    (1541289599999, 1, "free", "Logged In", "NextSong", "Alpha", "Red Band", 10),
    (1541289599500, 2, "free", "Logged In", "NextSong", "Beta", "Red Band", 20),
    (1541289600000, 1, "paid", "Logged In", "NextSong", "Alpha", "Blue Trio", 11),
    (1546257600000, 2, "free", "Logged In", "NextSong", "Alpha", "Red Band", 21),
    (1546257700000, 2, "free", "Logged In", "NextSong", "alpha", "Red Band", 21),
    (1546257800000, 2, "free", "Logged In", "NextSong", None, None, 21),
    (1546257900000, 3, "free", "Logged In", "Home", "Alpha", "Red Band", 30),
    (1546258000000, None, "free", "Logged Out", "Home", None, None, 40),
    (1609459200000, 4, "free", "Guest", "NextSong", "Beta", "Red Band", 50),
]


@pytest.fixture
def songs(spark):
    rows = [Row(num_songs=1, artist_id=a, artist_latitude=None, artist_longitude=None,
                artist_location=loc, artist_name=name, song_id=s, title=t, duration=d, year=y)
            for s, t, a, name, loc, d, y in SONGS]
    return spark.createDataFrame(rows, specs.STAGING_SONGS.schema())


@pytest.fixture
def events(spark):
    rows = []
    for ts, uid, level, auth, page, song, artist, session in EVENTS:
        row = {c: None for c in specs.STAGING_EVENTS.names}
        row.update(ts=ts, user_id=uid, level=level, auth=auth, page=page, song=song, artist=artist,
                   session_id=session)
        rows.append(Row(**row))
    return spark.createDataFrame(rows, specs.STAGING_EVENTS.schema())


EXPECTED_FACTS = [
    (0, datetime(2018, 11, 3, 23, 59, 59), 1, "free", "SO1", "AR1", 10),
    (1, datetime(2018, 11, 3, 23, 59, 59), 2, "free", "SO2", "AR1", 20),
    (2, datetime(2018, 11, 4, 0, 0, 0), 1, "paid", "SO3", "AR2", 11),
    (3, datetime(2018, 11, 4, 0, 0, 0), 1, "paid", "SO4", "AR2", 11),
    (4, datetime(2018, 12, 31, 12, 0, 0), 2, "free", "SO1", "AR1", 21),
    (5, datetime(2021, 1, 1, 0, 0, 0), 4, "free", "SO2", "AR1", 50),
]
EXPECTED_TIME = [(23, 3, 44, 11, 2018, 6), (23, 3, 44, 11, 2018, 6), (0, 4, 44, 11, 2018, 0),
                 (0, 4, 44, 11, 2018, 0), (12, 31, 1, 12, 2018, 1), (0, 1, 53, 1, 2021, 5)]


def numbered(facts):
    """The facts in the order of their columns, counted from 0; their ids are unique."""
    rows = facts.orderBy(*star.FACT_COLUMNS).collect()
    assert len({r.songplay_id for r in rows}) == len(rows)
    return [(i, r.start_time, r.user_id, r.level, r.song_id, r.artist_id, r.session_id) for i, r in enumerate(rows)]


def test_songplays_and_time(events, songs):
    assert numbered(star.build_songplays(events, songs)) == EXPECTED_FACTS
    time = star.build_time(star.checked_songplay_rows(events, songs)).collect()
    assert sorted((r.hour, r.day, r.week, r.month, r.year, r.weekday) for r in time) == sorted(EXPECTED_TIME)


def test_salted_join_gives_the_same_facts(events, songs, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    assert numbered(star.build_songplays(events, songs)) == EXPECTED_FACTS


def test_dimensions(events, songs):
    users = sorted((r.user_id, r.level) for r in star.build_users(events).collect())
    assert users == [(1, "free"), (1, "paid"), (2, "free"), (3, "free")]
    durations = sorted((r.song_id, r.duration) for r in star.build_songs(songs).collect())
    assert durations == [("SO1", 219), ("SO2", 2), ("SO3", 4), ("SO4", 100)]
    artists = sorted(((r.artist_id, r.location) for r in star.build_artists(songs).collect()),
                     key=lambda x: (x[0], x[1] or ""))
    assert artists == [("AR1", None), ("AR1", "Oslo"), ("AR2", "Lima")]


def test_key_audits(events, songs, spark):
    stored = star.build_songplays(events, songs)
    repeats = {(r.table_name, r.key_value): r.n
               for r in quality.audit_primary_keys(events, songs, stored).collect()}
    assert repeats == {("users", "1"): 2, ("artists", "AR1"): 2,
                       ("time", "2018-11-03 23:59:59"): 2, ("time", "2018-11-04 00:00:00"): 2}
    orphans = {(r.reference, r.key_value): r.n
               for r in quality.audit_foreign_keys(stored, events, songs).collect()}
    assert orphans == {("user_id", "4"): 1}


def test_matched_play_without_user_fails(events, songs, spark):
    row = {c: None for c in specs.STAGING_EVENTS.names}
    row.update(ts=1, page="NextSong", song="Alpha", artist="Red Band", session_id=1, level="free")
    bad = events.unionByName(spark.createDataFrame([Row(**row)], specs.STAGING_EVENTS.schema()))
    with pytest.raises(Exception, match="required column"):
        star.build_songplays(bad, songs).collect()


def test_salted_join_matches_plain_join_on_skewed_keys(spark):
    # One key holds most rows; several small-side rows fan that key out.
    big = spark.createDataFrame([(i % 50 if i % 3 else 0, i) for i in range(3000)] + [(None, i) for i in range(900)],
                                "k int, v int")
    small = spark.createDataFrame([(0, "a"), (0, "b"), (1, "c"), (7, "d"), (None, "e")], "k2 int, w string")
    for how in ("inner", "left"):
        got = skew.salted_join(big, small, ["k"], ["k2"], how, tasks=8)
        want = big.join(small, big.k == small.k2, how)
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and got.count() > 2000


def test_no_task_of_a_salted_join_gets_far_more_than_its_share(spark):
    # Key 0 holds half of all rows, a quarter has no key.
    key = F.when(F.col("id") % 4 < 2, 0).when(F.col("id") % 4 == 2, F.col("id"))
    big = spark.range(40_000).select(key.alias("k"), "id")
    small = spark.range(40_000).select(F.col("id").alias("k2"), F.lit("x").alias("w"))
    hot = {r.k: r.salts for r in skew.hot_keys(big, ["k"], 8).collect()}
    assert hot == {0: 4}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew.salted_join(big, small, ["k"], ["k2"], "left")
        rows = [r.n for r in joined.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(rows) == 40_000 and max(rows) <= 4 * 40_000 / 8


def test_few_wide_rows_are_not_broadcast(spark, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # leaves the choice to the size check
    big = spark.range(100).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(i, "w" * 1000) for i in range(10)], "k2 long, w string")
    assert 10_000 < size_in_bytes(small) < 11_000
    for limit, joined in ((9_000, "__salt"), (11_000, "BroadcastHashJoin [k")):
        skew.skew_safe_join(big, small, ["k"], ["k2"], broadcast_bytes=limit).explain()
        assert joined in capsys.readouterr().out
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
