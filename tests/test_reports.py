"""Reports and star builds compared with their reference SQL at sf0.01."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from playmart.operators.pairs import co_occurrence_counts
from playmart.plans import quality, reference_sql, reports, star
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = {
    "build_users": star.users_from_dir,
    "build_songs": star.songs_from_dir,
    "build_artists": star.artists_from_dir,
    "build_time": star.time_from_dir,
    "plays_by_hour": reports.plays_by_hour_from_dir,
    "top_songs": reports.top_songs_from_dir,
    "top_artists": reports.top_artists_from_dir,
    "plays_by_level_month": reports.plays_by_level_month_from_dir,
    "weekday_hour_heatmap": reports.weekday_hour_heatmap_from_dir,
    "plays_rollup_calendar": reports.plays_rollup_calendar_from_dir,
    "plays_cube_level_gender": reports.plays_cube_level_gender_from_dir,
    "plays_by_location": reports.plays_by_location_from_dir,
    "plays_by_release_decade": reports.plays_by_release_decade_from_dir,
    "repeat_listens": reports.repeat_listens_from_dir,
    "new_listeners_per_artist": reports.new_listeners_per_artist_from_dir,
    "top_songs_per_month": reports.top_songs_per_month_from_dir,
    "running_plays_per_user": reports.running_plays_per_user_from_dir,
    "co_played_artists": reports.co_played_artists_from_dir,
    "daily_active_users": reports.daily_active_users_from_dir,
    "monthly_active_users": reports.monthly_active_users_from_dir,
    "error_rate_daily": reports.error_rate_daily_from_dir,
    "user_listening_time": reports.user_listening_time_from_dir,
    "churned_users": reports.churned_users_from_dir,
    "upgrade_funnel": reports.upgrade_funnel_from_dir,
    "retention_cohorts": reports.retention_cohorts_from_dir,
    "session_summary": reports.session_summary_from_dir,
    "session_length_histogram": reports.session_length_histogram_from_dir,
    "sessionize_by_inactivity": reports.sessionize_by_inactivity_from_dir,
    "user_level_changes": reports.user_level_changes_from_dir,
    "latest_user_profile": reports.latest_user_profile_from_dir,
    "unmatched_plays": reports.unmatched_plays_from_dir,
    "catalogue_match_rate": reports.catalogue_match_rate_from_dir,
    "skipped_plays": reports.skipped_plays_from_dir,
    "session_paths": reports.session_paths_from_dir,
    "listening_streaks": reports.listening_streaks_from_dir,
    "song_weekly_trend": reports.song_weekly_trend_from_dir,
    "artist_listener_similarity": reports.artist_listener_similarity_from_dir,
}


# The odd tables hold NULL keys in every source, so each star build must
# refuse them rather than write a row that breaks a required column.
REJECTS_ODD = {"build_users", "build_songs", "build_artists", "build_time"}

QUALITY = {
    "catalogue_quality_report": quality.catalogue_quality_report_from_dir,
    "artist_location_conflicts": quality.artist_location_conflicts_from_dir,
    "dedupe_events": quality.dedupe_events_from_dir,
    "duplicate_events_report": quality.duplicate_events_report_from_dir,
    "check_required_columns": quality.check_required_columns_from_dir,
    "check_column_widths": quality.check_column_widths_from_dir,
    "audit_primary_keys": quality.audit_primary_keys_from_dir,
    "audit_foreign_keys": quality.audit_foreign_keys_from_dir,
    "star_join": star.star_join_from_dir,
}


@pytest.mark.parametrize("name", sorted(QUALITY))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quality_matches_reference(spark, name, sf):
    folder = sf_dir(sf)
    if sf == "odd" and name == "star_join":
        pytest.skip("the odd tables hold a matched play without a user, which the fact build rejects")
    df = QUALITY[name](spark, folder)
    assert_same_rows(df, duck(folder), reference_sql(name), columns=df.columns)


@pytest.mark.parametrize("salts", [1, 2, 5, 16])
def test_top_songs_per_month_keeps_ties_for_any_salting(spark, salts):
    from datetime import datetime

    # Made-up plays: per month, song i is played (i % 5) + 1 times, so most
    # counts are shared by several songs and ties sit at the cut.
    rows = [(datetime(2021, m, 1 + (i % 27), 12, 0, j), f"S{m}-{i}")
            for m in (3, 4) for i in range(37) for j in range((i * m) % 5 + 1)]
    facts = spark.createDataFrame(rows, "start_time timestamp_ntz, song_id string")
    counts = {}
    for ts, song in rows:
        counts[(ts.year, ts.month, song)] = counts.get((ts.year, ts.month, song), 0) + 1
    want = set()
    for (y, m, song), n in counts.items():
        rank = 1 + sum(1 for (y2, m2, _), n2 in counts.items() if (y2, m2) == (y, m) and n2 > n)
        if rank <= 3:
            want.add((y, m, song, n, rank))
    got = {(r.year, r.month, r.song_id, r.plays, r["rank"])
           for r in reports.top_songs_per_month(facts, salts=salts).collect()}
    assert got == want
    assert len(want) > 6


@pytest.mark.parametrize("block_size", [1, 2, 7])
def test_co_played_artists_with_small_blocks(spark, block_size):
    folder = sf_dir("sf0.01")
    df = reports.co_played_artists(star.facts_from_dir(spark, folder), block_size=block_size)
    assert_same_rows(df, duck(folder), reference_sql("co_played_artists"), columns=df.columns)


@pytest.mark.parametrize("block_size", [1, 5])
def test_artist_listener_similarity_with_small_blocks(spark, block_size):
    folder = sf_dir("sf0.01")
    df = reports.artist_listener_similarity(star.facts_from_dir(spark, folder), block_size=block_size)
    assert_same_rows(df, duck(folder), reference_sql("artist_listener_similarity"), columns=df.columns)


def _random_groups(seed: int) -> list[tuple[int, int, str]]:
    """Made-up groups of items: small ones, and three that hold nearly all items."""
    draw = random.Random(seed)
    items = [f"item {i}" for i in range(1200)]
    sizes = [draw.randint(1, 30) for _ in range(200)] + [1100, 1150, 1200]
    return [(g % 7, g, item) for g, size in enumerate(sizes) for item in draw.sample(items, size)]


@pytest.mark.parametrize("block_size", [100, 8192])
def test_co_occurrence_counts_of_large_and_small_groups(spark, block_size):
    rows = _random_groups(1)
    held = {}
    for day, group, item in rows:
        held.setdefault((day, group), []).append(item)
    want = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    df = co_occurrence_counts(spark.createDataFrame(rows, "day int, group int, item string"), ["day", "group"], "item",
                              block_size, least=4)
    got = df.toPandas()
    assert dict(zip(zip(got.item_a, got.item_b), got.n)) == {pair: n for pair, n in want.items() if n >= 4}
    assert len(got) > 1000


def test_only_counted_pairs_are_rows(spark):
    """One listener of 3,000 artists has 4.5 million pairs of them; no pair is sent on to be counted elsewhere."""
    rows = spark.range(3000).selectExpr("1 AS user_id", "CAST(id AS string) AS artist_id")
    df = co_occurrence_counts(rows, ["user_id"], "artist_id", least=2)
    after_counting, counting, _ = df._jdf.queryExecution().executedPlan().toString().partition("FlatMapGroupsInArrow")
    assert counting and "Exchange hashpartitioning" not in after_counting
    assert df.count() == 0
