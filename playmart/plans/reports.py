"""Listening reports over the song-play facts and the raw events.

Facts are the distinct matched plays the fact build defines. Every report is
a hash aggregation (partial aggregation before the shuffle, so a hot song or
user costs one partial row per task), a top-k (per-task heaps, then a merge),
or a window over already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import (
    month_start_of_ms,
    utc_date_of_ms,
    weekday_sunday_zero,
)
from playmart.operators.dimensions import first_per_key, materialize
from playmart.operators.pairs import PAIR_BLOCK, co_occurrence_counts
from playmart.operators.sequences import running_count, with_previous, with_two_previous
from playmart.plans import star
from playmart.plans.quality import dedupe_events
from playmart.session import read_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_songs")


def _facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.facts_from_dir(spark, data_dir)


def _plays_count() -> F.Column:
    return F.count(F.lit(1)).alias("plays")


def _listeners() -> F.Column:
    return F.countDistinct("user_id").alias("listeners")


# ---------------------------------------------------------------- fact reports

def plays_by_hour(facts: DataFrame) -> DataFrame:
    """Plays and distinct listeners per hour of day (0-23)."""
    return (facts.groupBy(F.hour("start_time").alias("hour"))
            .agg(_plays_count(), _listeners()))


def _ranked_top(counted: DataFrame, key: str, k: int) -> tuple[DataFrame, list]:
    """The k rows with most plays (key ascending on ties), numbered 1..k.
    The top-k runs as per-task heaps merged once; its k rows are then held
    as a small local table, so the fact pipeline is not run a second time
    when names are looked up."""
    top = counted.orderBy(F.desc("plays"), F.asc(key)).limit(k).collect()
    spark = counted.sparkSession
    rows = [(i + 1, *r) for i, r in enumerate(top)]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in counted.schema.fields)
    return spark.createDataFrame(rows, f"rank int, {fields}"), [r[key] for r in top]


def top_songs(facts: DataFrame, songs: DataFrame, k: int = 10) -> DataFrame:
    """The k most played song ids (plays desc, song_id asc) with the
    smallest non-null title and artist name the catalogue has for each."""
    top, ids = _ranked_top(facts.groupBy("song_id").agg(_plays_count()), "song_id", k)
    names = (songs.where(F.col("song_id").isin(ids))
             .groupBy("song_id").agg(F.min("title").alias("title"),
                                     F.min("artist_name").alias("artist_name")))
    return (top.join(F.broadcast(names), "song_id", "left")
            .select("rank", "song_id", "plays", "title", "artist_name"))


def top_artists(facts: DataFrame, songs: DataFrame, k: int = 20) -> DataFrame:
    """The k artists with most plays (artist_id asc on ties), with distinct
    listeners and the smallest non-null catalogue name."""
    counted = facts.groupBy("artist_id").agg(_plays_count(), _listeners())
    top, ids = _ranked_top(counted, "artist_id", k)
    names = (songs.where(F.col("artist_id").isin(ids))
             .groupBy("artist_id").agg(F.min("artist_name").alias("name")))
    return (top.join(F.broadcast(names), "artist_id", "left")
            .select("rank", "artist_id", "name", "plays", "listeners"))


def plays_by_level_month(facts: DataFrame) -> DataFrame:
    """Monthly plays, listeners and (user, session) pairs per level."""
    return (facts.groupBy(F.year("start_time").alias("year"),
                          F.month("start_time").alias("month"), "level")
            .agg(_plays_count(), _listeners(),
                 F.countDistinct("user_id", "session_id").alias("sessions")))


def weekday_hour_heatmap(facts: DataFrame) -> DataFrame:
    """Plays per (weekday Sunday 0, hour) and their share of all plays."""
    cells = facts.groupBy(weekday_sunday_zero("start_time").alias("weekday"),
                          F.hour("start_time").alias("hour")).agg(_plays_count())
    # At most 7 x 24 aggregated rows reach this window.
    total = F.sum("plays").over(Window.partitionBy())
    return cells.select("weekday", "hour", "plays", (F.col("plays") / total).alias("share"))


def plays_rollup_calendar(facts: DataFrame) -> DataFrame:
    """Plays and listeners by year, month and day with subtotals and a total."""
    return (facts.rollup(F.year("start_time").alias("year"),
                         F.month("start_time").alias("month"),
                         F.dayofmonth("start_time").alias("day"))
            .agg(_plays_count(), _listeners()))


def plays_cube_level_gender(facts: DataFrame, users: DataFrame) -> DataFrame:
    """Plays for every grouping set of (fact level, user gender)."""
    one_user = first_per_key(users, "user_id").select("user_id", "gender")
    with_gender = facts.join(one_user, "user_id", "left")
    return (with_gender.cube("level", "gender")
            .agg(F.grouping_id().cast("int").alias("grouping_id"), _plays_count())
            .select("level", "gender", "grouping_id", "plays"))


def plays_by_location(facts: DataFrame) -> DataFrame:
    """Plays, listeners and the share of paid plays per stored location."""
    return (facts.groupBy("location")
            .agg(_plays_count(), _listeners(),
                 (F.count_if(F.col("level") == "paid") / F.count(F.lit(1))).alias("paid_share")))


def plays_by_release_decade(facts: DataFrame, songs_dim: DataFrame) -> DataFrame:
    """Plays and distinct songs per (release decade, level); year 0 or
    unknown gives a NULL decade."""
    one_song = first_per_key(songs_dim, "song_id").select("song_id", "year")
    year = F.col("year")
    decade = F.when(year.isNull() | (year == 0), F.lit(None)).otherwise(year - F.pmod(year, F.lit(10)))
    return (facts.join(one_song, "song_id", "left")
            .groupBy(decade.cast("int").alias("decade"), "level")
            .agg(_plays_count(), F.countDistinct("song_id").alias("songs")))


def repeat_listens(facts: DataFrame, more_than: int = 5) -> DataFrame:
    """(user, song) pairs with more than ``more_than`` plays."""
    return (facts.groupBy("user_id", "song_id")
            .agg(_plays_count(), F.min("start_time").alias("first_play"),
                 F.max("start_time").alias("last_play"))
            .where(F.col("plays") > more_than))


def new_listeners_per_artist(facts: DataFrame) -> DataFrame:
    """Users whose first play of an artist falls in each month."""
    firsts = facts.groupBy("user_id", "artist_id").agg(F.min("start_time").alias("first"))
    return (firsts.groupBy("artist_id", F.trunc(F.to_date("first"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_listeners")))


def top_songs_per_month(facts: DataFrame, k: int = 3, salts: int | None = None) -> DataFrame:
    """Songs ranked within each month by plays, ties sharing a rank (1 plus
    the number of the month's songs with more plays); ranks up to k are kept.

    A month can hold very many songs, so a month is not ranked in one task.
    The month's songs are first spread by a hash of the song over ``salts``
    groups and ranked there; a song within the month's top k is within its
    group's top k, and so is every song above it, so ranking only the
    groups' top-k rows per month gives every rank up to k exactly. Plays
    are counted first with partial aggregation, so a hot song costs one
    partial row per task.
    """
    counted = facts.groupBy(F.year("start_time").alias("year"),
                            F.month("start_time").alias("month"), "song_id").agg(_plays_count())
    if salts is None:
        salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = F.pmod(F.xxhash64("song_id"), F.lit(max(1, salts)))
    within = Window.partitionBy("year", "month", "__salt").orderBy(F.desc("plays"))
    candidates = (counted.withColumn("__salt", salt)
                  .withColumn("__group_rank", F.rank().over(within))
                  .where(F.col("__group_rank") <= k).drop("__salt", "__group_rank"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("plays"))
    return (candidates.withColumn("rank", F.rank().over(w).cast("int"))
            .where(F.col("rank") <= k))


def running_plays_per_user(facts: DataFrame) -> DataFrame:
    """Each user's plays per day and the running total over days. The window
    runs over one aggregated row per (user, day)."""
    daily = facts.groupBy("user_id", F.to_date("start_time").alias("day")).agg(_plays_count())
    # A day that is unknown (no ts) sorts last, so known days' totals do
    # not depend on it.
    w = (Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("cumulative_plays", F.sum("plays").over(w))


def session_artists(facts: DataFrame) -> DataFrame:
    """Distinct (user_id, session_id, artist_id) of the facts."""
    return (facts.where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull())
            .select("user_id", "session_id", "artist_id").distinct())


def co_played_artists(facts: DataFrame, min_sessions: int = 3,
                      block_size: int = PAIR_BLOCK) -> DataFrame:
    """Unordered artist pairs played in at least ``min_sessions`` common
    sessions.

    Artists seen in fewer sessions cannot reach the threshold and are
    dropped before pairing. The pruned (session, artist) rows are computed once
    into the shared folder, since ``co_occurrence_counts`` reads them twice.
    """
    sa = session_artists(facts)
    busy = (sa.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_sessions).select("artist_id"))
    sa = materialize(sa.join(busy, "artist_id", "left_semi"))
    counts = co_occurrence_counts(sa, ["user_id", "session_id"], "artist_id", block_size, min_sessions)
    return counts.select(F.col("item_a").alias("artist_a"), F.col("item_b").alias("artist_b"),
                         F.col("n").alias("sessions"))


def artist_listener_similarity(facts: DataFrame, min_shared: int = 3,
                               block_size: int = PAIR_BLOCK) -> DataFrame:
    """Artist pairs with at least ``min_shared`` common listeners: shared
    listeners, each artist's listeners, and their Jaccard overlap (shared
    over listeners of either), for 'fans also like' lists.

    Listeners are distinct users in the facts. Artists with fewer listeners
    than ``min_shared`` are dropped before pairing. ``co_occurrence_counts``
    pairs the others, each with its listeners beside its id.
    """
    ua = (facts.where(F.col("user_id").isNotNull() & F.col("artist_id").isNotNull())
          .select("user_id", "artist_id").distinct())
    listeners = ua.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    kept = materialize(ua.join(listeners.where(F.col("listeners") >= min_shared), "artist_id")
                       .select("user_id", F.struct("artist_id", "listeners").alias("artist")))
    a, b, n = F.col("item_a"), F.col("item_b"), F.col("n")
    return co_occurrence_counts(kept, ["user_id"], "artist", block_size, min_shared).select(
        a["artist_id"].alias("artist_a"), b["artist_id"].alias("artist_b"), n.alias("shared_listeners"),
        a["listeners"].alias("listeners_a"), b["listeners"].alias("listeners_b"),
        (n / (a["listeners"] + b["listeners"] - n)).alias("jaccard"))


def song_weekly_trend(facts: DataFrame) -> DataFrame:
    """Plays per song and week (weeks start on Monday), beside the plays of
    the calendar week before (0 when it had none) and the change. The week
    before comes from joining the weekly counts to themselves shifted by
    seven days, so no window runs over a song's whole history and a hot
    song costs one partial row per task."""
    weekly = (facts.where(F.col("song_id").isNotNull() & F.col("start_time").isNotNull())
              .groupBy("song_id", F.trunc(F.to_date("start_time"), "week").alias("week_start"))
              .agg(_plays_count()))
    before = weekly.select("song_id", F.date_add("week_start", 7).alias("week_start"),
                           F.col("plays").alias("before"))
    prev = F.coalesce(F.col("before"), F.lit(0)).cast("bigint")
    return (weekly.join(before, ["song_id", "week_start"], "left")
            .select("song_id", "week_start", "plays", prev.alias("prev_week_plays"),
                    (F.col("plays") - prev).alias("change")))


# --------------------------------------------------------------- event reports

def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: distinct users, events, and distinct users who played."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return (rows.groupBy(utc_date_of_ms("ts").alias("day"))
            .agg(F.countDistinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("events"),
                 F.countDistinct(F.when(F.col("page") == "NextSong", F.col("user_id")))
                 .alias("players")))


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct users per month, split by the level of their last event that
    month (latest ts; ties take the smallest non-null level)."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    latest = F.min(F.struct((-F.col("ts")).alias("neg_ts"),
                            F.col("level").isNull().alias("no_level"),
                            F.col("level").alias("level"))).alias("latest")
    per_user = rows.groupBy("user_id", month_start_of_ms("ts").alias("month")).agg(latest)
    return (per_user.groupBy("month", F.col("latest.level").alias("last_level"))
            .agg(F.count(F.lit(1)).alias("users")))


def error_rate_daily(events: DataFrame) -> DataFrame:
    """Per UTC day and page: events, 4xx/5xx errors, 3xx redirects, error rate."""
    status = F.col("status")
    return (events.where(F.col("ts").isNotNull())
            .groupBy(utc_date_of_ms("ts").alias("day"), "page")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(status.between(400, 599)).alias("errors"),
                 F.count_if(status.between(300, 399)).alias("redirects"))
            .withColumn("error_rate", F.col("errors") / F.col("events")))


def user_listening_time(events: DataFrame) -> DataFrame:
    """Per user: plays, seconds listened, active UTC days, first and last ts."""
    plays = events.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull())
    return (plays.groupBy("user_id")
            .agg(_plays_count(), F.sum("length").alias("seconds"),
                 F.countDistinct(utc_date_of_ms("ts")).alias("active_days"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))


def churned_users(events: DataFrame) -> DataFrame:
    """Users who cancelled: first cancellation ts, plays before it, level at
    cancellation and whole days since registration."""
    cancels = events.where((F.col("page") == "Cancellation Confirmation")
                           & F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    first = F.min(F.struct("ts", F.col("level").isNull().alias("no_level"), "level",
                           "registration")).alias("c")
    per_user = cancels.groupBy("user_id").agg(first).select(
        "user_id", F.col("c.ts").alias("cancel_ts"), F.col("c.level").alias("level_at_cancel"),
        F.col("c.registration").alias("registration"))
    plays = (events.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull())
             .select("user_id", "ts")
             .join(per_user.select("user_id", "cancel_ts"), "user_id", "inner")
             .where(F.col("ts") < F.col("cancel_ts"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("plays_before")))
    days = F.floor((F.col("cancel_ts") - F.col("registration")) / F.lit(86_400_000.0)).cast("int")
    return (per_user.join(plays, "user_id", "left")
            .select("user_id", "cancel_ts",
                    F.coalesce("plays_before", F.lit(0)).cast("bigint").alias("plays_before"),
                    "level_at_cancel", days.alias("days_registered")))


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Per month: users visiting 'Upgrade', users submitting 'Submit Upgrade',
    and users submitting at or after their own visit that month."""
    rows = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                         & F.col("page").isin("Upgrade", "Submit Upgrade"))
            .select("user_id", month_start_of_ms("ts").alias("month"), "page", "ts"))
    per_user = rows.groupBy("month", "user_id").agg(
        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("first_visit"),
        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("last_submit"))
    return (per_user.groupBy("month")
            .agg(F.count_if(F.col("first_visit").isNotNull()).alias("visited"),
                 F.count_if(F.col("last_submit").isNotNull()).alias("submitted"),
                 F.count_if(F.col("last_submit") >= F.col("first_visit")).alias("converted")))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Users of each first-seen month active 0, 1, 2, ... months later, up to
    the last month in the data (zeros included)."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    active = rows.select("user_id", month_start_of_ms("ts").alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    # The last month is one scalar; the grid has one row per cohort month
    # and later month, so at most (months in the data)^2 rows.
    last_month = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    grid = sizes.select("cohort", "cohort_users", F.explode(F.sequence(
        F.lit(0), F.months_between(last_month, "cohort").cast("int"))).alias("months_after"))
    counts = (active.join(cohorts, "user_id")
              .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_after"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    return (grid.join(counts, ["cohort", "months_after"], "left")
            .select("cohort", "months_after", "cohort_users",
                    F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")))


def session_summary(events: DataFrame) -> DataFrame:
    """Per (session_id, user_id): first and last ts, events, plays, distinct
    (song, artist) played and seconds listened."""
    play = F.col("page") == "NextSong"
    song_pair = F.when(play & F.col("song").isNotNull() & F.col("artist").isNotNull(),
                       F.struct("song", "artist"))
    return (events.where(F.col("session_id").isNotNull())
            .groupBy("session_id", "user_id")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("events"), F.count_if(play).alias("plays"),
                 F.countDistinct(song_pair).alias("distinct_songs"),
                 F.sum(F.when(play, F.col("length"))).alias("listened_seconds")))


def session_length_histogram(events: DataFrame) -> DataFrame:
    """Sessions by number of songs played: 0-9 exactly, then 10, 20, 50 buckets."""
    per_session = (events.where(F.col("session_id").isNotNull())
                   .groupBy("session_id", "user_id")
                   .agg(F.count_if(F.col("page") == "NextSong").alias("plays")))
    p = F.col("plays")
    bucket = (F.when(p < 10, p).when(p < 20, F.lit(10)).when(p < 50, F.lit(20))
              .otherwise(F.lit(50)).cast("int"))
    return per_session.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("sessions"))


def sessionize_by_inactivity(events: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Visits per user split where more than ``gap_ms`` passes between events.
    Each event is linked to the user's previous event and numbered with a
    running count of visit starts, both computed per (user, hour) so a heavy
    user's history is spread over many tasks."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()) \
        .select("user_id", "ts", (F.col("page") == "NextSong").alias("is_play"))
    linked = with_previous(rows, ["user_id"], "ts", ["ts"], ["ts"])
    prev = F.col("prev.ts")
    starts = linked.withColumn("new_visit", prev.isNull() | (F.col("ts") - prev > gap_ms))
    numbered = running_count(starts, ["user_id"], "ts", ["ts"], "new_visit", "visit_no")
    return (numbered.groupBy("user_id", F.col("visit_no").cast("int").alias("visit_no"))
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("events"), F.count_if("is_play").alias("plays")))


def skipped_plays(events: DataFrame) -> DataFrame:
    """Per song, as the client named it (song, artist): plays; timed_plays,
    the plays with a reported length that another event of the same session
    followed; skips, the timed plays whose next event came before the length
    had passed; and skip_rate = skips / timed_plays (NULL without timed plays).

    Copies and same-second resends are removed first, since a resend would
    look like a skip; rows equal in every column used are one event. A
    session is (user_id, session_id), ordered by ts, item_in_session, page,
    song, artist and length (NULLs first). Each event is linked to its
    predecessor by per-(session, hour) windows, so a long, busy session is
    spread over many tasks, and one aggregation counts plays and skips.
    """
    cols = ["user_id", "session_id", "ts", "item_in_session", "page", "song", "artist", "length"]
    rows = (dedupe_events(events)
            .where(F.col("user_id").isNotNull() & F.col("session_id").isNotNull()
                   & F.col("ts").isNotNull())
            .select(*cols).distinct())
    linked = with_previous(rows, ["user_id", "session_id"], "ts", cols[2:],
                           ["ts", "page", "song", "artist", "length"])
    prev = F.col("prev")
    named_play = (F.col("page") == "NextSong") & F.col("song").isNotNull() & F.col("artist").isNotNull()
    timed_prev = ((prev["page"] == "NextSong") & prev["song"].isNotNull()
                  & prev["artist"].isNotNull() & prev["length"].isNotNull())
    # Each event yields up to two counts: itself as a play, and the play
    # before it as timed (and maybe skipped).
    as_play = F.when(named_play, F.struct(F.col("song").alias("song"), F.col("artist").alias("artist"),
                                          F.lit(1).alias("play"), F.lit(0).alias("timed"),
                                          F.lit(0).alias("skip")))
    gap = F.col("ts") - prev["ts"]
    as_timed = F.when(timed_prev, F.struct(prev["song"].alias("song"), prev["artist"].alias("artist"),
                                           F.lit(0).alias("play"), F.lit(1).alias("timed"),
                                           (gap < prev["length"] * 1000).cast("int").alias("skip")))
    counts = (linked.select(F.explode(F.filter(F.array(as_play, as_timed), lambda x: x.isNotNull()))
                            .alias("c"))
              .select("c.*"))
    per_song = counts.groupBy("song", "artist").agg(
        F.sum("play").cast("bigint").alias("plays"),
        F.sum("timed").cast("bigint").alias("timed_plays"),
        F.sum("skip").cast("bigint").alias("skips"))
    return per_song.withColumn(
        "skip_rate", F.when(F.col("timed_plays") > 0, F.col("skips") / F.col("timed_plays")))


def session_paths(events: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent paths of three consecutive pages within a
    session (occurrences desc, then pages ascending), with the number of
    sessions holding each path, numbered 1..k.

    Copies and same-second resends are removed first. Events with a
    non-null session_id, ts and page count; a session is (session_id,
    user_id), a NULL user_id being a session of its own. Rows equal in
    session, ts, item_in_session and page are one event. Each event gets
    its two predecessors from one pass of per-(session, hour) windows; only
    the per-path counts reach the top-k, which runs as per-task heaps
    merged once.
    """
    rows = (dedupe_events(events)
            .where(F.col("session_id").isNotNull() & F.col("ts").isNotNull()
                   & F.col("page").isNotNull())
            .select("session_id", F.col("user_id").isNull().alias("anonymous"),
                    F.coalesce(F.col("user_id"), F.lit(0)).alias("uid"),
                    "ts", "item_in_session", "page")
            .distinct())
    keys = ["session_id", "anonymous", "uid"]
    linked = with_two_previous(rows, keys, "ts", ["ts", "item_in_session", "page"], ["page"])
    paths = (linked.where(F.col("prev2").isNotNull())
             .select(F.col("prev2.page").alias("page_1"), F.col("prev.page").alias("page_2"),
                     F.col("page").alias("page_3"), F.struct(*keys).alias("session")))
    counted = paths.groupBy("page_1", "page_2", "page_3").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("session").alias("sessions"))
    ranking = [F.desc("occurrences"), F.asc("page_1"), F.asc("page_2"), F.asc("page_3")]
    # At most k rows reach this window.
    top = counted.orderBy(*ranking).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank"),
                      "page_1", "page_2", "page_3", "occurrences", "sessions")


def listening_streaks(events: DataFrame) -> DataFrame:
    """Each user's runs of consecutive UTC days with at least one play (page
    exactly 'NextSong'): first and last day, days in the run and plays
    (repeats count). Plays are counted per (user, day) first, so the window
    that numbers a user's days sees at most one row per calendar day however
    heavy the user; a day's number minus its place in that order is constant
    along a run and names it."""
    plays = events.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull()
                         & F.col("ts").isNotNull())
    daily = plays.groupBy("user_id", utc_date_of_ms("ts").alias("day")).agg(_plays_count())
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    runs = daily.withColumn("run", F.unix_date("day") - place)
    return (runs.groupBy("user_id", "run")
            .agg(F.min("day").alias("streak_start"), F.max("day").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"),
                 F.sum("plays").cast("bigint").alias("plays"))
            .drop("run"))


def user_level_changes(events: DataFrame) -> DataFrame:
    """Each change of level between a user's consecutive events (ts, then
    level ascending). Repeated rows are removed first: they cannot change
    the level. The previous row comes from per-(user, hour) windows."""
    rows = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()
                         & F.col("level").isNotNull())
            .select("user_id", "ts", "level").distinct())
    linked = with_previous(rows, ["user_id"], "ts", ["ts", "level"], ["level"])
    return (linked.select("user_id", "ts", F.col("prev.level").alias("from_level"),
                          F.col("level").alias("to_level"))
            .where(F.col("from_level").isNotNull() & (F.col("from_level") != F.col("to_level"))))


def latest_user_profile(events: DataFrame) -> DataFrame:
    """One row per logged-in user from their latest event (ties: smallest
    level, first_name, last_name, gender, NULLs last)."""
    rows = events.where((F.col("auth") == "Logged In") & F.col("user_id").isNotNull()
                        & F.col("ts").isNotNull())
    return latest_profiles(rows)


def latest_profiles(rows: DataFrame) -> DataFrame:
    """Newest row per user_id by the profile tie-break; associative, so
    merging batch results gives the same table as one pass."""
    fields = [(-F.col("ts")).alias("neg_ts")]
    for c in ["level", "first_name", "last_name", "gender"]:
        fields += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    best = F.min(F.struct(*fields)).alias("b")
    return rows.groupBy("user_id").agg(best).select(
        "user_id", F.col("b.first_name").alias("first_name"), F.col("b.last_name").alias("last_name"),
        F.col("b.gender").alias("gender"), F.col("b.level").alias("level"),
        (-F.col("b.neg_ts")).alias("last_ts"))


def unmatched_plays(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Played (song, artist) pairs with no exact catalogue match, with plays,
    listeners, and whether a case- and blank-insensitive match exists."""
    plays = events.where(F.col("page") == "NextSong")
    per_pair = plays.groupBy("song", "artist").agg(
        _plays_count(), F.countDistinct("user_id").alias("listeners"))
    exact = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    unmatched = per_pair.join(exact, ["song", "artist"], "left_anti")
    folded = songs.select(F.lower(F.trim("title")).alias("fs"),
                          F.lower(F.trim("artist_name")).alias("fa")).distinct() \
        .withColumn("case_match", F.lit(True))
    return (unmatched.join(folded, (F.lower(F.trim("song")) == F.col("fs"))
                           & (F.lower(F.trim("artist")) == F.col("fa")), "left")
            .select("song", "artist", "plays", "listeners",
                    F.coalesce("case_match", F.lit(False)).alias("case_match")))


def catalogue_match_rate(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Per month: plays, plays with an exact catalogue match, and their share.
    Plays are first counted per (month, song, artist), so the semi-join sees
    one row per played pair and month, however hot a song is."""
    plays = (events.where((F.col("page") == "NextSong") & F.col("ts").isNotNull())
             .groupBy(month_start_of_ms("ts").alias("month"), "song", "artist")
             .agg(F.count(F.lit(1)).alias("n")))
    exact = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")) \
        .distinct().withColumn("hit", F.lit(True))
    flagged = plays.join(exact, ["song", "artist"], "left")
    return (flagged.groupBy("month")
            .agg(F.sum("n").alias("plays"), F.sum(F.when(F.col("hit"), F.col("n")).otherwise(0))
                 .alias("matched"))
            .select("month", F.col("plays").cast("bigint"), F.col("matched").cast("bigint"),
                    (F.col("matched") / F.col("plays")).alias("match_rate")))


# ------------------------------------------------------- entry points by folder

def plays_by_hour_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_hour(_facts(spark, data_dir))


def top_songs_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs(_facts(spark, data_dir), _songs(spark, data_dir))


def top_artists_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_artists(_facts(spark, data_dir), _songs(spark, data_dir))


def plays_by_level_month_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_level_month(_facts(spark, data_dir))


def weekday_hour_heatmap_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_heatmap(_facts(spark, data_dir))


def plays_rollup_calendar_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_rollup_calendar(_facts(spark, data_dir))


def plays_cube_level_gender_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_cube_level_gender(_facts(spark, data_dir), star.user_rows(_events(spark, data_dir)))


def plays_by_location_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_location(_facts(spark, data_dir))


def plays_by_release_decade_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_by_release_decade(_facts(spark, data_dir), star.song_rows(_songs(spark, data_dir)))


def repeat_listens_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_listens(_facts(spark, data_dir))


def new_listeners_per_artist_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_listeners_per_artist(_facts(spark, data_dir))


def top_songs_per_month_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_songs_per_month(_facts(spark, data_dir))


def running_plays_per_user_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_plays_per_user(_facts(spark, data_dir))


def co_played_artists_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_played_artists(_facts(spark, data_dir))


def daily_active_users_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_active_users(_events(spark, data_dir))


def monthly_active_users_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_active_users(_events(spark, data_dir))


def error_rate_daily_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return error_rate_daily(_events(spark, data_dir))


def user_listening_time_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_listening_time(_events(spark, data_dir))


def churned_users_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return churned_users(_events(spark, data_dir))


def upgrade_funnel_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return upgrade_funnel(_events(spark, data_dir))


def retention_cohorts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_cohorts(_events(spark, data_dir))


def session_summary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_summary(_events(spark, data_dir))


def session_length_histogram_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_length_histogram(_events(spark, data_dir))


def sessionize_by_inactivity_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessionize_by_inactivity(_events(spark, data_dir))


def user_level_changes_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_level_changes(_events(spark, data_dir))


def latest_user_profile_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_user_profile(_events(spark, data_dir))


def unmatched_plays_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_plays(_events(spark, data_dir), _songs(spark, data_dir))


def catalogue_match_rate_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_match_rate(_events(spark, data_dir), _songs(spark, data_dir))


def skipped_plays_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return skipped_plays(_events(spark, data_dir))


def session_paths_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_paths(_events(spark, data_dir))


def song_weekly_trend_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_weekly_trend(_facts(spark, data_dir))


def listening_streaks_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return listening_streaks(_events(spark, data_dir))


def artist_listener_similarity_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_listener_similarity(_facts(spark, data_dir))
