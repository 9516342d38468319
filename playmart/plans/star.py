"""Star-schema builds: users, songs, artists, songplays and time.

Each build is a pure function from staging DataFrames to a star table,
written with built-in DataFrame operations. The ``*_from_dir`` functions run
a build over the input tables in a folder (``listen_events`` standing in for
staging events and ``catalog_songs`` for staging songs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import specs
from playmart.functions.time import (
    calendar_parts,
    epoch_ms_to_timestamp,
    iso_week,
    weekday_sunday_zero,
)
from playmart.operators.constraints import checked_through, guarded
from playmart.operators.dimensions import first_per_key
from playmart.operators.identity import assign_unique_ids
from playmart.operators.skew import skew_safe_join
from playmart.session import read_table

FACT_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]


def song_plays(events: DataFrame) -> DataFrame:
    """Events whose page is exactly 'NextSong' (NULL page is not a play)."""
    return events.where(F.col("page") == "NextSong")


def logged_in(events: DataFrame) -> DataFrame:
    """Events whose auth is exactly 'Logged In', on any page."""
    return events.where(F.col("auth") == "Logged In")


def user_rows(events: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) of logged-in
    events; a user whose level changed appears once per level."""
    return (logged_in(events)
            .select("user_id", "first_name", "last_name", "gender", "level")
            .distinct())


def build_users(events: DataFrame) -> DataFrame:
    """The user dimension, failing on a NULL id or an over-wide string."""
    return guarded(user_rows(events), specs.USERS)


def song_rows(songs: DataFrame) -> DataFrame:
    """Distinct catalogue songs, deduplicated before duration is narrowed,
    so records whose durations round alike give repeated rows."""
    distinct = songs.select("song_id", "title", "artist_id", "year", "duration").distinct()
    return distinct.withColumn("duration", F.bround("duration").cast("int"))


def build_songs(songs: DataFrame) -> DataFrame:
    return guarded(song_rows(songs), specs.SONGS)


def artist_rows(songs: DataFrame) -> DataFrame:
    """Distinct artist variants, renamed to the dimension's columns."""
    return songs.select(
        F.col("artist_id"), F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def build_artists(songs: DataFrame) -> DataFrame:
    return guarded(artist_rows(songs), specs.ARTISTS)


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Matched plays, distinct over the eight fact columns, without ids.

    Plays join the catalogue on exact title and artist name; a NULL never
    matches and several catalogue rows fan a play out. Milliseconds are
    dropped before the distinct, so resends within one second collapse.
    A catalogue of proven small size is broadcast; a larger one is joined
    with hot songs spread over many tasks (``skew_safe_join``).
    """
    catalogue = songs.select("title", "artist_name", "song_id", "artist_id").distinct()
    return matched_plays(events, catalogue, songs).select(*FACT_COLUMNS).distinct()


def matched_plays(events: DataFrame, catalogue: DataFrame, songs: DataFrame) -> DataFrame:
    """Every play beside each row of ``catalogue`` with its title and artist
    name; ``songs`` is the input that the catalogue was derived from."""
    plays = song_plays(events).select(
        epoch_ms_to_timestamp("ts").alias("start_time"),
        "user_id", "level", "session_id", "location", "user_agent", "song", "artist",
    )
    return skew_safe_join(plays, catalogue, ["song", "artist"], ["title", "artist_name"], small_source=songs)


def checked_songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows without ids, failing on a NULL in a required column or an
    over-wide string."""
    rows = songplay_rows(events, songs).withColumn("songplay_id", F.lit(0).cast("bigint"))
    return guarded(rows, specs.SONGPLAYS).drop("songplay_id")


def build_songplays(events: DataFrame, songs: DataFrame, first_id: int = 0) -> DataFrame:
    """The fact table: matched plays with unique ids from ``first_id`` on."""
    return assign_unique_ids(checked_songplay_rows(events, songs), "songplay_id", first_id)


def time_rows(songplays: DataFrame) -> DataFrame:
    """The time dimension: one row per fact row, not deduplicated."""
    return songplays.select("start_time", *calendar_parts("start_time"))


def build_time(songplays: DataFrame) -> DataFrame:
    return guarded(time_rows(songplays), specs.TIME)


# Query entry points over a folder of input tables.

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_songs")


def facts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matched plays (no ids) over the folder's tables: the rows
    reports count as facts."""
    return songplay_rows(_events(spark, data_dir), _songs(spark, data_dir))


def users_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_users(_events(spark, data_dir))


def songs_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_songs(_songs(spark, data_dir))


def artists_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_artists(_songs(spark, data_dir))


def songplays_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_songplays(_events(spark, data_dir), _songs(spark, data_dir))


def time_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time rows of the facts build_songplays would write (ids play no part),
    failing where it fails although only the start times are read."""
    facts = songplay_rows(_events(spark, data_dir), _songs(spark, data_dir))
    return build_time(checked_through(facts, specs.SONGPLAYS, "start_time"))


def star_join(songplays: DataFrame, users: DataFrame, songs: DataFrame,
              artists: DataFrame, time: DataFrame | None = None,
              catalogue: DataFrame | None = None) -> DataFrame:
    """Each fact with its dimension rows, one output row per fact.

    Every dimension is first reduced to one row per key (the row sorting
    first by its other columns, NULLs last), so repeated dimension keys
    cannot multiply facts. The reduced user, song and artist tables are
    broadcast when their size is proven small; beyond that, frequent users,
    songs and artists are spread over many tasks. A time row is a pure function
    of its start_time, so without a stored ``time`` table its columns are
    computed in place rather than joined, which saves a fact-sized shuffle.
    ``catalogue``, the staging songs the song and artist tables come from,
    bounds their size without computing them first.
    """
    dimensions = [
        ("user_id", users, None, {"first_name": "user_first_name", "last_name": "user_last_name",
                                  "gender": "user_gender"}),
        ("song_id", songs, catalogue, {"title": "song_title", "year": "song_year", "duration": "song_duration"}),
        ("artist_id", artists, catalogue, {"name": "artist_name", "location": "artist_location"}),
    ]
    out = songplays
    for key, rows, source, names in dimensions:
        dimension = first_per_key(rows, key).select(F.col(key).alias("__key"), *[
            F.col(column).alias(name) for column, name in names.items()])
        out = skew_safe_join(out, dimension, [key], ["__key"], "left", source).drop("__key")
    if time is None:
        out = out.select("*", iso_week("start_time").cast("smallint").alias("time_week"),
                         weekday_sunday_zero("start_time").cast("smallint").alias("time_weekday"))
    else:
        t = first_per_key(time, "start_time").select(
            "start_time", F.col("week").alias("time_week"), F.col("weekday").alias("time_weekday"))
        out = out.join(t, "start_time", "left")
    return out.select(*specs.SONGPLAYS.names, "user_first_name", "user_last_name", "user_gender",
                      "song_title", "song_year", "song_duration", "artist_name",
                      "artist_location", "time_week", "time_weekday")


def star_join_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    events, songs = _events(spark, data_dir), _songs(spark, data_dir)
    return star_join(build_songplays(events, songs), user_rows(events), song_rows(songs),
                     artist_rows(songs), catalogue=songs)
