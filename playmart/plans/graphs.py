"""Graph reports: artist communities from shared sessions, and songs ranked
by how often listening sessions lead into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.graph import connected_components, pagerank
from playmart.operators.sequences import with_previous
from playmart.plans import star
from playmart.plans.reports import co_played_artists
from playmart.session import read_table


def artist_coplay_components(facts: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Each fact artist with its community: the smallest artist id reachable
    through pairs co-played in at least ``min_sessions`` sessions."""
    vertices = facts.where(F.col("artist_id").isNotNull()).select(F.col("artist_id").alias("id"))
    edges = co_played_artists(facts, min_sessions).select(
        F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"))
    comps = connected_components(vertices, edges)
    return comps.select(F.col("id").alias("artist_id"), "component")


def song_transitions(events: DataFrame) -> DataFrame:
    """Weighted song-to-next-song edges within listening sessions: distinct
    play rows ordered by ts, item_in_session, song and artist per
    (user, session); each consecutive pair counts once. The previous play
    comes from per-(session, hour) windows, so a long session is split."""
    plays = (events.where((F.col("page") == "NextSong") & F.col("song").isNotNull()
                          & F.col("artist").isNotNull() & F.col("user_id").isNotNull()
                          & F.col("session_id").isNotNull() & F.col("ts").isNotNull())
             .distinct())
    linked = with_previous(plays, ["user_id", "session_id"], "ts",
                           ["ts", "item_in_session", "song", "artist"], ["song", "artist"])
    pairs = linked.select(F.col("prev").alias("src"), F.struct("song", "artist").alias("dst"))
    return (pairs.where(F.col("src").isNotNull())
            .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def song_transition_rank(events: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of songs over the transition graph."""
    plays = (events.where((F.col("page") == "NextSong") & F.col("song").isNotNull()
                          & F.col("artist").isNotNull() & F.col("user_id").isNotNull()
                          & F.col("session_id").isNotNull() & F.col("ts").isNotNull()))
    vertices = plays.select(F.struct("song", "artist").alias("id"))
    ranks = pagerank(vertices, song_transitions(events))
    return ranks.select(F.col("id.song").alias("song"), F.col("id.artist").alias("artist"), "rank")


def artist_coplay_components_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_coplay_components(star.facts_from_dir(spark, data_dir))


def song_transition_rank_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_transition_rank(read_table(spark, data_dir, "listen_events"))
