"""Data-quality reports and constraint checks over staging and star rows.

Each report is one or a few aggregation passes with map-side partial
results; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import specs
from playmart.functions.time import utc_date_of_ms
from playmart.operators.constraints import (
    dangling_references,
    null_counts,
    repeated_keys,
    union_all,
    width_report,
)
from playmart.plans import star
from playmart.session import read_table


def catalogue_quality_report(songs: DataFrame) -> DataFrame:
    """Per column: NULLs and empty strings; then whole-catalogue counts of
    rows, distinct rows, year 0, song ids on several distinct rows and
    (title, artist) pairs under several song ids."""
    types = dict(songs.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("year") == 0).alias("_year_zero")]
    for c in songs.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        empties = F.count_if(F.length(c) == 0) if types[c] == "string" else F.lit(0).cast("bigint")
        aggs.append(empties.alias(f"{c}__empties"))
    wide = songs.agg(*aggs)
    per_column = ", ".join(f"'{c}', `{c}__nulls`, `{c}__empties`" for c in songs.columns)
    columns = wide.selectExpr(
        f"stack({len(songs.columns)}, {per_column}) AS (column_name, nulls, empties)")
    totals = wide.selectExpr("stack(2, '_rows', _rows, '_year_zero', _year_zero) AS (column_name, nulls)")

    distinct_rows = songs.distinct()
    n_distinct = distinct_rows.agg(F.count(F.lit(1)).alias("nulls")) \
        .select(F.lit("_distinct_rows").alias("column_name"), "nulls")
    repeated_ids = (distinct_rows.where(F.col("song_id").isNotNull())
                    .groupBy("song_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                    .agg(F.count(F.lit(1)).alias("nulls"))
                    .select(F.lit("_repeated_song_ids").alias("column_name"), "nulls"))
    repeated_pairs = (songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
                      .groupBy("title", "artist_name")
                      .agg(F.countDistinct("song_id").alias("ids")).where(F.col("ids") > 1)
                      .agg(F.count(F.lit(1)).alias("nulls"))
                      .select(F.lit("_repeated_title_artist").alias("column_name"), "nulls"))
    extra = union_all([totals, n_distinct, repeated_ids, repeated_pairs]) \
        .withColumn("empties", F.lit(0).cast("bigint"))
    return union_all([columns, extra]).select(
        "column_name", F.col("nulls").cast("bigint"), F.col("empties").cast("bigint"))


def artist_location_conflicts(songs: DataFrame) -> DataFrame:
    """Artist ids with more than one (name, location, latitude, longitude)
    variant, with distinct names, locations and songs."""
    variants = (songs.where(F.col("artist_id").isNotNull())
                .select("artist_id", "artist_name", "artist_location", "artist_latitude",
                        "artist_longitude").distinct()
                .groupBy("artist_id").agg(F.count(F.lit(1)).alias("variants"))
                .where(F.col("variants") > 1))
    detail = (songs.join(variants.select("artist_id"), "artist_id", "left_semi")
              .groupBy("artist_id")
              .agg(F.countDistinct("artist_name").alias("names"),
                   F.countDistinct("artist_location").alias("locations"),
                   F.countDistinct("song_id").alias("songs")))
    return variants.join(detail, "artist_id").select("artist_id", "variants", "names",
                                                      "locations", "songs")


def dedupe_events(events: DataFrame) -> DataFrame:
    """Drop exact copies, then resends: among rows equal except in ts, keep
    only the earliest within each whole second (ts div 1000). One grouping
    does both, since copies share every key; rows with NULL ts form one
    group per distinct row."""
    others = [c for c in events.columns if c != "ts"]
    second = F.call_function("div", F.col("ts"), F.lit(1000)).alias("__second")
    kept = events.groupBy(*others, second).agg(F.min("ts").alias("ts"))
    return kept.select(*events.columns)


def duplicate_events_report(events: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct rows, extra copies and repeated rows."""
    copies = events.groupBy(*events.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (copies.groupBy(utc_date_of_ms("ts").alias("day"))
            .agg(F.sum("copies").cast("bigint").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_if(F.col("copies") > 1).alias("repeated_groups"))
            .select("day", "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
                    "repeated_groups"))


def star_candidates(events: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """Rows each star build would write, before any check."""
    facts = star.songplay_rows(events, songs)
    return {
        "users": star.user_rows(events),
        "songs": star.song_rows(songs),
        "artists": star.artist_rows(songs),
        "songplays": facts,
        "time": star.time_rows(facts),
    }


def check_required_columns(events: DataFrame, songs: DataFrame) -> DataFrame:
    """NULL counts in every required column of the candidate star rows."""
    rows = star_candidates(events, songs)
    frames = []
    for name, df in rows.items():
        spec = specs.SPECS[name]
        required = [c for c in spec.required if c not in spec.generated]
        frames.append(null_counts(df, specs.TableSpec(name, tuple(
            spec.column(c) for c in required))))
    return union_all(frames).select("table_name", "column_name",
                                    F.col("null_rows").cast("bigint"),
                                    F.col("total_rows").cast("bigint"))


def check_column_widths(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Rows over each declared width (UTF-8 bytes) and the widest value, for
    the staging tables and the candidate star rows."""
    rows = star_candidates(events, songs)
    frames = [width_report(events, "staging_events", specs.STAGING_EVENTS.widths),
              width_report(songs, "staging_songs", specs.STAGING_SONGS.widths)]
    for name in ["users", "songs", "artists", "songplays"]:
        frames.append(width_report(rows[name], name, specs.SPECS[name].widths))
    return union_all(frames)


def audit_primary_keys(events: DataFrame, songs: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Primary-key values that repeat in the built dimensions and in the
    stored fact table."""
    rows = star_candidates(events, songs)
    return union_all([
        repeated_keys(rows["users"], "users", "user_id"),
        repeated_keys(rows["songs"], "songs", "song_id"),
        repeated_keys(rows["artists"], "artists", "artist_id"),
        repeated_keys(rows["time"], "time", "start_time"),
        repeated_keys(stored_facts, "songplays", "songplay_id"),
    ])


def audit_foreign_keys(stored_facts: DataFrame, events: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact references with no row in the built user, song or artist table."""
    rows = star_candidates(events, songs)
    return union_all([
        dangling_references(stored_facts, rows["users"], "user_id", "user_id", "user_id"),
        dangling_references(stored_facts, rows["songs"], "song_id", "song_id", "song_id"),
        dangling_references(stored_facts, rows["artists"], "artist_id", "artist_id", "artist_id"),
    ])


# ------------------------------------------------------- entry points by folder

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def _songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_songs")


def catalogue_quality_report_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_quality_report(_songs(spark, data_dir))


def artist_location_conflicts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_location_conflicts(_songs(spark, data_dir))


def dedupe_events_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_events(_events(spark, data_dir))


def duplicate_events_report_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_events_report(_events(spark, data_dir))


def check_required_columns_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_required_columns(_events(spark, data_dir), _songs(spark, data_dir))


def check_column_widths_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_column_widths(_events(spark, data_dir), _songs(spark, data_dir))


def audit_primary_keys_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_primary_keys(_events(spark, data_dir), _songs(spark, data_dir),
                              read_table(spark, data_dir, "prior_plays"))


def audit_foreign_keys_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_foreign_keys(read_table(spark, data_dir, "prior_plays"),
                              _events(spark, data_dir), _songs(spark, data_dir))
