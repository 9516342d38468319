"""Approximate and sampled reports: distinct users, heavy hitters, quantiles
and a stratified sample. Each runs in one or two streaming passes with
bounded per-task state (sketches), never collecting rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.time import utc_date_of_ms
from playmart.operators.skew import all_not_null
from playmart.session import read_table

# HyperLogLog++ relative standard deviation: 1% keeps every estimate within
# 5% (five standard deviations) of the exact count.
HLL_RSD = 0.01
# Days whose estimate is below this are recounted exactly; the cut sits well
# above the 100 users under which counts must be exact.
EXACT_BELOW = 200


def approx_daily_active_users(events: DataFrame) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++), recounted
    exactly for small days. The exact recount only touches small days, and
    partial aggregation reduces each task's rows to at most one per
    (day, user)."""
    rows = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .select(utc_date_of_ms("ts").alias("day"), "user_id"))
    estimates = rows.groupBy("day").agg(
        F.approx_count_distinct("user_id", HLL_RSD).alias("estimate"))
    small = estimates.where(F.col("estimate") < EXACT_BELOW).select("day")
    exact = (rows.join(F.broadcast(small), "day", "left_semi")
             .groupBy("day").agg(F.countDistinct("user_id").alias("exact")))
    return (estimates.join(exact, "day", "left")
            .select("day", F.coalesce("exact", "estimate").cast("double").alias("approx_users")))


def heavy_hitter_songs(events: DataFrame, share: float = 0.01) -> DataFrame:
    """(song, artist) pairs with at least ``share`` of all plays.

    A frequent-items sketch (at most about 1/share counters per task) finds
    a bounded candidate list that contains every such pair; one more pass
    counts the candidates and all plays together, exactly, and keeps the
    candidates at or above the share.
    """
    keys = ["song", "artist"]
    plays = events.where((F.col("page") == "NextSong") & all_not_null(keys)).select(*keys)
    sketch = plays.select(F.struct(*keys).alias("k")).stat.freqItems(["k"], share).first()
    candidates = [tuple(item) for item in (sketch[0] if sketch else [])]
    spark = events.sparkSession
    cand = spark.createDataFrame(candidates, "song string, artist string").withColumn("hit", F.lit(True))
    tagged = plays.join(F.broadcast(cand), keys, "left")
    counts = tagged.groupBy(F.when(F.col("hit"), F.col("song")).alias("song"),
                            F.when(F.col("hit"), F.col("artist")).alias("artist"),
                            F.col("hit").isNotNull().alias("is_candidate")) \
        .agg(F.count(F.lit(1)).alias("approx_plays"))
    total = F.sum("approx_plays").over(_all_rows())
    return (counts.select("*", total.alias("n"))
            .where(F.col("is_candidate") & (F.col("approx_plays") >= F.lit(share) * F.col("n")))
            .select("song", "artist", "approx_plays"))


def _all_rows():
    # The window sees one row per candidate plus one for the rest: at most
    # about 1/share + 1 rows.
    return Window.partitionBy()


def play_length_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of play length per level and overall.
    Each is a value from the group whose rank is within n/accuracy of the
    exact rank; n is exact."""
    plays = events.where((F.col("page") == "NextSong") & F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    grouped = plays.rollup("level").agg(
        F.grouping("level").alias("g"), F.count(F.lit(1)).alias("n"), q.alias("q"))
    return grouped.select((F.col("g") == 1).alias("overall"), "level", "n",
                          F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                          F.col("q")[2].alias("p99"))


def sample_by_page(events: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row with probability ``fraction`` within its page group,
    and at least one row of every group (the group's lowest draw). The
    draws come from a seeded generator, so a fixed seed repeats the sample
    over the same input files."""
    drawn = events.withColumn("__u", F.rand(seed))
    sampled = drawn.where(F.col("__u") < fraction)
    lowest = (drawn.groupBy("page").agg(F.min_by(F.struct(*events.columns), F.col("__u")).alias("r"),
                                        F.min("__u").alias("__min"))
              .where(F.col("__min") >= fraction)
              .select(*[F.col(f"r.{c}").alias(c) for c in events.columns]))
    return sampled.select(*events.columns).unionByName(lowest)


# ------------------------------------------------------- entry points by folder

def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listen_events")


def approx_daily_active_users_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_active_users(_events(spark, data_dir))


def approx_heavy_hitter_songs_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_songs(_events(spark, data_dir))


def approx_play_length_quantiles_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_length_quantiles(_events(spark, data_dir))


def sample_events_by_page_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_by_page(_events(spark, data_dir))
