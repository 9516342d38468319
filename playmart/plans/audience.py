"""Audience figures for operations and payouts: how many listen at once, what
subscribers' money goes to, and when a day's events are complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.text import nullif_blank
from playmart.functions.time import MS_PER_DAY, utc_date_of_ms
from playmart.plans import star
from playmart.session import read_table
from playmart.sources import event_log
from playmart.sources.json_text import to_number

MS_PER_HOUR = 3_600_000
#: A reported length beyond this many seconds counts as this long.
LONGEST_PLAY = 10**12


def _start_of(unit_ms: int, ts: str = "ts") -> F.Column:
    return F.col(ts) - F.pmod(F.col(ts), F.lit(unit_ms))


def _before(value: F.Column, order: str, *keys: str) -> F.Column:
    """An aggregate over the rows before this one."""
    return value.over(Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))


def peak_concurrent_listeners(events: DataFrame) -> DataFrame:
    """Per UTC day with a play: the most users listening at one instant, and
    the first instant with that many.

    A play counts from its ts for its length, rounded up to whole seconds; a
    user's overlapping plays count once. Both running values (how far a user's
    earlier plays reach, and how many users listen) are kept per hour and
    carried from hour to hour, so no task sees more than an hour's distinct
    milliseconds of one user or of the summed starts and ends.
    """
    length = F.least(F.ceil("length"), F.lit(LONGEST_PLAY))
    plays = (events.where("page = 'NextSong' AND user_id IS NOT NULL AND ts IS NOT NULL AND length > 0")
             .groupBy("user_id", "ts").agg(F.max(F.col("ts") + length * 1000).alias("ends"))
             .withColumn("hour", _start_of(MS_PER_HOUR)))
    reach = (plays.groupBy("user_id", "hour").agg(F.max("ends").alias("ends"))
             .select("user_id", "hour", _before(F.max("ends"), "hour", "user_id").alias("carried")))
    # What a play adds to the user's earlier ones: it starts where they end, if they still run.
    added = (plays.withColumn("earlier", _before(F.max("ends"), "ts", "user_id", "hour"))
             .join(reach, ["user_id", "hour"])
             .withColumn("starts", F.greatest("ts", "earlier", "carried")).where("ends > starts"))
    changes = added.select(F.explode(F.array(
        F.struct(F.col("starts").alias("ts"), F.lit(1).alias("change"), F.lit(False).alias("played")),
        F.struct(F.col("ends").alias("ts"), F.lit(-1).alias("change"), F.lit(False).alias("played")))).alias("c")).select("c.*")
    # A day begins with those who still listen: look at its midnight too.
    midnights = plays.select(_start_of(MS_PER_DAY).alias("ts"), F.lit(0).alias("change"), F.lit(True).alias("played"))
    instants = (changes.unionByName(midnights.distinct()).groupBy("ts")
                .agg(F.sum("change").alias("change"), F.bool_or("played").alias("played"))
                .withColumn("hour", _start_of(MS_PER_HOUR)))
    # One row per hour of the log reaches the single task of this window.
    carried = (instants.groupBy("hour").agg(F.sum("change").alias("change"))
               .select("hour", F.coalesce(_before(F.sum("change"), "hour"), F.lit(0)).alias("carried")))
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("ts"))
    best = F.max(F.struct((F.col("carried") + F.col("running")).alias("peak"), (-F.col("ts")).alias("neg_ts")))
    return (instants.withColumn("running", running).join(carried, "hour")
            .groupBy(utc_date_of_ms("ts").alias("day")).agg(best.alias("best"), F.bool_or("played").alias("played"))
            .where("played").select("day", "best.peak", (-F.col("best.neg_ts")).alias("peak_ts")))


def artist_payout_shares(facts: DataFrame) -> DataFrame:
    """Per month and artist of the paid plays: what the artist gets if each
    subscriber's unit follows the subscriber's own plays (``user_share``), and
    if all units together follow all plays (``play_share``).

    The windows run over counted rows: one per artist a user played in a month,
    then one per artist of a month.
    """
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    of_user, of_month = Window.partitionBy("month", "user_id"), Window.partitionBy("month")
    counted = (facts.where("level = 'paid'").groupBy(month, "user_id", "artist_id").agg(F.count("*").alias("n"))
               .withColumn("part", F.col("n") / F.sum("n").over(of_user))
               .withColumn("first", (F.row_number().over(of_user.orderBy("artist_id")) == 1).cast("long")))
    shares = counted.groupBy("month", "artist_id").agg(
        F.sum("n").alias("plays"), F.count("*").alias("subscribers"), F.sum("part").alias("user_share"),
        F.sum("first").alias("firsts"))
    return shares.select("month", "artist_id", "plays", "subscribers", "user_share", (
        F.sum("firsts").over(of_month) * F.col("plays") / F.sum("plays").over(of_month)).alias("play_share"))


def day_completeness(log_lines: DataFrame, paths: list[str], landings: DataFrame) -> DataFrame:
    """Per UTC day of the events: when 99% and when all of its objects had
    landed, and how many landed over a day after it ended.

    Objects are counted per file and day first, so the rest works on a few rows
    per file. A line that the event load refuses fails this job too.
    """
    flagged = event_log.flag_lines(log_lines, paths)
    # Raised from within ts, which every later step needs, so no plan leaves it out.
    ts = F.when(F.col("reason").isNotNull(), F.raise_error(
        F.concat("reason", F.lit(" in "), "path", F.lit(" line "), F.col("line_no").cast("string")))
    ).otherwise(to_number(nullif_blank("o.ts"), "bigint"))
    per_file = (flagged.select("path", "line_no", "reason", F.explode_outer("objs").alias("o"))
                .select("path", utc_date_of_ms(ts).alias("event_date"))
                .groupBy("path", "event_date").agg(F.count("*").alias("n")).where("event_date IS NOT NULL"))
    landed = (per_file.join(landings.where("landed_at IS NOT NULL"), "path")
              .groupBy("event_date", "landed_at").agg(F.sum("n").alias("n")))
    day = Window.partitionBy("event_date")
    late = F.col("landed_at") > F.date_add("event_date", 2).cast("timestamp_ntz")
    return (landed.withColumn("arrived", F.sum("n").over(day.orderBy("landed_at")))
            .withColumn("all", F.sum("n").over(day))
            .groupBy("event_date")
            .agg(F.sum("n").alias("objects"),
                 F.min(F.when(F.col("arrived") * 100 >= F.col("all") * 99, F.col("landed_at"))).alias("complete_99_at"),
                 F.max("landed_at").alias("complete_at"),
                 F.sum(F.when(late, F.col("n")).otherwise(0)).alias("after_one_day")))


def peak_concurrent_listeners_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_concurrent_listeners(read_table(spark, data_dir, "listen_events"))


def artist_payout_shares_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return artist_payout_shares(star.facts_from_dir(spark, data_dir))


def day_completeness_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return day_completeness(read_table(spark, data_dir, "log_lines"),
                            event_log.jsonpaths(read_table(spark, data_dir, "log_paths")),
                            read_table(spark, data_dir, "log_landings"))
