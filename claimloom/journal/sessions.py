"""User sessionization and concurrency, based on non-batch commands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.clock import HOUR, MINUTE, duration, floor_time, micros_between
from claimloom.functions.numbers import floor_div
from claimloom.functions.xml import extract_user_name
from claimloom.journal.commands import QUEUED
from claimloom.operators.running import with_running_total
from claimloom.plans.lineage import materialize


def build_user_sessions(events: DataFrame, gap_minutes: int) -> DataFrame:
    """Group each user's commands at most `gap_minutes` apart into sessions with `user`, `start` and `stop`.

    Commands within one time bucket of that length always share a session. They are pre-aggregated per bucket before
    the shuffle, so window partition size is bounded by the time range, even for high-volume service accounts.
    """
    gap_micros = gap_minutes * MINUTE
    non_batch_events = events.filter(
        (F.col("delta") == QUEUED) & F.col("batch_id").isNull()
    )
    buckets = (
        non_batch_events.groupBy(
            extract_user_name(F.col("body")).alias("user"),
            floor_time(F.col("ts"), gap_micros).alias("cell"),
        )
        .agg(
            F.min("ts").alias("start"),
            (F.max("ts") + duration(gap_micros)).alias("stop"),
        )
        .filter(F.col("user") != "")
    )
    user_window = Window.partitionBy("user").orderBy("cell")
    return (
        buckets.withColumn(
            "after_pause", F.col("start") > F.lag("stop").over(user_window)
        )
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user", "session")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("session")
    )


def compute_hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute active users, sessions started, peak concurrency and peak time for each hour with activity."""
    first_hour = floor_time(F.col("start"), HOUR)
    hour = F.col("hour_start")
    last_hour_offset = floor_div(micros_between(first_hour, F.col("stop")) - 1, HOUR)
    session_hours = materialize(
        sessions.withColumn(
            "nth", F.explode(F.sequence(F.lit(0).cast("bigint"), last_hour_offset))
        ).withColumn("hour_start", first_hour + duration(F.col("nth") * HOUR)),
        "session-hours",
    )
    endpoints = F.array(
        F.struct(F.greatest("start", hour).alias("moment"), F.lit(1).alias("change")),
        F.struct(
            F.least("stop", hour + duration(HOUR)).alias("moment"),
            F.lit(-1).alias("change"),
        ),
    )
    deltas = (
        session_hours.select(hour, F.inline(endpoints))
        .groupBy(hour, "moment")
        .agg(F.sum("change").alias("change"))
    )
    minute = floor_time(F.col("moment"), MINUTE)
    concurrency = with_running_total(
        deltas, "users", F.col("change"), ["hour_start"], ["moment"], [minute]
    )
    peaks = concurrency.groupBy(hour).agg(
        F.max("users").alias("peak_users"),
        F.min_by("moment", F.struct(-F.col("users"), "moment")).alias("peak_at"),
    )
    counts = session_hours.groupBy(hour).agg(
        F.count_distinct("user").alias("active_users"),
        F.count_if(F.col("nth") == 0).alias("sessions_started"),
    )
    return counts.join(peaks, "hour_start")
