"""Command latency reports (by hour, by server load, before and after an upgrade) and incident detection."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import (
    HOUR,
    SECOND,
    duration,
    epoch_micros,
    floor_time,
    micros_between,
    timestamp,
)
from claimloom.functions.numbers import floor_div
from claimloom.journal.commands import compute_latencies, get_queued_commands
from claimloom.operators.intervals import with_open_interval_count
from claimloom.operators.ordering import with_streak_id
from claimloom.operators.percentiles import summarize_distribution
from claimloom.plans.lineage import materialize
from claimloom.scheduled_jobs.runs import SERVER_ID_COLUMN, get_finished_runs


def by_hour_of_day(events: DataFrame) -> DataFrame:
    """Compute exact latency statistics by action, batch flag and the hour of day the command was queued."""
    keys = {
        "action": F.col("action"),
        "is_batch": F.col("batch_id").isNotNull(),
        "hour_of_day": F.hour("queued_at"),
    }
    stats = summarize_distribution(
        compute_latencies(events).withColumns(keys), list(keys), "latency", [50, 95]
    )
    seconds_cols = [
        _seconds(stat).alias(f"{stat}_seconds")
        for stat in ("mean", "p50", "p95", "max")
    ]
    return stats.select(*keys, F.col("count").alias("commands"), *seconds_cols)


def by_server_load(events: DataFrame, jobs: DataFrame) -> DataFrame:
    """Summarize latency by action and the number of jobs running on the server when the command was queued."""
    commands = compute_latencies(events).select(
        "action", "server_id", "queued_at", "latency"
    )
    runs = get_finished_runs(jobs).withColumnRenamed(SERVER_ID_COLUMN, "server_id")
    commands_with_load = with_open_interval_count(
        commands, "running_jobs", "queued_at", runs, "server_id"
    )
    return summarize_distribution(
        commands_with_load, ["action", "running_jobs"], "latency", [50]
    ).select(
        "action",
        "running_jobs",
        F.col("count").alias("commands"),
        _seconds("mean").alias("mean_seconds"),
        _seconds("p50").alias("median_seconds"),
    )


def compare_before_after_upgrade(events: DataFrame, upgraded_at: datetime) -> DataFrame:
    """Return pre- and post-upgrade command counts, median latencies and the slowdown ratio per server and action."""
    period = F.when(F.col("queued_at") < timestamp(upgraded_at), "before").otherwise(
        "after"
    )
    commands = compute_latencies(events).withColumn("period", period)
    medians = summarize_distribution(
        commands, ["server_id", "action", "period"], "latency", [50]
    )

    def get_period_metric(period_name: str, metric: Column) -> Column:
        return F.max(F.when(F.col("period") == period_name, metric))

    periods = ("before", "after")
    return (
        medians.groupBy("server_id", "action")
        .agg(
            *(
                F.zeroifnull(get_period_metric(name, F.col("count"))).alias(
                    f"commands_{name}"
                )
                for name in periods
            ),
            *(
                get_period_metric(name, _seconds("p50")).alias(f"median_{name}")
                for name in periods
            ),
        )
        .withColumn("slowdown", F.try_divide("median_after", "median_before"))
    )


def estimate_percentiles(events: DataFrame) -> DataFrame:
    """Estimate daily and overall latency percentiles per action, with a rank error of at most 0.1%."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "latency", [pct / 100 for pct in percentiles], accuracy=1000
    )
    seconds_cols = {
        f"p{pct}_seconds": F.col("estimates")[index] / SECOND
        for index, pct in enumerate(percentiles)
    }
    return (
        compute_latencies(events)
        .withColumn("queued_day", F.col("queued_at").cast("date"))
        .groupingSets([["action", "queued_day"], ["action"]], "action", "queued_day")
        .agg(F.count("*").alias("commands"), estimates.alias("estimates"))
        .withColumns(seconds_cols)
        .drop("estimates")
    )


def detect_incidents(
    events: DataFrame, hang_seconds: int, min_commands: int
) -> DataFrame:
    """Find streaks of hours that each have at least `min_commands` non-batch commands, half or more of which hung."""
    latency = micros_between(F.col("queued_at"), F.col("finished_at"))
    is_hung = latency.isNull() | (latency > hang_seconds * SECOND)
    server_counts = (
        get_queued_commands(events)
        .filter(F.col("batch_id").isNull())
        .groupBy(floor_time(F.col("queued_at"), HOUR).alias("hour"), "server_id")
        .agg(F.count("*").alias("commands"), F.count_if(is_hung).alias("hung"))
    )
    server_counts = materialize(server_counts, "hourly-commands")
    sums = (F.sum("commands").alias("commands"), F.sum("hung").alias("hung"))
    is_incident = (F.col("commands") >= min_commands) & (
        2 * F.col("hung") >= F.col("commands")
    )
    incident_hours = (
        server_counts.groupBy("hour").agg(*sums).filter(is_incident).select("hour")
    )
    return (
        server_counts.join(
            with_streak_id(
                incident_hours,
                "incident",
                [],
                floor_div(epoch_micros(F.col("hour")), HOUR),
            ),
            "hour",
        )
        .groupBy("incident")
        .agg(
            F.min("hour").alias("started_at"),
            (F.max("hour") + duration(HOUR)).alias("ended_at"),
            *sums,
            F.count_distinct(F.when(F.col("hung") > 0, F.col("server_id"))).alias(
                "servers"
            ),
        )
        .drop("incident")
    )


def _seconds(micros_column: str) -> Column:
    return F.col(micros_column) / SECOND
