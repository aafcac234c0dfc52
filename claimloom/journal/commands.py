"""Aggregate journal events into per-command state."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import micros_between
from claimloom.functions.xml import extract_claim_id

QUEUED, FINISHED = 1, -1


def get_command_states(events: DataFrame) -> DataFrame:
    """Return one row per command with its queued event's fields, `queued_at`, `finished_at` and `last_seen_at`.

    A single aggregation pairs and deduplicates the queued and finished events, so this also works on a stream.
    Bodies are read only if `claim_id` is used, and are never shuffled.
    """

    def get_queued_value(value: Column) -> Column:
        return F.min(F.when(F.col("delta") == QUEUED, value))

    return events.groupBy("command_id").agg(
        *(
            get_queued_value(F.col(column)).alias(column)
            for column in ("action", "batch_id", "server_id")
        ),
        get_queued_value(extract_claim_id(F.col("body"))).alias("claim_id"),
        get_queued_value(F.col("ts")).alias("queued_at"),
        F.min(F.when(F.col("delta") == FINISHED, F.col("ts"))).alias("finished_at"),
        F.max("ts").alias("last_seen_at"),
    )


def get_queued_commands(events: DataFrame) -> DataFrame:
    """Return the commands that have a queued event."""
    return get_command_states(events).filter(F.col("queued_at").isNotNull())


def compute_latencies(events: DataFrame) -> DataFrame:
    """Return commands with their queue-to-finish `latency` in microseconds, dropping null or negative latencies."""
    commands = get_command_states(events).withColumn(
        "latency", micros_between(F.col("queued_at"), F.col("finished_at"))
    )
    return commands.filter(F.col("latency") >= 0)
