"""Monitor queue depth, batch stage durations and timeouts from the command journal.

Values that a single late event would change across many rows, such as all subsequent queue depths, are not
stored. The streams maintain per-key counts, and everything else is derived from those at read time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.clock import (
    MINUTE,
    SECOND,
    duration,
    floor_time,
    seconds_between,
)
from claimloom.journal.commands import FINISHED, QUEUED, get_command_states
from claimloom.operators.running import with_running_total
from claimloom.plans.lineage import materialize_measured
from claimloom.sources.store import Step, Store
from claimloom.streaming.runner import run_stream
from claimloom.streaming.upserts import upsert_aggregates
from claimloom.worklists.stages import TIMEOUT_MINUTES

# Time bucket sizes for tracking queue depth. Clearing is slow, so its queues use a coarser interval.
INTERVAL_SECONDS = 5
CLEAR_INTERVAL_SECONDS = 60

ACTIVITY_TABLE = "queue_activity"
STAGE_TOTALS_TABLE = "batch_stage"
WAITING_TABLE = "waiting_command"
TIMED_OUT_TABLE = "timed_out_command"

_QUEUE_KEYS = ("server_id", "action")


def track_backlog(
    store: Store, events: DataFrame, every: str | None = None
) -> DataFrame:
    """Maintain the counts used by `compute_backlog`, and return the backlog."""
    interval_seconds = F.when(
        F.col("action") == "clear", CLEAR_INTERVAL_SECONDS
    ).otherwise(INTERVAL_SECONDS)
    queue_events = events.filter(F.col("delta").isin(QUEUED, FINISHED))
    queue_events = queue_events.withColumn(
        "interval_start", floor_time(F.col("ts"), interval_seconds * SECOND)
    )
    _maintain_running_totals(
        store, ACTIVITY_TABLE, queue_events, ("interval_start", *_QUEUE_KEYS), every
    )
    return compute_backlog(store)


def compute_backlog(store: Store) -> DataFrame:
    """Return the queued and finished command counts and the resulting depth, per queue and interval with activity."""
    activity = store[ACTIVITY_TABLE].select(
        *_QUEUE_KEYS, "interval_start", "queued", "finished"
    )
    net_change = F.col("queued") - F.col("finished")
    day = F.col("interval_start").cast("date")
    depths = with_running_total(
        activity, "depth", net_change, _QUEUE_KEYS, ["interval_start"], [day]
    )
    return depths.withColumn("drained", F.col("depth") <= 0)


def track_stage_durations(
    store: Store,
    events: DataFrame,
    timeout_minutes: int = TIMEOUT_MINUTES,
    every: str | None = None,
) -> DataFrame:
    """Maintain the aggregates used by `compute_stage_durations`, and return the stage durations."""
    _maintain_running_totals(
        store,
        STAGE_TOTALS_TABLE,
        events.filter(F.col("batch_id").isNotNull()),
        ("batch_id", "action"),
        every,
    )
    return compute_stage_durations(store, timeout_minutes)


def compute_stage_durations(
    store: Store, timeout_minutes: int = TIMEOUT_MINUTES
) -> DataFrame:
    """Return the start, end, duration and timeout flag per batch and action. Timeouts count from the batch start."""
    stages = store[STAGE_TOTALS_TABLE]
    # Each batch has one row per action here, so the window partitions are tiny.
    batch_start = F.min("started_at").over(Window.partitionBy("batch_id"))
    return (
        stages.withColumn(
            "stage_seconds", seconds_between(F.col("started_at"), F.col("ended_at"))
        )
        .withColumn("run_seconds", seconds_between(batch_start, F.col("ended_at")))
        .withColumn("timed_out", F.col("run_seconds") > timeout_minutes * 60)
    )


def track_timeouts(
    store: Store,
    events: DataFrame,
    timeout_minutes: int = TIMEOUT_MINUTES,
    every: str | None = None,
) -> DataFrame:
    """Maintain and return the table of commands that did not finish by their deadline.

    Event time is the maximum `ts` seen. An unfinished command moves from `waiting_command` to `timed_out_command`
    when event time passes its deadline, and is removed from either if a late event shows that it finished on time.
    Only those two small tables are rewritten; commands that finished on time stay in the streaming state.
    """
    columns = ("command_id", "action", "batch_id", "server_id", "queued_at", "deadline")
    deadline = F.col("deadline")

    def update_timeouts(step: Step, updates: DataFrame) -> None:
        updates, metrics = materialize_measured(
            updates, "commands", time=F.max("last_seen_at").cast("string")
        )
        max_event_time = _update_max_event_time(step, metrics["time"])
        finished_on_time = F.coalesce(F.col("finished_at") <= deadline, F.lit(False))
        tracked_commands = updates.filter(
            deadline.isNotNull() & ~finished_on_time
        ).select(*columns)
        if WAITING_TABLE in store:
            stored_commands = store[WAITING_TABLE].unionByName(store[TIMED_OUT_TABLE])
            tracked_commands = tracked_commands.unionByName(
                stored_commands.join(updates, "command_id", "left_anti")
            )
        step.notes["waiting"] = step.rewrite(
            WAITING_TABLE, tracked_commands.filter(deadline >= max_event_time)
        ).count
        step.notes["timed_out"] = step.rewrite(
            TIMED_OUT_TABLE, tracked_commands.filter(deadline < max_event_time)
        ).count

    states = get_command_states(events).withColumn(
        "deadline", F.col("queued_at") + duration(timeout_minutes * MINUTE)
    )
    run_stream(
        store,
        TIMED_OUT_TABLE,
        states.select(*columns, "finished_at", "last_seen_at"),
        update_timeouts,
        "update",
        every,
    )
    return store[TIMED_OUT_TABLE]


def _maintain_running_totals(
    store: Store,
    table: str,
    events: DataFrame,
    keys: tuple[str, ...],
    every: str | None,
) -> None:
    """Maintain the first and last event times and the `queued` and `finished` counts for each key."""

    def upsert_totals(step: Step, batch: DataFrame) -> None:
        increments = batch.groupBy(*keys).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count_if(F.col("delta") == QUEUED).alias("queued"),
            F.count_if(F.col("delta") == FINISHED).alias("finished"),
        )
        upsert_aggregates(
            step,
            table,
            increments,
            keys,
            started_at=F.min,
            ended_at=F.max,
            queued=F.sum,
            finished=F.sum,
        )

    # The streaming state holds only the deduplication key of each event.
    deduplicated_events = events.select(
        "command_id", "delta", "ts", *keys
    ).dropDuplicates(["command_id", "delta"])
    run_stream(store, table, deduplicated_events, upsert_totals, every=every)


def _update_max_event_time(step: Step, batch_max_time: str | None) -> Column:
    """Return the maximum event time across this and all earlier micro-batches, and record it in the step's notes."""
    previous_times = (
        notes["journal_time"]
        for notes in reversed(step.store.finished.values())
        if "journal_time" in notes
    )
    step.notes["journal_time"] = max(
        filter(None, [next(previous_times, None), batch_max_time]), default=None
    )
    return F.lit(step.notes["journal_time"]).cast("timestamp_ntz")
