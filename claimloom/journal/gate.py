"""Batch stage dependency checks: a stage can start only after all upstream stages have completed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.clock import timestamp
from claimloom.functions.text import map_values
from claimloom.journal.commands import get_queued_commands
from claimloom.worklists.stages import CLAIM_STAGES, BatchOptions, explode_row_actions


def find_due_stages(
    worklist: DataFrame,
    events: DataFrame,
    options: BatchOptions,
    now: datetime,
    timeout: timedelta,
) -> DataFrame:
    """Return each batch stage that has pending rows not yet queued, with its `status`.

    The status is 'waiting' while an upstream stage has such rows or unfinished commands, 'timed_out' if those commands
    are still unfinished more than `timeout` after the batch's first command was queued, and 'ready' otherwise.
    Rows and commands are unioned and aggregated per claim to avoid skew from large batches or hot claim IDs.
    """
    pending = explode_row_actions(worklist, options.original_ids).filter(
        F.col("is_pending") & F.col("claim_id").isNotNull()
    )
    keys = ("batch_id", "action", "claim_id")
    commands = get_queued_commands(events).select(
        *keys, "queued_at", F.col("finished_at").isNull().alias("is_open")
    )
    stages = (
        pending.select(*keys, "is_pending")
        .unionByName(commands, allowMissingColumns=True)
        .filter(options.in_scope())
        .groupBy(*keys)
        .agg(
            F.count("is_pending").alias("rows"),
            F.count_if("is_open").alias("open"),
            F.min("queued_at").alias("at"),
        )
        .groupBy("batch_id", "action")
        .agg(
            F.sum(F.when(F.col("at").isNull(), F.col("rows"))).alias("due"),
            F.sum("open").alias("open"),
            F.min("at").alias("at"),
        )
        .withColumn(
            "stage",
            map_values(
                F.col("action"), {stage.action: stage.number for stage in CLAIM_STAGES}
            ),
        )
    )

    # Each batch has one row per action at this point, so the window partitions are small.
    batch_window = Window.partitionBy("batch_id")
    upstream_window = batch_window.orderBy(F.asc_nulls_last("stage")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    open_commands = F.zeroifnull(F.sum("open").over(upstream_window))
    started_at = F.min("at").over(batch_window)
    status = (
        F.when(
            (open_commands > 0) & (started_at < timestamp(now - timeout)), "timed_out"
        )
        .when((open_commands > 0) | (F.sum("due").over(upstream_window) > 0), "waiting")
        .otherwise("ready")
    )
    stage_statuses = stages.withColumns(
        {"open_commands": open_commands, "started_at": started_at, "status": status}
    )
    return stage_statuses.filter(F.col("due") > 0).select(
        "batch_id", "stage", "action", "due", "open_commands", "started_at", "status"
    )
