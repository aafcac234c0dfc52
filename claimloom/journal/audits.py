"""Audits for malformed, duplicate, missing and out-of-order commands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.xml import with_parsed_body
from claimloom.journal.commands import QUEUED, get_queued_commands
from claimloom.operators.joins import join_skewed
from claimloom.operators.running import with_previous_row
from claimloom.worklists.stages import explode_row_actions


def parse_command_bodies(events: DataFrame) -> DataFrame:
    """Return the parse `status`, parsed fields and any `malformed_body` for each queued command."""
    parsed = with_parsed_body(
        events.filter(F.col("delta") == QUEUED).select("command_id", "body"), "body"
    )
    status = (
        F.when(F.col("root").isNotNull(), "ok")
        .when(F.col("body").isNull(), "missing")
        .otherwise("malformed")
    )
    return parsed.select(
        "command_id",
        status.alias("status"),
        "root",
        "internal_id",
        "user_name",
        F.col("body").alias("malformed_body"),
    ).distinct()


def find_duplicate_commands(events: DataFrame) -> DataFrame:
    """Find commands queued while the previous command for the same claim and action was unfinished."""
    commands = (
        get_queued_commands(events)
        .filter((F.col("action") != "adjudicate_all") & F.col("claim_id").isNotNull())
        .select("command_id", "claim_id", "action", "queued_at", "finished_at")
    )
    lagged = with_previous_row(
        commands,
        "previous",
        keys=["claim_id", "action"],
        order=["queued_at", "command_id"],
    )
    prev_end = F.col("previous.finished_at")
    return lagged.filter(
        F.col("previous").isNotNull()
        & (prev_end.isNull() | (prev_end > F.col("queued_at")))
    ).select(
        "command_id",
        "claim_id",
        "action",
        "queued_at",
        F.col("previous.command_id").alias("previous_command_id"),
    )


def find_unmatched_acknowledgements(
    worklist: DataFrame, events: DataFrame
) -> DataFrame:
    """Find acknowledged worklist actions with no finished command for the same batch, action and claim."""
    join_keys = ["batch_id", "action", "claim_id"]
    outcomes = (
        get_queued_commands(events)
        .groupBy(join_keys)
        .agg(F.bool_or(F.col("finished_at").isNotNull()).alias("finished"))
    )
    acknowledged = explode_row_actions(worklist).filter(F.col("done_at").isNotNull())
    problem = F.when(F.col("finished").isNull(), "never_queued").when(
        ~F.col("finished"), "never_finished"
    )
    return (
        join_skewed(acknowledged, outcomes, join_keys, "left", spread_by="work_id")
        .select("work_id", "action", "batch_id", "claim_id", problem.alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def find_premature_adjudications(events: DataFrame) -> DataFrame:
    """Find claims in each batch whose first adjudicate command was queued before any of their clears finished."""
    is_clear = F.col("action") == "clear"
    is_adjudicate = F.col("action") == "adjudicate"
    queued_at = F.col("adjudicate_queued_at")
    cleared_at = F.col("clear_finished_at")
    return (
        get_queued_commands(events)
        .filter(
            (is_clear | is_adjudicate)
            & F.col("batch_id").isNotNull()
            & F.col("claim_id").isNotNull()
        )
        .groupBy("batch_id", "claim_id")
        .agg(
            F.min(F.when(is_adjudicate, F.col("queued_at"))).alias(
                "adjudicate_queued_at"
            ),
            F.min(F.when(is_clear, F.col("finished_at"))).alias("clear_finished_at"),
            F.bool_or(is_clear).alias("has_clear"),
        )
        .filter(
            F.col("has_clear")
            & queued_at.isNotNull()
            & (cleared_at.isNull() | (cleared_at > queued_at))
        )
        .drop("has_clear")
    )
