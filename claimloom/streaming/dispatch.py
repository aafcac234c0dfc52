"""Dispatch worklist rows as they arrive from the input or from another job.

Each stream deduplicates against the outbox, so it needs no state of its own and resets no flags. It skips
rows that another job has marked done.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.text import map_values
from claimloom.operators.joins import prefilter_by_keys
from claimloom.plans.lineage import materialize
from claimloom.reconciliation import jobs as reconciliation
from claimloom.sources.store import Step, Store
from claimloom.streaming.arrivals import still_current, with_new_part_signals
from claimloom.streaming.runner import run_stream, get_step_prefix
from claimloom.worklists import batches, outbox
from claimloom.worklists.routes import Route
from claimloom.worklists.stages import CLAIM_STAGES, explode_row_actions

UNDATED_TABLE = "undated_mismatch"


def dispatch_batch_rows(
    store: Store, worklist: DataFrame, route: Route, every: str | None = None
) -> DataFrame:
    """Send each pending action of each incoming batch row once, and return the commands sent by this stream."""
    stream_name = "dispatch"
    destinations = {
        stage.action: route.destination(stage.bulk) for stage in CLAIM_STAGES
    }

    def dispatch(step: Step, batch: DataFrame) -> None:
        commands = (
            explode_row_actions(batch)
            .filter(F.col("is_pending") & F.col("claim_id").isNotNull())
            .select("work_id", "action", "stage", "batch_id", "claim_id")
            .withColumn("destination", map_values(F.col("action"), destinations))
        )
        outbox.send(
            step,
            _get_unsent_commands(store, stream_name, commands, ["work_id", "action"]),
            route,
        )

    return _run_dispatch_stream(
        store, stream_name, batches.WORKLIST, worklist, dispatch, every
    )


def dispatch_mismatches_daily(
    store: Store, worklist: DataFrame, route: Route, every: str | None = None
) -> DataFrame:
    """Send one clear command per claim and day with pending mismatches, and return the commands sent by this stream.

    Pending rows with a null `created_date` cannot be assigned to a day and are quarantined in `undated_mismatch`.
    """
    stream_name = "daily_dispatch"
    logged_day = F.col("created_date").cast("date")

    def dispatch(step: Step, batch: DataFrame) -> None:
        pending = batch.filter("to_process")
        commands = pending.select(
            "claim_id", logged_day.alias("logged_day"), F.lit("clear").alias("action")
        )
        commands = commands.filter(F.col("logged_day").isNotNull())
        outbox.send(
            step,
            _get_unsent_commands(
                store, stream_name, commands, ["logged_day", "claim_id"]
            ),
            route,
        )
        step.notes["undated"] = step.append(
            UNDATED_TABLE, pending.filter(logged_day.isNull())
        ).count

    return _run_dispatch_stream(
        store, stream_name, reconciliation.WORKLIST_TABLE, worklist, dispatch, every
    )


def _run_dispatch_stream(
    store: Store,
    stream_name: str,
    table: str,
    input_stream: DataFrame,
    process_batch: Callable[[Step, DataFrame], None],
    every: str | None,
) -> DataFrame:
    stream = with_new_part_signals(store, table, input_stream)
    run_stream(
        store,
        stream_name,
        stream,
        process_batch,
        every=every,
        prepare=partial(still_current, store, table),
    )
    return _get_sent_commands(store, stream_name)


def _get_sent_commands(store: Store, stream_name: str) -> DataFrame:
    return store[outbox.OUTBOX_TABLE].filter(
        F.col("dispatch").startswith(get_step_prefix(stream_name))
    )


def _get_unsent_commands(
    store: Store, stream_name: str, commands: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate commands by `keys` and exclude those the stream has already sent."""
    commands = commands.dropDuplicates(keys)
    if outbox.OUTBOX_TABLE not in store:
        return commands
    commands = materialize(commands, "commands")
    return commands.join(
        prefilter_by_keys(_get_sent_commands(store, stream_name), commands, keys[0]),
        keys,
        "left_anti",
    )
