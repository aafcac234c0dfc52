"""Drain a worklist by writing commands for its pending rows to the outbox and then resetting their flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.plans.run import RunContext
from claimloom.sources.store import Store
from claimloom.worklists import outbox
from claimloom.worklists.routes import Route


def reset_flags(worklist_df: DataFrame) -> DataFrame:
    """Mark pending worklist rows as processed. Null flags stay null."""
    return worklist_df.withColumn(
        "to_process", F.when(F.col("to_process").isNotNull(), False)
    )


def drain_worklist(
    store: Store, table: str, run: RunContext, route: Route, adjudicate: bool = False
) -> None:
    """Send a clear command, and optionally an adjudicate command, for each pending row of `table`.

    Works on any table with `claim_id` and `to_process` columns. Each drain first records the table parts it
    covers, excluding parts that were already drained and parts that arrive later. An interrupted drain is
    completed before a new one starts, to avoid sending duplicate commands.
    Only files that contain pending rows are rewritten.
    """
    prefix = f"drain/{table}/"
    previous_drains = [
        name
        for name, metadata in store.finished.items()
        if name.startswith(prefix) and "covers" in metadata
    ]
    drained_parts = {
        part
        for name in previous_drains
        for part in _complete_drain(store, name, table, route)
    }

    name = prefix + run.id
    parts_to_drain = [
        part for part in store.snapshot(table).parts if part not in drained_parts
    ]
    if parts_to_drain and name not in previous_drains:
        with store.step(name) as step:
            step.notes.update(
                covers=parts_to_drain,
                actions=["clear", "adjudicate"] if adjudicate else ["clear"],
            )
        _complete_drain(store, name, table, route)


def _complete_drain(store: Store, name: str, table: str, route: Route) -> list[str]:
    """Run the remaining steps of a drain and return the table parts that now contain its rows."""
    reset_step_name = f"{name}/reset"
    parts_to_drain = store.finished[name]["covers"]
    if reset_step_name not in store.finished:
        affected_files = store.files_holding(
            store.snapshot(table, parts_to_drain), lambda df: df.filter("to_process")
        )
        pending_df = affected_files.rows.filter("to_process").select("claim_id")
        for stage, action in enumerate(store.finished[name]["actions"], start=1):
            if f"{name}/{action}" not in store.finished:
                with store.step(f"{name}/{action}") as step:
                    outbox.send(
                        step,
                        pending_df.withColumns(
                            {"stage": F.lit(stage), "action": F.lit(action)}
                        ),
                        route,
                    )
        with store.step(reset_step_name) as step:
            step.notes["part"] = step.replace(
                affected_files, reset_flags(affected_files.rows)
            ).part
    return store.remains_of(
        table, [*parts_to_drain, store.finished[reset_step_name]["part"]]
    )
