"""Bulk reprocessing of claim batches. Runs can be resumed from their committed steps."""

import logging
import time
from dataclasses import asdict
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.changes import union_all
from claimloom.plans.run import RunContext
from claimloom.reconciliation.jobs import refresh_overrides
from claimloom.sources.store import Snapshot, Store
from claimloom.worklists import outbox
from claimloom.worklists.routes import Route
from claimloom.worklists.stages import (
    ADJUDICATE,
    REFRESH_OVERRIDES,
    RUN_ORDER,
    STAGES,
    BatchOptions,
    Stage,
    acknowledge,
    select_rows,
    build_stage_commands,
    get_work_id_slices,
)

log = logging.getLogger(__name__)

WORKLIST = "batch_worklist"
_STEP_PREFIX = "batches/"


class BatchRun:
    """A single reprocessing run. Each stage writes its commands before acknowledging them."""

    def __init__(self, store: Store, name: str, at: datetime):
        """Load the stored run `name`, using `at` as the timestamp for subsequent acknowledgements."""
        self.store = store
        self.name = name
        self.at = at
        metadata = store.finished[name]
        self.options = BatchOptions(
            **{**metadata["options"], "stages": tuple(metadata["options"]["stages"])}
        )
        self.route = Route(**metadata["route"])

    @classmethod
    def start(
        cls, store: Store, at: datetime, options: BatchOptions, route: Route
    ) -> "BatchRun":
        """Start a run, or reopen the existing run for the same timestamp and batch."""
        name = f"{_STEP_PREFIX}{RunContext(at).id}-{options.batch_id or 'all'}"
        if name not in store.finished:
            if incomplete_runs := [
                run for run in _list_runs(store) if f"{run}/done" not in store.finished
            ]:
                raise RuntimeError(
                    f"Resume {incomplete_runs[-1]} first: a new run would send its commands again."
                )
            with store.step(name) as step:
                step.notes.update(options=asdict(options), route=asdict(route))
        run = cls(store, name, at)
        if (run.options, run.route) != (options, route):
            raise ValueError(
                f"{name} was begun with other settings; give this run a time of its own."
            )
        return run

    @classmethod
    def resume(cls, store: Store, at: datetime) -> "BatchRun":
        """Reopen the latest run with its stored settings."""
        if not _list_runs(store):
            raise LookupError(f"{store.root} holds no reprocessing run.")
        return cls(store, _list_runs(store)[-1], at)

    def complete(self) -> None:
        """Run all remaining steps."""
        if f"{self.name}/done" in self.store.finished:
            return
        durations = {}
        for action in (action for action in RUN_ORDER if action in self.options.stages):
            start_time = time.monotonic()
            if action == REFRESH_OVERRIDES:
                self._refresh_overrides()
            else:
                self.send(STAGES[action])
                self.acknowledge(STAGES[action])
            durations[action] = round(time.monotonic() - start_time, 3)
            log.info("%s: stage %s took %.1f s", self.name, action, durations[action])
        with self.store.step(f"{self.name}/done") as step:
            step.notes["seconds"] = durations
        log.info("%s took %.1f s", self.name, sum(durations.values()))

    def send(self, stage: Stage) -> None:
        """Write a stage's commands to the outbox and record the worklist snapshot they were built from."""
        if self._step(stage, "send") not in self.store.finished:
            with self.store.step(self._step(stage, "send")) as step:
                snapshot = self.store.snapshot(WORKLIST)
                commands_df = build_stage_commands(
                    snapshot.rows, stage, self.options, self.route, self._slices
                )
                outbox.send(step, commands_df, self.route)
                step.notes["parts"] = snapshot.parts

    def acknowledge(self, stage: Stage) -> None:
        """Acknowledge the rows a stage has sent, rewriting only the affected files.

        Rows that were added after the stage read the worklist stay pending.
        """

        def get_acknowledged_rows(df: DataFrame) -> DataFrame:
            return self._after(stage, df.filter(self.options.in_scope())).filter(
                "acknowledged"
            )

        if self._step(stage, "acknowledge") not in self.store.finished:
            with self.store.step(self._step(stage, "acknowledge")) as step:
                affected_files = self.store.files_holding(
                    self._worklist_before(stage), get_acknowledged_rows
                )
                step.replace(
                    affected_files,
                    self._after(stage, affected_files.rows).drop("acknowledged"),
                )

    def commands(self) -> DataFrame:
        """Return the outbox rows written by this run."""
        return self.store[outbox.OUTBOX_TABLE].filter(
            F.col("dispatch").startswith(f"{self.name}/")
        )

    def summary(self) -> DataFrame:
        """Count sent commands, acknowledged rows and pending rows per batch and stage."""
        stages = [STAGES[action] for action in self.options.stages if action in STAGES]
        sent_df = self.commands().select(
            "batch_id", "action", "destination", F.lit(True).alias("is_command")
        )
        return (
            union_all(self._outcomes(stage) for stage in stages)
            .unionByName(sent_df, allowMissingColumns=True)
            .groupBy("batch_id", "action", "destination")
            .agg(
                F.count_if("is_command").alias("commands"),
                F.count_if("acknowledged").alias("acknowledged"),
                F.count_if("still_pending").alias("still_pending"),
            )
        )

    def _outcomes(self, stage: Stage) -> DataFrame:
        in_scope_df = self._worklist_before(stage).rows.filter(self.options.in_scope())
        return self._after(stage, in_scope_df).select(
            "batch_id",
            F.lit(stage.action).alias("action"),
            F.lit(self.route.destination(stage.bulk)).alias("destination"),
            "acknowledged",
            F.col(stage.flag).alias("still_pending"),
        )

    @cached_property
    def _slices(self) -> list[Column]:
        return get_work_id_slices(self.store[WORKLIST], self.options)

    def _after(self, stage: Stage, df: DataFrame) -> DataFrame:
        sent_df = select_rows(
            self._worklist_before(stage).rows, stage, self.options, self._slices
        )
        return acknowledge(df, sent_df, stage, self.options, self.at)

    def _refresh_overrides(self) -> None:
        to_adjudicate_df = select_rows(
            self.store[WORKLIST], ADJUDICATE, self.options, self._slices
        )
        refresh_overrides(
            self.store,
            f"{self.name}/{REFRESH_OVERRIDES}",
            to_adjudicate_df,
            RunContext(self.at, self.route.user),
        )

    def _worklist_before(self, stage: Stage) -> Snapshot:
        return self.store.snapshot(
            WORKLIST, self.store.finished[self._step(stage, "send")]["parts"]
        )

    def _step(self, stage: Stage, phase: str) -> str:
        return f"{self.name}/{stage.action}/{phase}"


def _list_runs(store: Store) -> list[str]:
    return [
        name
        for name, metadata in store.finished.items()
        if name.startswith(_STEP_PREFIX) and "options" in metadata
    ]
