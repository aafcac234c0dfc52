"""Restartable reconciliation steps that update the stored worklist and override tables."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimloom.operators.changes import semi_join
from claimloom.plans.run import RunContext
from claimloom.reconciliation.assignments import filter_tables_by_claims
from claimloom.reconciliation.plan import Reconciliation
from claimloom.reconciliation.rules import RepairRules, Rules
from claimloom.sources.restarts import run_or_resume
from claimloom.sources.store import Snapshot, Step, Store

WORKLIST_TABLE = "mismatch_worklist"
OVERRIDES_TABLE = "result_override"


def reconcile(
    store: Store, rules: Rules, run: RunContext, atomic: bool = False
) -> dict[str, int]:
    """Log the findings, repair the overrides and return the `tracked`, `inserted` and `updated` row counts.

    By default, tracking is committed separately so that findings reach the worklist even if the repair
    fails. With `atomic`, both are committed in a single all-or-nothing step. An incomplete run from earlier
    in the day is resumed instead of starting a new one.
    """
    job_name = f"reconcile/{rules.name}"
    action_groups = [("track", "repair")] if atomic else [("track",), ("repair",)]

    def get_steps(active_run: RunContext) -> dict[str, tuple[str, ...]]:
        return {
            f"{job_name}/{active_run.id}/{'-and-'.join(actions)}": actions
            for actions in action_groups
        }

    def run_steps(active_run: RunContext, settings: dict) -> bool:
        overrides = store.snapshot(OVERRIDES_TABLE)
        active_rules = rules.with_settings(settings)
        plan = None
        for step_name, actions in get_steps(active_run).items():
            if step_name in store.finished:
                continue
            with store.step(step_name) as step:
                plan = plan or _build_plan(
                    store, store["claim"], overrides, active_rules
                )
                if "track" in actions:
                    step.notes["tracked"] = step.append(
                        WORKLIST_TABLE, plan.worklist_rows(active_run)
                    ).count
                if "repair" in actions:
                    _write_repairs(step, overrides, plan, active_run)
        return True

    executed_run = run_or_resume(store, job_name, run, rules.settings, run_steps)
    return {
        metric: row_count
        for step_name in get_steps(executed_run)
        for metric, row_count in store.finished[step_name].items()
    }


def repair_claims(step: Step, claims: DataFrame, run: RunContext) -> None:
    """Repair the overrides of the given claims, regardless of age or result codes, without logging findings."""
    overrides = step.store.snapshot(OVERRIDES_TABLE)
    _write_repairs(
        step, overrides, _build_plan(step.store, claims, overrides, RepairRules()), run
    )


def refresh_overrides(
    store: Store, step_name: str, claim_ids: DataFrame, run: RunContext
) -> None:
    """Repair the overrides of the given claims before adjudication, unless step `step_name` has already finished."""
    if step_name not in store.finished:
        with store.step(step_name) as step:
            claims = store["claim"].join(
                claim_ids.select("claim_id").distinct(), "claim_id", "left_semi"
            )
            repair_claims(step, claims, run)


def _build_plan(
    store: Store, claims: DataFrame, overrides: Snapshot, rules: Rules
) -> Reconciliation:
    return Reconciliation.of(
        filter_tables_by_claims(store, claims, overrides.rows, rules), rules
    ).materialized()


def _write_repairs(
    step: Step, overrides: Snapshot, plan: Reconciliation, run: RunContext
) -> None:
    """Upsert the repaired overrides, rewriting only the files that contain a suspect result key."""
    step.rely_on(overrides)
    affected_files = step.store.files_holding(
        overrides, lambda df: semi_join(df, plan.suspects, ["result_key_id"])
    )
    observation = Observation()
    repaired_df = plan.repaired(affected_files.rows, run)
    observed_df = repaired_df.observe(
        observation,
        F.count_if("inserted").alias("inserted"),
        F.count_if("updated").alias("updated"),
    )
    step.replace(affected_files, observed_df.drop("inserted", "updated"))
    step.notes.update(observation.get)
