"""Resume interrupted jobs, regardless of the run time passed to the restart."""

from collections.abc import Callable
from datetime import datetime

from claimloom.plans.run import RunContext
from claimloom.sources.store import Store


def run_or_resume(
    store: Store,
    job: str,
    run: RunContext,
    settings: dict,
    run_steps: Callable[[RunContext, dict], bool],
) -> RunContext:
    """Run or resume a job, and return the context of the last run executed.

    Each run records its time, user and `settings` before it starts. `run_steps` executes the remaining steps and
    returns whether the run is complete. An incomplete run from the same day is resumed instead of starting the new
    run, which would duplicate its rows. An incomplete run from an earlier day is resumed before the new run.
    """
    incomplete_runs = [
        (
            RunContext(datetime.fromisoformat(notes["at"]), notes["user"]),
            notes["settings"],
        )
        for step_name, notes in store.finished.items()
        if notes.get("job") == job and f"{step_name}/done" not in store.finished
    ]
    is_restart = any(
        previous_run.at.date() == run.at.date() for previous_run, _ in incomplete_runs
    )
    for current_run, run_settings in (
        incomplete_runs if is_restart else [*incomplete_runs, (run, settings)]
    ):
        step_name = f"{job}/{current_run.id}"
        _record_step_notes(
            store,
            step_name,
            job=job,
            at=current_run.at.isoformat(),
            user=current_run.user,
            settings=run_settings,
        )
        if run_steps(current_run, run_settings):
            _record_step_notes(store, f"{step_name}/done")
    return current_run


def _record_step_notes(store: Store, step_name: str, **notes) -> None:
    if step_name not in store.finished:
        with store.step(step_name) as step:
            step.notes.update(notes)
