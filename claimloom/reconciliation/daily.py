"""Daily job that runs reconciliation, dispatches the findings for clearing and exports the daily report."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import timestamp
from claimloom.operators.ordering import sort_rows
from claimloom.plans.run import RunContext, start_of_day
from claimloom.reconciliation.jobs import WORKLIST_TABLE, reconcile
from claimloom.reconciliation.rules import Rules
from claimloom.sources.exports import write_csv
from claimloom.sources.restarts import run_or_resume
from claimloom.sources.store import Step, StepFailed, Store
from claimloom.worklists.drain import drain_worklist
from claimloom.worklists.routes import Route

log = logging.getLogger(__name__)

SUMMARY_TABLE = "mismatch_run_summary"


def get_report_name(run: RunContext) -> str:
    """Return the CSV export name for the run date."""
    return f"mismatch_report_{run.at:%Y%m%d}"


def get_todays_rows(worklist: DataFrame, run: RunContext) -> DataFrame:
    """Return the worklist rows created since the start of the run date, whether or not they are pending."""
    return worklist.filter(F.col("created_date") >= timestamp(start_of_day(run.at)))


def sort_newest_first(report: DataFrame) -> DataFrame:
    """Sort the report for delivery by `created_date` descending, then by `claim_id`."""
    return sort_rows(report, F.desc("created_date"), "claim_id")


def export_report(step: Step, report: DataFrame, run: RunContext) -> None:
    """Write the report as CSV, overwriting any earlier export for the same date."""
    write_csv(sort_newest_first(report), step.export_path(get_report_name(run)))


def summarize(report: DataFrame, run: RunContext) -> DataFrame:
    """Return a single-row summary for notifications, with the run time and the report's record count."""
    return report.agg(
        timestamp(run.at).alias("run_time"), F.count("*").alias("records")
    )


def run_daily_job(
    store: Store, rules: Rules, run: RunContext, route: Route, adjudicate: bool = False
) -> DataFrame:
    """Run the day's remaining steps and return the report.

    A reconciliation failure aborts the job. A dispatch failure only logs a warning: the rows stay pending and are
    reported as such. In both cases, restarting on the same day resumes this run instead of starting a new one.
    """

    def run_steps(active_run: RunContext, settings: dict) -> bool:
        reconcile(store, rules.with_settings(settings), active_run)
        dispatched = _try_dispatch(store, active_run, route, adjudicate)
        step_name = f"daily/{active_run.id}/{'report' if dispatched else 'report-before-dispatch'}"
        if step_name not in store.finished:
            with store.step(step_name) as step:
                report = get_todays_rows(store[WORKLIST_TABLE], active_run)
                export_report(step, report, active_run)
                step.append(
                    SUMMARY_TABLE,
                    summarize(report, active_run).withColumn(
                        "dispatched", F.lit(dispatched)
                    ),
                )
        return dispatched

    executed_run = run_or_resume(store, "daily", run, rules.settings, run_steps)
    return get_todays_rows(store[WORKLIST_TABLE], executed_run)


def _try_dispatch(
    store: Store, run: RunContext, route: Route, adjudicate: bool
) -> bool:
    try:
        drain_worklist(store, WORKLIST_TABLE, run, route, adjudicate)
    except StepFailed as exc:
        log.warning("The pending rows were not dispatched. %s", exc)
        return False
    return True
