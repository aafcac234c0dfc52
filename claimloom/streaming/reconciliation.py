"""Reconcile claims as they change. Each micro-batch uses the same plan as the daily job.

Only the latest version of a claim is processed. Duplicate and out-of-order older versions are ignored.
"""

from pyspark.sql import DataFrame

from claimloom.operators.changes import anti_join, semi_join
from claimloom.plans.lineage import materialize
from claimloom.plans.run import RunContext
from claimloom.reconciliation.assignments import filter_tables_by_claims
from claimloom.reconciliation.jobs import OVERRIDES_TABLE, repair_claims
from claimloom.reconciliation.plan import LINE_FINDING_COLUMNS, Reconciliation
from claimloom.reconciliation.rules import LineRules
from claimloom.sources.store import Step, Store
from claimloom.streaming.arrivals import get_latest_versions
from claimloom.streaming.runner import run_stream

FINDINGS_TABLE = "line_mismatch"


def detect_continuously(
    store: Store, claims: DataFrame, rules: LineRules, every: str | None = None
) -> DataFrame:
    """Maintain and return a table of mispriced result keys. An updated claim's findings replace its previous ones."""

    def detect_mismatches(step: Step, batch: DataFrame) -> None:
        batch = materialize(batch, "claims")
        plan = Reconciliation.of(
            filter_tables_by_claims(store, batch, store[OVERRIDES_TABLE], rules), rules
        )
        findings = plan.findings().select(*LINE_FINDING_COLUMNS)
        if FINDINGS_TABLE in store:
            affected_files = store.files_holding(
                store.snapshot(FINDINGS_TABLE),
                lambda df: semi_join(df, batch, ["claim_id"]),
            )
            step.replace(
                affected_files,
                anti_join(affected_files.rows, batch, ["claim_id"]).unionByName(
                    findings
                ),
            )
        else:
            step.append(FINDINGS_TABLE, findings)

    run_stream(
        store,
        FINDINGS_TABLE,
        _get_claim_updates(claims),
        detect_mismatches,
        "update",
        every,
    )
    return store[FINDINGS_TABLE]


def repair_continuously(
    store: Store, claims: DataFrame, run: RunContext, every: str | None = None
) -> DataFrame:
    """Merge the repairs for incoming claims into the override table, and return that table."""

    def repair_batch(step: Step, batch: DataFrame) -> None:
        repair_claims(step, materialize(batch, "claims"), run)

    run_stream(
        store,
        "override_repair",
        _get_claim_updates(claims),
        repair_batch,
        "update",
        every,
    )
    return store[OVERRIDES_TABLE]


def _get_claim_updates(claims: DataFrame) -> DataFrame:
    return get_latest_versions(claims, "claim_id", "modified_date")
