"""Post corrections that zero out negated claim lines with incomplete reversals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import sum_money_columns
from claimloom.payments.totals import aggregate_by_line, prefilter_postings
from claimloom.plans.lineage import materialize
from claimloom.plans.run import RunContext
from claimloom.sources.schemas import MONEY
from claimloom.sources.store import Store
from claimloom.uploads.loading import Target

QUARANTINE_TABLE = "oversized_correction"
BALANCED_MEASURES = (
    "contract_amount",
    "copay_amount",
    "deductible_amount",
    "coinsurance_amount",
    "total_member_responsibility",
    "net_payment",
)

_BALANCE_KEYS = ["claim_procedure_id", "plan_iteration_index"]


def post_corrections(store: Store, run: RunContext) -> DataFrame:
    """Append and return an offsetting posting for each negated line and plan iteration with a nonzero balance.

    Corrections that overflow the amount table's decimal type are quarantined in `oversized_correction`. The step is
    committed only if the corrected lines balance as written, so a rerun has nothing to post.
    """
    target = Target.result_amounts(run)
    with store.step(store.fresh_name("balance-negated-lines")) as step:
        amounts = step.read_exclusively(target.table)
        negated_lines = materialize(
            store["claim_line"].filter("is_negated").select("claim_procedure_id"),
            "negated",
        )
        corrections = materialize(_corrections(amounts, negated_lines), "corrections")
        fits_money_type = F.forall(
            F.array(*BALANCED_MEASURES),
            lambda amount: amount.try_cast(MONEY).isNotNull(),
        )
        posted = target.append(
            step,
            corrections.filter(fits_money_type).withColumn("active", F.lit(True)),
            _BALANCE_KEYS,
        )
        unbalanced_lines = _corrections(
            amounts.unionByName(posted.rows), corrections
        ).join(posted.rows, _BALANCE_KEYS, "left_semi")
        if not unbalanced_lines.isEmpty():
            raise ValueError("a corrected line does not balance")
        step.notes.update(
            posted=posted.count,
            set_aside=step.rewrite(
                QUARANTINE_TABLE, corrections.filter(~fits_money_type)
            ).count,
        )
    audit_cols = (
        "created_user_name",
        "created_date",
        "modified_user_name",
        "modified_date",
    )
    return posted.rows.select(
        target.key, *_BALANCE_KEYS, *BALANCED_MEASURES, "active", *audit_cols
    )


def _corrections(amounts: DataFrame, lines: DataFrame) -> DataFrame:
    active_postings = prefilter_postings(amounts, lines).filter("active")
    return (
        aggregate_by_line(
            active_postings,
            *sum_money_columns(*BALANCED_MEASURES),
            also_by=("plan_iteration_index",)
        )
        .filter(F.exists(F.array(*BALANCED_MEASURES), lambda amount: amount != 0))
        .join(lines, "claim_procedure_id", "left_semi")
        .select(
            *_BALANCE_KEYS,
            *((-F.col(measure)).alias(measure) for measure in BALANCED_MEASURES)
        )
    )
