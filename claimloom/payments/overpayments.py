"""Detect overpaid claims and issue refund requests without duplicating earlier ones."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import sum_money
from claimloom.operators.joins import join_skewed
from claimloom.payments.payees import with_payee
from claimloom.payments.totals import compute_line_payments
from claimloom.plans.lineage import materialize
from claimloom.plans.run import RunContext
from claimloom.sources.store import Store
from claimloom.sources.tables import Tables
from claimloom.worklists.replacements import resolve_final_claims

REQUESTS_TABLE = "overpayment_request"
MONEY_TYPE = "decimal(30,2)"
DAYS_TO_REPAY = 30

# Letter text for each overpayment category.
REASONS = {
    "unreversed_amount": "Service lines were voided, but their payment was not taken back in full.",
    "duplicate_amount": "The claim was replaced by a corrected claim, which was paid as well.",
    "above_billed_amount": "More was paid on service lines than was billed for them.",
}


def find_overpaid_claims(tables: Tables) -> DataFrame:
    """Return overpaid claims, with `overpaid_amount` split into the non-overlapping categories in `REASONS`.

    A replaced claim is a duplicate only if the final claim in its replacement chain is paid, so one payment is
    always retained. Replacement cycles have no final claim and are left for manual review.
    """
    balances = materialize(
        _compute_claim_balances(tables["claim_line"], tables["result_amount"]),
        "claim-balances",
    )
    is_paid = F.col("standing") > 0
    paid_claims = balances.filter(is_paid).select(
        F.col("claim_id").alias("replaced_by")
    )
    replacements = resolve_final_claims(tables["batch_worklist"]).select(
        "claim_id", F.col("final_claim_id").alias("replaced_by")
    )
    paid_replacements = join_skewed(
        replacements, paid_claims, ["replaced_by"], spread_by="claim_id"
    )

    is_duplicate = is_paid & F.col("replaced_by").isNotNull()
    category_amounts = {
        "unreversed_amount": F.col("unreversed"),
        "duplicate_amount": F.when(is_duplicate, F.col("standing")).otherwise(0),
        "above_billed_amount": F.when(is_duplicate, 0).otherwise(F.col("above_billed")),
    }
    overpaid_claims = (
        balances.join(paid_replacements, "claim_id", "left")
        .select(
            "claim_id",
            "replaced_by",
            *(
                amount.cast(MONEY_TYPE).alias(category)
                for category, amount in category_amounts.items()
            ),
        )
        .withColumn(
            "overpaid_amount",
            sum(F.col(category) for category in category_amounts).cast(MONEY_TYPE),
        )
        .filter(F.col("overpaid_amount") > 0)
    )
    return (
        tables["claim"]
        .select("claim_id", "claim_ud", "repriced_network")
        .join(overpaid_claims, "claim_id")
    )


def send_letters(store: Store, run: RunContext, min_amount: Decimal) -> DataFrame:
    """Write the run date's letters as JSON Lines, then record and return their refund requests.

    A letter covers only the amount not previously requested, and only if it is at least `min_amount`. Rerunning
    for the same date writes nothing.
    """
    run_date = run.at.date()
    step_name = f"overpayment-letters/{run_date}"
    if step_name not in store.finished:
        with store.step(step_name) as step:
            previous_requests = step.read_exclusively(
                REQUESTS_TABLE, f"claim_id bigint, amount_due {MONEY_TYPE}"
            )
            requests = step.append(
                REQUESTS_TABLE,
                _build_new_requests(
                    find_overpaid_claims(store), previous_requests, run_date, min_amount
                ),
            )
            letters = _build_letters(with_payee(requests.rows, store).drop("partner"))
            letters.write.json(
                step.export_path(f"overpayment_letters_{run_date:%Y%m%d}")
            )
            step.notes["letters"] = requests.count
    return store[REQUESTS_TABLE].filter(F.col("letter_date") == F.lit(run_date))


def _compute_claim_balances(lines: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sum per claim the unreversed payments on voided lines, payments on other lines, and their excess over billed."""
    paid = F.col("net_payment")
    is_voided = F.col("is_negated").eqNullSafe(True)
    excess = paid - F.when(F.col("billed_amount") < 0, 0).otherwise(
        F.col("billed_amount")
    )
    return (
        lines.join(compute_line_payments(amounts), "claim_procedure_id")
        .groupBy("claim_id")
        .agg(
            sum_money(F.when(is_voided & (paid > 0), paid)).alias("unreversed"),
            sum_money(F.when(~is_voided, paid)).alias("standing"),
            sum_money(F.when(~is_voided & (excess > 0), excess)).alias("above_billed"),
        )
    )


def _build_new_requests(
    overpaid_claims: DataFrame,
    previous_requests: DataFrame,
    run_date: date,
    min_amount: Decimal,
) -> DataFrame:
    requested_totals = previous_requests.groupBy("claim_id").agg(
        F.sum("amount_due").alias("asked")
    )
    return (
        overpaid_claims.join(requested_totals, "claim_id", "left")
        .withColumn(
            "amount_due",
            (F.col("overpaid_amount") - F.zeroifnull("asked")).cast(MONEY_TYPE),
        )
        .filter((F.col("amount_due") > 0) & (F.col("amount_due") >= min_amount))
        .select(
            F.format_string(f"OP-{run_date:%Y%m%d}-%d", "claim_id").alias("letter_id"),
            F.lit(run_date).alias("letter_date"),
            *overpaid_claims.columns,
            "amount_due",
            F.lit(run_date + timedelta(days=DAYS_TO_REPAY)).alias("due_date"),
        )
    )


def _build_letters(requests: DataFrame) -> DataFrame:
    reasons = [
        F.when(
            F.col(category) > 0,
            F.struct(
                F.col(category).alias("amount"), F.lit(explanation).alias("explanation")
            ),
        )
        for category, explanation in REASONS.items()
    ]
    message = F.format_string(
        "Our records show an overpayment on claim %s. Please return %s by %s, quoting %s.",
        F.coalesce("claim_ud", F.col("claim_id").cast("string")),
        F.format_number("amount_due", 2),
        F.col("due_date").cast("string"),
        "letter_id",
    )
    content_cols = {"reasons": F.array_compact(F.array(*reasons)), "message": message}
    return requests.withColumns(
        {"provider": F.col("provider").dropFields("tax_id"), **content_cols}
    ).drop(*REASONS)
