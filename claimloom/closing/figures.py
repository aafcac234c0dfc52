"""Control totals for auditing how the daily jobs changed the tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import MONEY_TOTAL_TYPE, sum_money
from claimloom.operators.changes import union_all
from claimloom.payments.totals import compute_statement_totals
from claimloom.plans.run import RunContext
from claimloom.reconciliation.daily import get_todays_rows
from claimloom.reconciliation.plan import Reconciliation
from claimloom.reconciliation.rules import LineRules
from claimloom.sources.tables import Tables
from claimloom.worklists.stages import CLAIM_STAGES


def compute_control_totals(
    tables: Tables, run: RunContext, value_column: str
) -> DataFrame:
    """Return one row per control total, with its name in `figure` and its value in `value_column`."""
    amounts = tables["result_amount"]
    worklist = tables["mismatch_worklist"]
    row_count = F.count("*")
    payments = compute_statement_totals(tables["claim"], tables["claim_line"], amounts)
    table_metrics = [
        (amounts, {"amount_rows": row_count}),
        (tables["result_override"], {"override_rows": row_count}),
        (
            worklist,
            {
                "worklist_rows": row_count,
                "pending_mismatches": F.count_if("to_process"),
            },
        ),
        (get_todays_rows(worklist, run), {"logged_today": row_count}),
        (payments, {"net_payment": sum_money("net_payment")}),
        (
            Reconciliation.of(tables, LineRules.as_of(run.at)).findings(),
            {"mismatched_keys": row_count},
        ),
        (
            tables["batch_worklist"],
            {
                f"pending_{stage.action}": F.count_if(stage.flag)
                for stage in CLAIM_STAGES
            },
        ),
    ]
    return union_all(
        df.agg(
            *(expr.cast(MONEY_TOTAL_TYPE).alias(name) for name, expr in metrics.items())
        ).unpivot([], list(metrics), "figure", value_column)
        for df, metrics in table_metrics
    )
