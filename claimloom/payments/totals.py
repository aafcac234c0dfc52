"""Aggregations over the amount table.

Postings are pre-aggregated per line before joining to lines, and per claim before joining to claims. This keeps
every join close to one-to-one, regardless of the number of postings per line or lines per claim.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import sum_money, sum_money_columns
from claimloom.operators.grouping import aggregate_by
from claimloom.operators.joins import prefilter_by_keys
from claimloom.plans.lineage import materialize

POSTED_AMOUNTS = ("contract_amount", "total_member_responsibility", "net_payment")


def aggregate_by_line(
    postings: DataFrame, *aggregates: Column, also_by: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregate postings per claim line, with a sort-merge hint for the subsequent join to the lines.

    Spark underestimates the size of a narrow projection of the amount table because the pruned columns are
    mostly null. Without the hint it would broadcast millions of rows.
    """
    return aggregate_by(
        postings, "claim_procedure_id", *aggregates, also_by=also_by
    ).hint("merge")


def prefilter_postings(amounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Prefilter postings to those on the materialized `lines`. The result may include false positives.

    When `lines` is small, this avoids aggregating the entire amount table.
    """
    return prefilter_by_keys(amounts, lines, "claim_procedure_id")


def compute_line_payments(
    amounts: DataFrame, columns: tuple[str, ...] = POSTED_AMOUNTS
) -> DataFrame:
    """Count and sum the active postings for each claim line, including reversals."""
    return aggregate_by_line(
        amounts.filter("active"),
        F.count("*").alias("postings"),
        *sum_money_columns(*columns),
    )


def claim_payments(lines: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return the line count, billed total, posting count and posted totals for each `claim_id` in `lines`."""
    return (
        lines.join(compute_line_payments(amounts), "claim_procedure_id", "left")
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("lines"),
            *sum_money_columns("billed_amount"),
            F.zeroifnull(F.sum("postings")).alias("postings"),
            *sum_money_columns(*POSTED_AMOUNTS),
        )
    )


def compute_statement_totals(
    claims: DataFrame, lines: DataFrame, amounts: DataFrame
) -> DataFrame:
    """Return `claim_payments` for every claim, filling in zeros for claims without lines."""
    totals = claim_payments(lines, amounts)
    zero_filled_cols = {
        column: F.zeroifnull(column)
        for column in totals.columns
        if column != "claim_id"
    }
    return (
        claims.select("claim_id", "claim_ud")
        .join(totals, "claim_id", "left")
        .withColumns(zero_filled_cols)
    )


def compute_monthly_rollup(
    claims: DataFrame, lines: DataFrame, amounts: DataFrame
) -> DataFrame:
    """Roll up active postings by month, repriced network and capitation. `depth` counts a row's grouping columns."""
    aggregates = [
        F.sum("postings").alias("postings"),
        *sum_money_columns("contract_amount", "net_payment"),
    ]
    postings = amounts.filter("active").withColumns(
        {
            "posting_month": F.trunc(F.col("created_date").cast("date"), "month"),
            "postings": F.lit(1),
        }
    )
    posting_dimensions = ("posting_month", "is_capitated")
    line_totals = aggregate_by_line(postings, *aggregates, also_by=posting_dimensions)
    claim_totals = (
        line_totals.join(lines, "claim_procedure_id", "left")
        .groupBy("claim_id", *posting_dimensions)
        .agg(*aggregates)
    )
    rollup_dimensions = ("posting_month", "repriced_network", "is_capitated")
    network_totals = (
        claim_totals.join(claims, "claim_id", "left")
        .groupBy(*rollup_dimensions)
        .agg(*aggregates)
    )
    depth = (len(rollup_dimensions) - F.bit_count(F.grouping_id())).alias("depth")
    return (
        network_totals.rollup(*rollup_dimensions)
        .agg(depth, *aggregates)
        .select("depth", *network_totals.columns)
    )


def find_unbalanced_reversals(lines: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return negated lines with a nonzero `balance`, along with their `paid` and `reversed` totals."""
    payment = F.col("net_payment")
    negated_lines = materialize(
        lines.filter("is_negated").select("claim_procedure_id", "claim_id"), "negated"
    )
    line_totals = aggregate_by_line(
        prefilter_postings(amounts, negated_lines).filter("active"),
        sum_money(F.when(payment > 0, payment)).alias("paid"),
        sum_money(F.when(payment < 0, payment)).alias("reversed"),
        sum_money(payment).alias("balance"),
    )
    return negated_lines.join(line_totals, "claim_procedure_id").filter(
        F.col("balance") != 0
    )


def compute_family_totals(
    families: DataFrame, lines: DataFrame, amounts: DataFrame
) -> DataFrame:
    """Return the claim count, paid claim count and net payment per claim family, keyed by its lowest claim ID."""
    return (
        families.join(claim_payments(lines, amounts), "claim_id", "left")
        .groupBy("family")
        .agg(
            F.min("claim_id").alias("family_id"),
            F.count("*").alias("claims"),
            F.count_if(F.col("net_payment") > 0).alias("paid_claims"),
            *sum_money_columns("net_payment"),
        )
        .drop("family")
    )
