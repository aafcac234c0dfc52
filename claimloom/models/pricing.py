"""Estimate a line's expected contract amount as its billed amount times a rate for its label and procedure code.

Rates are fitted by median polish on the log ratio of contract amount to billed amount. Medians make the
fit robust to the mispriced postings that the model is meant to detect.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import timestamp
from claimloom.operators.joins import join_lookup, join_skewed
from claimloom.payments.totals import aggregate_by_line
from claimloom.plans.lineage import materialize, materialize_measured
from claimloom.sources.tables import Tables

FACTORS = ("repriced_network", "procedure_code")
_POLISH_ITERATIONS = 2
# Shrink each category's effect toward zero, as if it had this many additional lines with no effect.
_PRIOR_LINES = 1.0


def estimate_postings(tables: Tables, train_before: datetime) -> DataFrame:
    """Return primary fee-for-service postings from `train_before` onward, with an `estimate` fitted on earlier ones."""
    postings = tables["result_amount"].filter(
        F.col("active")
        & (F.col("plan_iteration_index") == 1)
        & ~F.col("is_capitated")
        & (F.col("contract_amount") > 0)
    )
    is_training = F.col("created_date") < timestamp(train_before)
    lines = _get_billed_lines(tables)

    # Weight each line equally, regardless of how many times it was posted.
    amounts = aggregate_by_line(
        postings.filter(is_training),
        F.avg(F.log("contract_amount")).alias("log_amount"),
    )
    log_rate = F.col("log_amount") - F.log("billed_amount")
    line_rates = amounts.join(lines, "claim_procedure_id").select(
        *FACTORS, log_rate.alias("log_rate")
    )
    median = F.zeroifnull(F.percentile_approx("log_rate", 0.5))
    training_df, metrics = materialize_measured(line_rates, "line-rates", median=median)
    effects = _fit_median_polish(training_df, metrics["median"])

    holdout_postings = postings.filter(~is_training)
    scoring_df = join_skewed(
        holdout_postings,
        lines,
        ["claim_procedure_id"],
        spread_by="adjudication_result_amount_id",
    )
    predictions = _with_fitted_values(scoring_df, metrics["median"], effects)
    return predictions.withColumn(
        "estimate", F.col("billed_amount").cast("double") * F.exp("fit")
    )


def _get_billed_lines(tables: Tables) -> DataFrame:
    lines = tables["claim_line"].filter(F.col("billed_amount") > 0)
    labels = tables["claim"].select("claim_id", "repriced_network")
    # Wrap each factor in a struct so that joins are null-safe and null is treated as its own category.
    categories = [F.struct(factor).alias(factor) for factor in FACTORS]
    labelled_lines = join_skewed(
        lines, labels, ["claim_id"], "left", spread_by="claim_procedure_id"
    )
    return labelled_lines.select("claim_procedure_id", "billed_amount", *categories)


def _fit_median_polish(
    training_df: DataFrame, intercept: float
) -> dict[str, DataFrame]:
    """Fit each factor's effects in turn as the median residuals after accounting for the other factors."""
    effects: dict[str, DataFrame] = {}
    n_lines = F.count("*")
    effect = (
        F.percentile_approx(F.col("log_rate") - F.col("fit"), 0.5, accuracy=1000)
        * n_lines
        / (n_lines + _PRIOR_LINES)
    )
    for factor in FACTORS * _POLISH_ITERATIONS:
        other_effects = {
            name: effect_df for name, effect_df in effects.items() if name != factor
        }
        fitted = _with_fitted_values(training_df, intercept, other_effects)
        effects[factor] = materialize(
            fitted.groupBy(factor).agg(effect.alias("effect")), "effects"
        )
    return effects


def _with_fitted_values(
    df: DataFrame, intercept: float, effects: dict[str, DataFrame]
) -> DataFrame:
    df = df.withColumn("fit", F.lit(intercept))
    for factor, effect_df in effects.items():
        joined = join_lookup(df, effect_df, factor, "left")
        df = joined.withColumn("fit", F.col("fit") + F.zeroifnull("effect")).drop(
            "effect"
        )
    return df
