"""Worklist reports on recurring claims, backlog aging and batch progress."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.text import map_values
from claimloom.operators.ordering import with_streak_id
from claimloom.worklists.stages import explode_row_actions

# Claim statuses that require no further commands.
_SETTLED_STATES = {4: "closed", 15: "missing_information"}


def get_logged_days(worklist_df: DataFrame) -> DataFrame:
    """Return the `claim_id` and `logged_day` of each mismatch row with a non-null `created_date`."""
    dated_df = worklist_df.filter(F.col("created_date").isNotNull())
    return dated_df.select(
        "claim_id", F.col("created_date").cast("date").alias("logged_day")
    )


def find_streaks(worklist_df: DataFrame, min_days: int) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a claim was logged."""
    daily_counts_df = (
        get_logged_days(worklist_df)
        .groupBy("claim_id", "logged_day")
        .agg(F.count("*").alias("rows"))
    )
    return (
        with_streak_id(
            daily_counts_df, "streak", ["claim_id"], F.unix_date("logged_day")
        )
        .groupBy("claim_id", "streak")
        .agg(
            F.min("logged_day").alias("first_day"),
            F.max("logged_day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.sum("rows").alias("worklist_rows"),
        )
        .filter(F.col("days") >= min_days)
        .drop("streak")
    )


def summarize_pending_by_claim(
    worklist_df: DataFrame, claims_df: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the pending row count, age of the oldest pending row and state of each claim with pending rows."""
    status = F.col("adjudication_status_id")
    state = F.coalesce(
        map_values(status, _SETTLED_STATES),
        F.when(status.isNull(), "no_status").otherwise("open"),
    )
    return (
        worklist_df.filter("to_process")
        .groupBy("claim_id")
        .agg(
            F.count("*").alias("pending_rows"),
            F.min("created_date").alias("oldest_created"),
        )
        .withColumn(
            "age_days",
            F.datediff(F.lit(as_of_date), F.col("oldest_created").cast("date")),
        )
        .join(
            claims_df.select("claim_id", state.alias("claim_state")), "claim_id", "left"
        )
        .fillna({"claim_state": "unknown"})
    )


def estimate_claim_counts(worklist_df: DataFrame) -> DataFrame:
    """Return each day's row count and its approximate daily, rolling 7-day and cumulative distinct claim counts.

    The worklist is scanned once to build one HyperLogLog sketch per day, with a standard error of about 0.6%.
    The windows merge those sketches, so they process one row per calendar day regardless of worklist size.
    """
    daily_sketches_df = (
        get_logged_days(worklist_df)
        .groupBy("logged_day")
        .agg(
            F.count("*").alias("worklist_rows"),
            F.hll_sketch_agg("claim_id", 15).alias("sketch"),
        )
    )
    date_window = Window.orderBy(F.unix_date("logged_day"))

    def estimate_distinct_claims(start_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(start_offset, 0))
        )

    return daily_sketches_df.select(
        "logged_day",
        "worklist_rows",
        F.hll_sketch_estimate("sketch").alias("claims_day"),
        estimate_distinct_claims(-6).alias("claims_7d"),
        estimate_distinct_claims(Window.unboundedPreceding).alias("claims_to_date"),
    )


def summarize_batch_progress(worklist_df: DataFrame) -> DataFrame:
    """Count completed rows, pending rows and pending rows that no run can complete, per batch and action."""
    is_pending = F.col("is_pending")
    return (
        explode_row_actions(worklist_df)
        .groupBy("batch_id", "action")
        .agg(
            F.count_if(is_pending).alias("pending"),
            F.count("done_at").alias("done"),
            F.min("done_at").alias("first_done"),
            F.max("done_at").alias("last_done"),
            F.count_if(is_pending & F.col("claim_id").isNull()).alias("missing_id"),
            F.count_if(is_pending & ~F.col("is_guarded")).alias("unguarded"),
        )
    )
