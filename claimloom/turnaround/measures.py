"""Turnaround service level and pending claim inventory metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.business_time import business_days_between, week_start

# Service level: TARGET_PERCENT percent of claims adjudicated within TARGET_DAYS business days of receipt.
TARGET_PERCENT = 90
TARGET_DAYS = 10


def is_late(as_of_date: date) -> Column:
    """Return whether a claim's turnaround time, or its age on `as_of_date` if still pending, exceeds the target."""
    end_date = F.coalesce(F.col("adjudicated_date").cast("date"), F.lit(as_of_date))
    return business_days_between(F.col("received_date"), end_date) > TARGET_DAYS


def compute_weekly_service_level(claims: DataFrame, as_of_date: date) -> DataFrame:
    """Count on-time, late and undecided claims per receipt week and repriced network, and check the target.

    Claims with no received date, or with an adjudication date before it, are excluded.
    """
    received_date = F.col("received_date")
    adjudicated_date = F.col("adjudicated_date").cast("date")
    on_time_count = F.col("on_time")
    evaluated_count = F.nullif(F.col("on_time") + F.col("late"), F.lit(0))
    return (
        claims.filter(
            received_date.isNotNull()
            & (adjudicated_date.isNull() | (adjudicated_date >= received_date))
        )
        .withColumn("is_late", is_late(as_of_date))
        .groupBy(week_start(received_date).alias("week_start"), "repriced_network")
        .agg(
            F.count_if(~F.col("is_late") & adjudicated_date.isNotNull()).alias(
                "on_time"
            ),
            F.count_if("is_late").alias("late"),
            F.count_if(~F.col("is_late") & adjudicated_date.isNull()).alias(
                "undecided"
            ),
        )
        .withColumns(
            {
                "on_time_share": on_time_count / evaluated_count,
                "target_met": on_time_count * 100 >= evaluated_count * TARGET_PERCENT,
            }
        )
    )


def compute_daily_inventory(claims: DataFrame) -> DataFrame:
    """Count the claims received, adjudicated and still pending for every day from the first receipt to the last.

    Claims are first aggregated to one row per day, so the unpartitioned windows are bounded by the number of days.
    """
    received_date = F.col("received_date")
    adjudicated_date = F.col("adjudicated_date").cast("date")
    closed_date = F.when(
        adjudicated_date.isNotNull(), F.greatest(received_date, adjudicated_date)
    )
    day = F.col("day")
    inventory_events = F.array(
        F.struct(received_date.alias("day"), F.lit(True).alias("arrives")),
        F.struct(closed_date.alias("day"), F.lit(False).alias("arrives")),
    )
    daily_counts = (
        claims.filter(received_date.isNotNull())
        .select(F.inline(inventory_events))
        .filter(day.isNotNull())
        .groupBy("day")
        .agg(
            F.count_if("arrives").alias("received"),
            F.count_if(~F.col("arrives")).alias("adjudicated"),
        )
    )
    running_window = Window.orderBy("day")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    date_ranges = daily_counts.withColumns(
        {
            "waiting": F.sum(F.col("received") - F.col("adjudicated")).over(
                running_window
            ),
            "quiet_until": F.date_sub(F.lead("day").over(running_window), 1),
            "last_day": F.max(F.when(F.col("received") > 0, day)).over(
                unbounded_window
            ),
        }
    )
    # Forward-fill each active day's inventory across the following days with no activity.
    is_gap_day = F.col("calendar_day") > day
    return (
        date_ranges.filter(day <= F.col("last_day"))
        .withColumn(
            "calendar_day",
            F.explode(F.sequence(day, F.least("quiet_until", "last_day"))),
        )
        .withColumns(
            {
                column: F.when(is_gap_day, 0).otherwise(F.col(column))
                for column in ("received", "adjudicated")
            }
        )
        .select("calendar_day", "received", "adjudicated", "waiting")
    )
