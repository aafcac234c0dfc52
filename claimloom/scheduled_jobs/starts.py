"""Count the job starts that recurring schedules will trigger in a given month.

Individual starts are never materialized. A schedule's starts per hour are computed arithmetically, and its run
days are stored in a bitmask that is exploded only after the schedules have been aggregated per server.
"""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.functions.clock import DAY, HOUR, duration, timestamp
from claimloom.functions.numbers import floor_div
from claimloom.functions.packed import seconds_of_day
from claimloom.functions.text import map_values
from claimloom.scheduled_jobs.runs import SERVER_ID_COLUMN

DAILY, WEEKLY, MONTHLY = 4, 8, 16
# Seconds per intraday repeat unit, keyed by `freq_subday_type`.
SUBDAY_SECONDS = {2: 1, 4: 60, 8: 3600}
_SECONDS_PER_DAY = 86_400


def count_planned_starts(jobs: DataFrame, month: date) -> DataFrame:
    """Count the `starts` and distinct `jobs` triggered by enabled schedules, per server and hour of `month`."""
    hourly_starts = _count_starts_by_hour(jobs, month)
    start_counts = hourly_starts.select(
        SERVER_ID_COLUMN, "hour", "days", "starts", F.lit(0).alias("jobs")
    )
    # OR the day masks so that a job with several schedules counts once per hour on each day any of them fires.
    job_counts = (
        hourly_starts.groupBy(SERVER_ID_COLUMN, "job_id", "hour")
        .agg(F.bit_or("days").alias("days"))
        .select(
            SERVER_ID_COLUMN,
            "hour",
            "days",
            F.lit(0).alias("starts"),
            F.lit(1).alias("jobs"),
        )
    )
    aggregations = (F.sum("starts").alias("starts"), F.sum("jobs").alias("jobs"))
    hour_start = timestamp(datetime(month.year, month.month, 1)) + duration(
        F.col("day") * DAY + F.col("hour") * HOUR
    )
    return (
        start_counts.unionByName(job_counts)
        .groupBy(SERVER_ID_COLUMN, "hour", "days")
        .agg(*aggregations)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.bit_get("days", "day") == 1)
        .groupBy(SERVER_ID_COLUMN, hour_start.alias("hour_start"))
        .agg(*aggregations)
    )


def _count_starts_by_hour(jobs: DataFrame, month: date) -> DataFrame:
    schedule = F.col("schedule")
    first_start = F.col("first")
    period = F.col("period")
    repeat_seconds = map_values(
        schedule["freq_subday_type"], SUBDAY_SECONDS
    ) * schedule["freq_subday_interval"].cast("bigint")

    def count_starts_before(hour: Column) -> Column:
        return F.greatest(
            floor_div(hour * 3600 - 1 - first_start, period) + 1, F.lit(0)
        )

    return (
        jobs.filter(F.col("enabled") == 1)
        .select("job_id", SERVER_ID_COLUMN, F.explode("schedules").alias("schedule"))
        .filter((schedule["enabled"] == 1) & (schedule["freq_interval"] >= 1))
        .select(
            "job_id",
            SERVER_ID_COLUMN,
            _build_schedule_day_mask(
                schedule["freq_type"], schedule["freq_interval"], month
            ).alias("days"),
            seconds_of_day(schedule["active_start_time"]).alias("first"),
            F.when(repeat_seconds > 0, repeat_seconds)
            .otherwise(_SECONDS_PER_DAY)
            .alias("period"),
        )
        .filter((F.col("days") != 0) & first_start.isNotNull())
        .withColumn(
            "hour", F.explode(F.sequence(floor_div(first_start, 3600), F.lit(23)))
        )
        .withColumn(
            "starts",
            count_starts_before(F.col("hour") + 1) - count_starts_before(F.col("hour")),
        )
        .filter(F.col("starts") > 0)
    )


def _build_schedule_day_mask(
    frequency: Column, interval: Column, month: date
) -> Column:
    """Build a bitmask of the days on which the schedule fires, where bit 0 is the first of the month."""
    first_weekday, num_days = monthrange(month.year, month.month)
    daily_masks = F.array(
        *(
            F.lit(_to_bitmask(range(0, num_days, step)))
            for step in range(1, num_days + 1)
        )
    )
    # Bit 0 of a weekly interval is Sunday, whereas Python's week starts on Monday.
    weekday_masks = [
        _to_bitmask(range((bit - 1 - first_weekday) % 7, num_days, 7))
        for bit in range(7)
    ]
    return (
        F.when(
            frequency == DAILY,
            F.get(daily_masks, F.least(interval, F.lit(num_days)) - 1),
        )
        .when(
            frequency == WEEKLY,
            sum(
                F.bit_get(interval, F.lit(bit)) * mask
                for bit, mask in enumerate(weekday_masks)
            ),
        )
        .when(
            (frequency == MONTHLY) & (interval <= num_days),
            F.call_function("shiftleft", F.lit(1), interval - 1),
        )
    )


def _to_bitmask(days: Iterable[int]) -> int:
    return sum(1 << day for day in days)
