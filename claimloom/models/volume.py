"""Forecast hourly non-batch command volume from a day-of-week level and an intraday profile."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimloom.functions.business_time import is_weekday
from claimloom.functions.clock import HOUR, duration, floor_time, timestamp
from claimloom.journal.commands import QUEUED


def count_hourly_commands(
    events: DataFrame, start: datetime, stop: datetime
) -> DataFrame:
    """Return every `hour_start` in [`start`, `stop`) with the `actual` number of non-batch commands queued in it."""
    ts = F.col("ts")
    hourly_counts = (
        events.filter((F.col("delta") == QUEUED) & F.col("batch_id").isNull())
        .filter((ts >= timestamp(start)) & (ts < timestamp(stop)))
        .groupBy(floor_time(ts, HOUR).alias("hour_start"))
        .agg(F.count_distinct("command_id").alias("actual"))
    )
    hour_offsets = events.sparkSession.range(
        int((stop - start).total_seconds()) // 3600, numPartitions=1
    )
    calendar = hour_offsets.select(
        (timestamp(start) + duration(F.col("id") * HOUR)).alias("hour_start")
    )
    return calendar.join(hourly_counts, "hour_start", "left").fillna(0)


def with_forecast(hourly_counts: DataFrame, forecast_from: datetime) -> DataFrame:
    """Return `count_hourly_commands` rows from `forecast_from` onward, with a `forecast` based only on earlier hours.

    The level is the median daily total for that day of the week, so past outages and spikes do not carry over.
    Weekdays and weekends have separate profiles. Days before the journal starts are treated as missing rather
    than as zero volume. The windows contain only one row per calendar hour.
    """
    hour = F.col("hour_start")
    day = F.col("hour_start").cast("date")
    is_training = hour < timestamp(forecast_from)
    first_active_day = F.min(F.when(is_training & (F.col("actual") > 0), day)).over(
        Window.partitionBy(is_weekday(day))
    )
    observed_count = F.col("known")
    hourly_share = F.try_divide(
        F.sum(observed_count).over(Window.partitionBy(is_weekday(day), F.hour(hour))),
        F.sum(observed_count).over(Window.partitionBy(is_weekday(day))),
    )
    return (
        hourly_counts.withColumn(
            "known", F.when(is_training & (day >= first_active_day), F.col("actual"))
        )
        .withColumn("share", hourly_share)
        .withColumn(
            "day_total",
            F.sum(observed_count).over(Window.partitionBy(is_weekday(day), day)),
        )
        .withColumn(
            "level",
            F.median("day_total").over(
                Window.partitionBy(is_weekday(day), F.weekday(day))
            ),
        )
        .filter(~is_training)
        .select(
            "hour_start",
            "actual",
            F.zeroifnull(F.col("level") * F.col("share")).alias("forecast"),
        )
    )
