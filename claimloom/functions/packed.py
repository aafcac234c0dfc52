"""Dates and times packed into integers: 20240102 is 2024-01-02, and 500 is 00:05:00."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.numbers import floor_div


def seconds_of_day(packed: Column) -> Column:
    """Convert a packed HHmmss time to seconds since midnight, or null if it is invalid."""
    hours = floor_div(packed, 10_000)
    minutes = floor_div(packed, 100) % 100
    seconds = packed % 100
    is_valid = packed.between(0, 235_959) & (minutes < 60) & (seconds < 60)
    return F.when(is_valid, hours * 3600 + minutes * 60 + seconds)


def format_packed_time(packed: Column) -> Column:
    """Format a packed time as HH:mm:ss, or return null if it is invalid."""
    digits = F.lpad(packed.cast("string"), 6, "0")
    formatted = F.concat_ws(
        ":", digits.substr(1, 2), digits.substr(3, 2), digits.substr(5, 2)
    )
    return F.when(seconds_of_day(packed).isNotNull(), formatted)


def format_packed_date(packed: Column) -> Column:
    """Format a packed date as yyyy-MM-dd, or return null if it is not a valid eight-digit date."""
    digits = packed.cast("string")
    formatted = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(
        packed.between(10_000_000, 99_999_999) & formatted.try_cast("date").isNotNull(),
        formatted,
    )


def format_run_time(packed_date: Column, packed_time: Column) -> Column:
    """Format a job's run timestamp. Return 'Never' for date 0; otherwise a missing or invalid part gives null."""
    formatted = F.concat(
        format_packed_date(packed_date), F.lit(" "), format_packed_time(packed_time)
    )
    return F.when(packed_date == 0, "Never").otherwise(formatted)
