"""Business day and business hour calculations, Monday to Friday. Holidays are not taken into account.

Each measure is the difference of two cumulative totals since a reference Monday, so it takes constant time
regardless of the length of the interval.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.clock import DAY, HOUR, epoch_micros
from claimloom.functions.numbers import floor_div

OPENING_HOUR = 7
CLOSING_HOUR = 17

_REFERENCE_MONDAY = date(1970, 1, 5)


def is_weekday(day: Column) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return F.weekday(day) < 5


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def business_days_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays from `start_date` (exclusive) to `end_date` (inclusive)."""
    return _weekdays_before(F.date_add(end_date, 1)) - _weekdays_before(
        F.date_add(start_date, 1)
    )


def in_business_hours(ts: Column) -> Column:
    """Check whether `ts` is within business hours, from opening (inclusive) to closing (exclusive)."""
    return is_weekday(ts.cast("date")) & F.hour(ts).between(
        OPENING_HOUR, CLOSING_HOUR - 1
    )


def business_micros_between(start: Column, stop: Column) -> Column:
    """Return the microseconds from `start` to `stop` that fall within business hours."""
    return _business_micros_before(stop) - _business_micros_before(start)


def _weekdays_before(day: Column) -> Column:
    weeks = floor_div(F.datediff(day, F.lit(_REFERENCE_MONDAY)), 7)
    return weeks * 5 + F.least(F.weekday(day), F.lit(5))


def _business_micros_before(ts: Column) -> Column:
    day = ts.cast("date")
    workday_micros = (CLOSING_HOUR - OPENING_HOUR) * HOUR
    micros_since_opening = F.pmod(epoch_micros(ts), F.lit(DAY)) - OPENING_HOUR * HOUR
    partial_day_micros = F.least(
        F.greatest(micros_since_opening, F.lit(0)), F.lit(workday_micros)
    )
    return _weekdays_before(day) * workday_micros + F.when(
        is_weekday(day), partial_day_micros
    ).otherwise(0)
