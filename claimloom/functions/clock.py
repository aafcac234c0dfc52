"""Arithmetic on timezone-naive (`timestamp_ntz`) timestamps.

Spark's `date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These functions use integer microseconds instead.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


def timestamp(dt: datetime) -> Column:
    """Create a `timestamp_ntz` literal."""
    return F.lit(dt.isoformat(sep=" ")).cast("timestamp_ntz")


def duration(micros: Column | int) -> Column:
    """Convert microseconds to an interval."""
    return F.expr("INTERVAL 1 MICROSECOND") * micros


def micros_between(start: Column, stop: Column) -> Column:
    """Return the microseconds from `start` to `stop` as an integer."""
    return F.call_function("div", stop - start, duration(1))


def seconds_between(start: Column, stop: Column) -> Column:
    """Return the seconds from `start` to `stop`, including the fractional part."""
    return micros_between(start, stop) / SECOND


def epoch_micros(ts: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return micros_between(timestamp(_EPOCH), ts)


def floor_time(ts: Column, bucket_micros: Column | int) -> Column:
    """Round `ts` down to the start of its time bucket of `bucket_micros` microseconds."""
    return ts - duration(F.pmod(epoch_micros(ts), F.lit(bucket_micros)))


def format_timestamp(ts: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return F.substring_index(ts.cast("string"), ".", 1)


def total_seconds(micros: Column) -> Column:
    """Sum microseconds as exact decimals to avoid bigint overflow, and return the total in seconds."""
    return F.sum(micros.cast("decimal(28,0)")).cast("double") / SECOND
