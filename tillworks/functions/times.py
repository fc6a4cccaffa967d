"""Arithmetic, formatting and parsing for TIMESTAMP_NTZ columns.

`date_trunc`, `date_format` and `unix_timestamp` convert through the session time zone and shift
timestamps that fall in a daylight saving gap. These expressions are independent of that time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, rpad, trunc, when

from tillworks.functions.columns import as_column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 24 * HOUR

# Timestamp format of the shop's services: six fractional digits, omitted if all are zero.
TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{6})?"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_FROM_YEAR_ONE_TO_EPOCH = 62_135_596_800


def seconds(num_seconds: int) -> Column:
    """Return an interval of `num_seconds` seconds."""
    return expr(f"INTERVAL {num_seconds:d} SECONDS")


def epoch_seconds(ts: Column | str) -> Column:
    """Return whole seconds since the Unix epoch, rounded down even for pre-epoch timestamps."""
    elapsed = as_column(ts) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("bigint") - _SECONDS_FROM_YEAR_ONE_TO_EPOCH


def from_epoch_seconds(num_seconds: Column | str) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return expr(_EPOCH) + as_column(num_seconds) * seconds(1)


def time_slot(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket of width `bucket_seconds` that contains `ts`."""
    return floor(epoch_seconds(ts) / bucket_seconds)


def hour_start(ts: Column | str) -> Column:
    """Truncate `ts` to the hour."""
    return from_epoch_seconds(time_slot(ts, HOUR) * HOUR)


def day_of(ts: Column | str) -> Column:
    """Return the calendar date of `ts`."""
    return as_column(ts).cast("date")


def month_of(ts: Column | str) -> Column:
    """Return the first day of the month containing `ts`."""
    return trunc(day_of(ts), "month")


def epoch_micros(ts: Column | str) -> Column:
    """Return microseconds since the Unix epoch, negative for pre-epoch timestamps."""
    elapsed = (as_column(ts) - expr(_EPOCH)).cast("decimal(18,6)")
    return (elapsed * MICROS_PER_SECOND).cast("bigint")


def format_time(ts: Column | str) -> Column:
    """Format `ts` as a string matching `TIME_PATTERN`."""
    text = as_column(ts).cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def parse_time(text: Column) -> Column:
    """Parse the output of `format_time`, returning null for other formats and invalid dates."""
    return when(text.rlike(rf"^{TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))
