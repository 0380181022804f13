"""Epoch-millisecond handling.

Review and reply times arrive as epoch milliseconds. The analysis works in whole
seconds, truncated toward zero (so -1500 ms is -1 s), and takes the calendar year
in UTC. The year is computed from integer day numbers, so the session time zone
never changes it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
SECONDS_PER_DAY = 86400
MS_PER_HOUR = 3_600_000


def int_div(numerator: Column, denominator: Column | int) -> Column:
    """Integer division truncating toward zero (SQL ``div``); null stays null."""
    if not isinstance(denominator, Column):
        denominator = F.lit(denominator)
    return F.call_function("div", numerator, denominator)


def epoch_seconds(ms: Column) -> Column:
    """Epoch milliseconds to whole epoch seconds, truncated toward zero."""
    return int_div(ms, MS_PER_SECOND)


def seconds_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp with the milliseconds dropped."""
    return F.timestamp_seconds(epoch_seconds(ms))


def utc_year_of_seconds(seconds: Column) -> Column:
    """UTC calendar year of an epoch-seconds value."""
    days = F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.year(F.date_from_unix_date(days))


def utc_year(ms: Column) -> Column:
    """UTC calendar year of an epoch-milliseconds value."""
    return utc_year_of_seconds(epoch_seconds(ms))


def reply_delay_ms(review_ms: Column, reply_ms: Column) -> Column:
    """Reply delay in ms after cutting both times to whole seconds.

    Null when there is no reply time; negative when the reply predates the review.
    """
    return (epoch_seconds(reply_ms) - epoch_seconds(review_ms)) * F.lit(MS_PER_SECOND)
