"""Date and time functions for ``timestamp_ntz`` columns, independent of the session time zone.

``timestamp_diff``, ``date_trunc`` and a plain cast all resolve a timestamp in the session time zone first, which shifts
values that fall within a daylight saving time (DST) transition. These functions avoid that conversion.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    month,
    to_timestamp_ltz,
    trunc,
    unix_micros,
    unix_seconds,
)

MINUTES_PER_DAY = 24 * 60


def _as_utc_instant(timestamp: Column | str) -> Column:
    # Given any format string, Spark reinterprets the timestamp as UTC without parsing or converting it. This adds no
    # overhead, whereas subtracting two timestamps as an interval makes a cleaning scan three times as slow.
    return to_timestamp_ltz(timestamp, lit("yyyy-MM-dd HH:mm:ss"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock duration from ``start`` to ``end`` in fractional seconds."""
    return (
        unix_micros(_as_utc_instant(end)) - unix_micros(_as_utc_instant(start))
    ) / 1e6


def time_slot_index(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of the tumbling window of length ``minutes`` that contains the timestamp."""
    return floor(unix_seconds(_as_utc_instant(timestamp)) / (minutes * 60))


def date_of(timestamp: Column | str) -> Column:
    """Extract the calendar date."""
    return date_from_unix_date(time_slot_index(timestamp, MINUTES_PER_DAY))


def month_of(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return trunc(date_of(timestamp), "month").cast("timestamp_ntz")


def period_of(timestamp: Column | str) -> Column:
    """Format a timestamp as a YYYY-MM period."""
    return date_format(date_of(timestamp), "yyyy-MM")


def month_number(timestamp: Column | str) -> Column:
    """Return the year and month as a YYYYMM integer."""
    date = date_of(timestamp)
    return F.year(date) * 100 + month(date)


def year_of(timestamp: Column | str) -> Column:
    """Extract the year as a bigint."""
    return F.year(date_of(timestamp)).cast("bigint")


def weekday_of(timestamp: Column | str) -> Column:
    """Extract the day of the week, from Sunday (0) to Saturday (6)."""
    return (dayofweek(date_of(timestamp)) - 1).cast("bigint")


def hour_of(timestamp: Column | str) -> Column:
    """Extract the hour of the day as a bigint."""
    return hour(timestamp).cast("bigint")


def year_start(year: int) -> Column:
    """Return a timestamp literal for the start of ``year``.

    Comparisons with this literal are pushed down to the Parquet scan, unlike filters on ``year_of``.
    """
    return expr(f"TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'")


def in_years(column: str, *years: int) -> Column:
    """Return whether the timestamp is in any of ``years``, using range filters for Parquet predicate pushdown."""
    timestamp = col(column)
    return reduce(
        or_,
        (
            (timestamp >= year_start(year)) & (timestamp < year_start(year + 1))
            for year in years
        ),
    )
