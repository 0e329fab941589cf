"""Date and time arithmetic on timezone-naive timestamps (``TIMESTAMP_NTZ``).

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from collections.abc import Collection
from datetime import date, timedelta
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    format_string,
    lit,
    month,
    trunc,
    year,
)

from callmetry.functions.numbers import as_column, floor_divide

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_MAX_DAY_RANGES = 16

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def day_of(timestamp: Column | str) -> Column:
    """Return the date of a timestamp."""
    return as_column(timestamp).cast("date")


def is_on_days(timestamp: Column | str, days: Collection[date]) -> Column:
    """Check whether a timestamp falls on one of ``days``, allowing predicate pushdown.

    Consecutive days are tested as one range. Above ``_MAX_DAY_RANGES``, ranges are merged across
    the smallest gaps and an ``isin`` filter removes the extra days.
    """
    day = day_of(timestamp)
    sorted_days = sorted(set(days))
    if not sorted_days:
        return lit(False)
    gaps = [
        (b - a, i)
        for i, (a, b) in enumerate(pairwise(sorted_days), 1)
        if (b - a).days > 1
    ]
    splits = sorted(i for _, i in nlargest(_MAX_DAY_RANGES - 1, gaps))
    # Pass dates as ISO strings: Python dates such as 0001-01-01 do not convert correctly to Spark.
    iso_dates = [d.isoformat() for d in sorted_days]
    ranges = (
        day.between(iso_dates[a], iso_dates[b - 1])
        for a, b in pairwise([0, *splits, len(iso_dates)])
    )
    in_any_range = reduce(or_, ranges)
    return (
        in_any_range if len(splits) == len(gaps) else in_any_range & day.isin(iso_dates)
    )


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday that starts the week."""
    return trunc(day_of(timestamp), "week")


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(timestamp), "month")


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return format_string("%04d-%02d", year(day_of(timestamp)), month(day_of(timestamp)))


def month_index(timestamp: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(day_of(timestamp)) * 12 + month(day_of(timestamp))


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: Column | str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def time_bucket(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``duration`` for ``timestamp``."""
    return floor_divide(epoch_micros(timestamp), duration_to_micros(duration))


def time_bucket_start(bucket: Column | str, duration: timedelta) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket`."""
    return from_epoch_micros(as_column(bucket) * duration_to_micros(duration))
