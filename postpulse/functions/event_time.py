"""Event time of a post from its separate ``date`` and ``hour`` strings.

``date`` must be ``yyyy-MM-dd`` and a real calendar day; ``hour`` must be
``H:mm`` or ``H:mm:ss`` with a one- or two-digit hour 0-23 and two-digit
minutes and seconds 0-59.  Anything else (other layouts, spaces, trailing
text, out-of-range fields, null) gives a null event time.  The result is the
instant read as UTC, computed with integer arithmetic so that it does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
HOUR_SHAPE = r"\A[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?\z"

SECONDS_PER_DAY = 86400


def post_day(date: Column) -> Column:
    """The calendar day of a ``yyyy-MM-dd`` date string, null when it is not one."""
    return F.when(date.rlike(DATE_SHAPE), F.try_to_date(date, "yyyy-MM-dd"))


def hour_seconds(hour: Column) -> Column:
    """Seconds after midnight of an ``H:mm[:ss]`` string, null when it is not one."""
    parts = F.split(hour, ":")
    h = parts.getItem(0).try_cast("int")
    m = parts.getItem(1).try_cast("int")
    s = F.coalesce(F.get(parts, 2).try_cast("int"), F.lit(0))
    ok = hour.rlike(HOUR_SHAPE) & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(ok, h * 3600 + m * 60 + s)


def event_time(date: Column, hour: Column) -> Column:
    """UTC instant of ``date`` and ``hour``; null if either cannot be read."""
    day = post_day(date)
    secs = hour_seconds(hour)
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY + secs)


def reject_reason(date: Column, hour: Column) -> Column:
    """``'date'``, ``'hour'`` or ``'date_and_hour'`` naming what cannot be read; null if both can."""
    bad_date = post_day(date).isNull()
    bad_hour = hour_seconds(hour).isNull()
    return (
        F.when(bad_date & bad_hour, F.lit("date_and_hour"))
        .when(bad_date, F.lit("date"))
        .when(bad_hour, F.lit("hour"))
    )
