"""Calendar helpers for zone-less (``timestamp_ntz``) trip times.

All of them are built from date and clock fields (``to_date``, ``hour``,
``minute``), which never pass through the session time zone, so a trip at
02:30 on a daylight-saving night keeps its wall-clock value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def pickup_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, as written; NULL for NULL."""
    return F.hour(ts)


def day_name(ts: Column) -> Column:
    """Three-letter English weekday, ``Mon`` to ``Sun``; NULL for NULL."""
    return F.dayname(F.to_date(ts))


def month_start(ts: Column) -> Column:
    """First instant of the timestamp's calendar month, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """The timestamp cut to the hour, from its fields (no zone shift)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def micros_of_day(ts: Column) -> Column:
    """Microseconds since the timestamp's midnight, as written."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (_minute_of_day(ts).cast("long") * 60_000_000) + (seconds * 1_000_000).cast("long")


def _minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def duration_minutes(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both times are cut to the minute and the whole minutes between them are
    counted, so 10:00:59 to 10:01:01 is 1. Negative when ``end`` precedes
    ``start``; NULL when either is NULL.
    """
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("bigint")
    return days * 1440 + (_minute_of_day(end) - _minute_of_day(start)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Exact seconds from ``start`` to ``end``, fractions dropped toward zero."""
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("decimal(20,6)")
    sod_end = F.hour(end) * 3600 + F.minute(end) * 60 + F.date_part(F.lit("SECOND"), end)
    sod_start = F.hour(start) * 3600 + F.minute(start) * 60 + F.date_part(F.lit("SECOND"), start)
    exact = days * 86400 + sod_end - sod_start
    return F.when(exact >= 0, F.floor(exact)).otherwise(F.ceil(exact)).cast("bigint")


def wall_clock(value: datetime | str | None) -> Column:
    """A zone-less time as a literal. It goes through text, because a
    ``datetime`` literal would be shifted between the process and session zones."""
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")
