"""Surrogate trip keys.

The staging key is the MD5 of the key parts rendered as text and joined by
``-``, with a fixed marker standing in for NULL parts. Timestamps are rendered
from their calendar fields so that a zone-less timestamp is never shifted by
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

# Text that stands for a NULL key part; it must match the warehouse's
# surrogate-key convention so that keys agree across systems.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"


def timestamp_text(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``.

    Digits finer than milliseconds are cut, not rounded. A zone-less
    timestamp cast to text is printed as written (``2024-03-10 02:30:05``,
    with up to six fraction digits when present), whatever
    ``spark.sql.session.timeZone`` says, so the text is that cast with the
    fraction cut or padded to three digits; NULL stays NULL.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    fraction = F.rpad(F.substring(text, 21, 3), 3, "0")
    return F.concat(F.substring(text, 1, 19), F.lit("."), fraction)


def _as_key_text(c: Column, data_type=None) -> Column:
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return timestamp_text(c)
    return c.cast("string")


def surrogate_key(*parts: Column, types: list | None = None) -> Column:
    """Lower-case hex MD5 of the parts joined by ``-``; NULL parts become a marker.

    ``types`` gives the Spark type of each part when it is a timestamp, so it
    is rendered with fixed milliseconds; other parts are cast to text.
    """
    types = types or [None] * len(parts)
    texts = [F.coalesce(_as_key_text(p, t), F.lit(NULL_KEY_MARKER)) for p, t in zip(parts, types)]
    return F.md5(F.concat_ws("-", *texts))


def trip_key(vendor: Column, pickup: Column) -> Column:
    """The staging trip key: vendor in decimal and pickup time to the millisecond."""
    return surrogate_key(vendor, pickup, types=[None, TimestampNTZType()])


def key_moment(pickup: Column) -> Column:
    """A zone-less pickup time in whole milliseconds: the part of it that :func:`trip_key` holds."""
    seconds = F.unix_date(pickup.cast("date")).cast("long") * 86_400 + F.hour(pickup) * 3_600 + F.minute(pickup) * 60
    return seconds * 1_000 + F.floor(F.extract(F.lit("SECOND"), pickup) * 1_000).cast("long")
