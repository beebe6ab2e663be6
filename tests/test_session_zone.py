"""Times keep their clock reading when session and process zones differ."""

from __future__ import annotations

from datetime import datetime

from cabflow.functions.time import wall_clock


def test_time_literals_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(wall_clock(datetime(2024, 3, 10, 2, 30)).cast("string").alias("t"), wall_clock(None).alias("none")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row.t, row.none) == ("2024-03-10 02:30:00", None)
