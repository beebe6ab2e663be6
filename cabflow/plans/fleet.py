"""Where cars gather, run short and are busy, from the staged trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.time import hour_start, micros_of_day
from cabflow.operators.joins import stored
from cabflow.plans.sqltext import compose
from cabflow.plans.staging import STAGED_TRIPS_SQL

DAY_MICROS = 86_400_000_000


def zone_hour_balance(staged: DataFrame) -> DataFrame:
    """Trips that start and end in each zone and clock hour, and their difference.

    Each end of a trip counts on its own, so one with an unknown zone or time
    doesn't keep the other from counting.
    """

    def end(zone: str, when: str, departure: int) -> Column:
        return F.struct(F.col(zone).alias("locationid"), hour_start(F.col(when)).alias("hour_start"), F.lit(departure).alias("departure"))

    ends = F.array(end("pickup_location_id", "pickup_datetime", 1), end("dropoff_location_id", "dropoff_datetime", 0))
    counted = (
        staged.select(F.inline(ends))
        .where(F.col("locationid").isNotNull() & F.col("hour_start").isNotNull())
        .groupBy("locationid", "hour_start")
        .agg(F.sum("departure").alias("departures"), F.sum(1 - F.col("departure")).alias("arrivals"))
    )
    return counted.withColumn("balance", F.col("arrivals") - F.col("departures"))


def peak_trips_under_way(staged: DataFrame) -> DataFrame:
    """Per day the most trips under way at one moment, when that was first so, and
    the average over the day.

    A trip is under way from its pickup up to, but not including, its dropoff; one
    that doesn't end after it starts never is. Trips are first summed up to one
    change for each moment. Days then start with the trips that earlier ones left
    under way, so each day is worked out on its own.
    """
    trips = staged.where(F.col("dropoff_datetime") > F.col("pickup_datetime"))
    change = [F.struct(F.col(when).alias("at"), F.lit(by).cast("long").alias("change")) for when, by in (("pickup_datetime", 1), ("dropoff_datetime", -1))]
    moments = stored(trips.select(F.inline(F.array(*change))).groupBy("at").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("at")))
    in_order = Window.orderBy("day")  # one row for each day
    days = moments.groupBy("day").agg(F.sum("change").alias("change")).select(
        "day", F.sum("change").over(in_order).alias("left"), F.lead("day").over(in_order).alias("next")
    )
    # a day begins with what the last day with a change left, and so do the days between
    begun = days.select(F.explode(F.sequence(F.date_add("day", 1), F.coalesce("next", F.date_add("day", 1)))).alias("day"), F.col("left").alias("change"))
    first = F.col("day").cast("timestamp_ntz").alias("at")
    steps = moments.select("day", "at", "change").unionByName(begun.where("change > 0").select("day", first, "change"))
    steps = steps.unionByName(moments.select("day").distinct().select("day", first, F.lit(0).cast("long").alias("change")))
    within = Window.partitionBy("day").orderBy("at")
    at = micros_of_day(F.col("at"))
    busy = steps.select(
        "day",
        "at",
        F.sum("change").over(within).alias("trips"),  # rows of one moment all show its total
        (F.coalesce(F.lead(at).over(within), F.lit(DAY_MICROS)) - at).alias("micros"),
    )
    peaks = busy.groupBy("day").agg(
        F.max("trips").alias("peak_trips"),
        F.max_by("at", F.struct("trips", -at)).alias("peak_at"),
        (F.sum(F.col("trips") * F.col("micros")) / DAY_MICROS).alias("avg_trips"),
    )
    return peaks.where("peak_trips > 0").select("day", "peak_trips", "peak_at", "avg_trips")


# Reference SQL (DuckDB).
ZONE_HOUR_BALANCE_SQL = compose(
    [("staged", STAGED_TRIPS_SQL)],
    """
SELECT locationid, hour_start, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(1 - d) AS BIGINT) AS arrivals, CAST(sum(1 - 2 * d) AS BIGINT) AS balance
FROM (SELECT pickup_location_id AS locationid, date_trunc('hour', pickup_datetime) AS hour_start, 1 AS d FROM staged
      UNION ALL SELECT dropoff_location_id, date_trunc('hour', dropoff_datetime), 0 FROM staged) e
WHERE locationid IS NOT NULL AND hour_start IS NOT NULL GROUP BY 1, 2
""",
)
