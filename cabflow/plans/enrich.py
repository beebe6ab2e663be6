"""Silver enrichment: pickup borough and zone, and trip minutes, per staged trip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions import duration_minutes
from cabflow.operators.joins import lookup_left, stored
from cabflow.plans.sqltext import compose
from cabflow.plans.staging import STAGED_TRIPS_SQL
from cabflow.plans.zones import ZONE_HISTORY_SQL, current_zones

UNKNOWN = "Unknown"

ENRICHED_COLUMNS = [
    "trip_id",
    "fare_usd",
    "tip_amount",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_hour",
    "day_of_week",
    "pickup_borough",
    "pickup_zone",
    "duration_minutes",
]


def _with_duration(df: DataFrame) -> DataFrame:
    return df.withColumn("duration_minutes", duration_minutes(F.col("pickup_datetime"), F.col("dropoff_datetime")))


def enrich_trips(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Staged trips plus the current zone version's borough and zone.

    The current version labels every trip whatever its pickup time, so a
    rename relabels past trips on the next run. Misses, NULL ids and NULL
    values become ``Unknown``. The zone dimension is broadcast after a size
    check, so the hot pickup zones never concentrate in one shuffle task.
    """
    current = current_zones(history).select("locationid", "borough", "zone")
    out = lookup_left(
        staged,
        current,
        "pickup_location_id",
        "locationid",
        {"pickup_borough": "borough", "pickup_zone": "zone"},
        default=UNKNOWN,
    )
    return _with_duration(out).select(*ENRICHED_COLUMNS)


def enrich_trips_point_in_time(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Staged trips labelled with the zone version valid at pickup time.

    The version of the pickup id with ``valid_from <= pickup`` and
    ``valid_to`` NULL or after it; ``Unknown`` when none covers the pickup.
    Versions of one id never overlap, so each trip keeps one row.
    """
    versions = history.select(
        F.col("locationid").alias("__loc"),
        F.col("borough").alias("__borough"),
        F.col("zone").alias("__zone"),
        F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to"),
    )
    cond = (
        (staged["pickup_location_id"] == F.col("__loc"))
        & (F.col("__from") <= staged["pickup_datetime"])
        & (F.col("__to").isNull() | (F.col("__to") > staged["pickup_datetime"]))
    )
    joined = staged.join(stored(versions), cond, "left")
    out = joined.select(
        *[staged[c] for c in staged.columns],
        F.coalesce(F.col("__borough"), F.lit(UNKNOWN)).alias("pickup_borough"),
        F.coalesce(F.col("__zone"), F.lit(UNKNOWN)).alias("pickup_zone"),
    )
    return _with_duration(out).select(*ENRICHED_COLUMNS)


# Reference SQL (DuckDB): staged trips joined to the open zone versions.
ENRICHED_TRIPS_SQL = compose(
    [("staged", STAGED_TRIPS_SQL), ("zone_history", ZONE_HISTORY_SQL)],
    """
SELECT s.*,
       coalesce(z.borough, 'Unknown') AS pickup_borough,
       coalesce(z.zone, 'Unknown') AS pickup_zone,
       date_diff('minute', s.pickup_datetime, s.dropoff_datetime) AS duration_minutes
FROM staged s
LEFT JOIN (SELECT * FROM zone_history WHERE valid_to IS NULL) z ON s.pickup_location_id = z.locationid
""",
)

# CTE list that gives later reference queries an ``enriched`` relation.
ENRICHED_CTES = [("staged", STAGED_TRIPS_SQL), ("zone_history", ZONE_HISTORY_SQL)]
ENRICHED_CTE_BODY = """
SELECT s.*,
       coalesce(z.borough, 'Unknown') AS pickup_borough,
       coalesce(z.zone, 'Unknown') AS pickup_zone,
       date_diff('minute', s.pickup_datetime, s.dropoff_datetime) AS duration_minutes
FROM staged s
LEFT JOIN (SELECT * FROM zone_history WHERE valid_to IS NULL) z ON s.pickup_location_id = z.locationid
"""


def over_enriched(body: str) -> str:
    """Reference SQL ``body`` that reads the enriched trips as ``enriched``."""
    return compose(ENRICHED_CTES + [("enriched", ENRICHED_CTE_BODY)], body)

# Reference SQL (DuckDB): the zone version valid at pickup time.
ENRICHED_POINT_IN_TIME_SQL = compose(
    [("staged", STAGED_TRIPS_SQL), ("zone_history", ZONE_HISTORY_SQL)],
    """
SELECT s.*,
       coalesce(z.borough, 'Unknown') AS pickup_borough,
       coalesce(z.zone, 'Unknown') AS pickup_zone,
       date_diff('minute', s.pickup_datetime, s.dropoff_datetime) AS duration_minutes
FROM staged s
LEFT JOIN zone_history z
  ON s.pickup_location_id = z.locationid AND z.valid_from <= s.pickup_datetime
 AND (z.valid_to IS NULL OR z.valid_to > s.pickup_datetime)
""",
)
