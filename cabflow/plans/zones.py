"""The zone dimension: its type-2 history and views of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators import scd2
from cabflow.plans.sqltext import compose

ZONE_KEY = "locationid"
ZONE_CHECK_COLS = ("borough", "zone")


def snapshot_zone_history(revisions: DataFrame, run_col: str = "revised_at") -> DataFrame:
    """History of the zone file over every snapshot run in ``revisions``.

    A zone gets a new version when its borough or name changes (text compared
    exactly, NULL equal only to NULL); a change of ``service_zone`` alone is
    ignored, and zones missing from a run are not closed.
    """
    return scd2.history_from_runs(revisions, key=ZONE_KEY, check_cols=ZONE_CHECK_COLS, run_col=run_col)


def current_zones(history: DataFrame) -> DataFrame:
    """One open version per zone id."""
    return scd2.current_versions(history)


def zones_as_of(history: DataFrame, t) -> DataFrame:
    """The zone dimension as it stood at time ``t``."""
    return scd2.versions_as_of(history, t).select(ZONE_KEY, "borough", "zone", "service_zone", "valid_from")


def zone_change_log(history: DataFrame) -> DataFrame:
    """What each snapshot run added or changed (borough or name)."""
    return scd2.change_log(history, key=ZONE_KEY, check_cols=ZONE_CHECK_COLS).select(
        "revised_at",
        ZONE_KEY,
        "change_type",
        "old_borough",
        "old_zone",
        "new_borough",
        "new_zone",
    )


def preview_rows(table: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of ``table`` for a quick look; ordered by its first
    column so the sample is the same on every run."""
    return table.orderBy(*[F.col(c).asc_nulls_last() for c in table.columns[:2]]).limit(n)


# Reference SQL (DuckDB) for the zone history replayed over all runs.
ZONE_HISTORY_SQL = """
SELECT locationid, borough, zone, service_zone,
       md5(CAST(locationid AS VARCHAR) || '|' || strftime(revised_at, '%Y-%m-%d %H:%M:%S.%g')) AS scd_id,
       revised_at AS updated_at,
       revised_at AS valid_from,
       lead(revised_at) OVER (PARTITION BY locationid ORDER BY revised_at) AS valid_to
FROM (
  SELECT *, row_number() OVER w AS n, lag(borough) OVER w AS prev_borough, lag(zone) OVER w AS prev_zone
  FROM (SELECT DISTINCT * FROM zone_revisions) d
  WINDOW w AS (PARTITION BY locationid ORDER BY revised_at)
) m
WHERE n = 1 OR borough IS DISTINCT FROM prev_borough OR zone IS DISTINCT FROM prev_zone
"""

ZONE_CHANGE_LOG_SQL = compose(
    [("zone_history", ZONE_HISTORY_SQL)],
    """
SELECT valid_from AS revised_at, locationid,
       CASE WHEN row_number() OVER w = 1 THEN 'added' ELSE 'changed' END AS change_type,
       lag(borough) OVER w AS old_borough, lag(zone) OVER w AS old_zone,
       borough AS new_borough, zone AS new_zone
FROM zone_history
WINDOW w AS (PARTITION BY locationid ORDER BY valid_from)
""",
)

# Zones as of the latest snapshot run: the open versions.
ZONES_AS_OF_LATEST_SQL = compose(
    [("zone_history", ZONE_HISTORY_SQL)],
    """
SELECT locationid, borough, zone, service_zone, valid_from FROM zone_history
WHERE valid_from <= (SELECT max(revised_at) FROM zone_revisions)
  AND (valid_to IS NULL OR valid_to > (SELECT max(revised_at) FROM zone_revisions))
""",
)
