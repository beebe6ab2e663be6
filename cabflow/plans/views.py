"""Every gold model as a view over the stored enriched trips.

A persistent view keeps SQL, not a DataFrame, so the models are stated here once
more; tests compare each with its DataFrame. A view is resolved when it is read
and therefore always shows the current trips and zones.
"""

from __future__ import annotations

from cabflow.plans.build import Build
from cabflow.plans.enrich import ENRICHED_COLUMNS
from cabflow.plans.marts import ANOMALY_FARE, HIGH_VALUE_BAND, OUTLIER_FARE

_TRIP = ", ".join(ENRICHED_COLUMNS)
_MONTH = "CAST(trunc(to_date(pickup_datetime), 'MM') AS TIMESTAMP_NTZ)"

# Spark SQL over ``{enriched}``, the name of the enriched table.
MODEL_SQL = {
    "anomaly_detection": f"SELECT {_TRIP}, coalesce(fare_usd > {ANOMALY_FARE}, false) AS is_anomaly FROM {{enriched}}",
    "outlier_detection": f"SELECT {_TRIP}, coalesce(fare_usd > {OUTLIER_FARE}, false) AS is_outlier FROM {{enriched}}",
    "trip_analysis": f"""
SELECT {_TRIP}, CAST(fare_usd AS DOUBLE) * 0.85D AS net_profit,
       coalesce(fare_usd > {HIGH_VALUE_BAND[0]} AND fare_usd < {HIGH_VALUE_BAND[1]}, false) AS is_high_value
FROM {{enriched}}""",
    "demand_analysis": """
SELECT pickup_hour, day_of_week, pickup_borough, pickup_zone, count(trip_id) AS trip_count
FROM {enriched} GROUP BY ALL""",
    "monthly_performance": f"""
SELECT {_MONTH} AS report_month, pickup_borough, count(trip_id) AS total_trips,
       CAST(sum(fare_usd) AS DECIMAL(26,2)) AS total_revenue, count_if(fare_usd > {ANOMALY_FARE}) AS total_anomalies
FROM {{enriched}} GROUP BY 1, 2""",
    "business_performance": f"""
SELECT report_month, pickup_borough, total_trips, total_revenue, total_tips,
       CAST(CAST(CASE WHEN c < 0 THEN -((2 * abs(c) + total_trips) div (2 * total_trips))
                      ELSE (2 * abs(c) + total_trips) div (2 * total_trips) END AS DECIMAL(38,0)) * 0.01 AS DECIMAL(27,2))
         AS avg_revenue_per_trip
FROM (
  SELECT {_MONTH} AS report_month, pickup_borough,
         count(trip_id) AS total_trips,
         CAST(sum(fare_usd) AS DECIMAL(26,2)) AS total_revenue,
         sum(tip_amount) AS total_tips,
         CAST(sum(fare_usd) * 100 AS DECIMAL(38,0)) AS c
  FROM {{enriched}}
  GROUP BY 1, 2
) g""",
}


def publish_model(build: Build, model: str, view: str | None = None) -> str:
    """Create or replace a view of ``model`` in the gold layer; returns its full name.

    The view is named ``<model>_view`` unless ``view`` gives a name. It reads
    the build's enriched trips, which must have been written once.
    """
    sql = MODEL_SQL[model].format(enriched=build.layers.table_name("silver", "enrich_trips"))
    return build.layers.publish_view("gold", view or f"{model}_view", sql)
