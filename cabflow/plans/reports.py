"""Reports over the enriched trips and the marts.

All of them are aggregates or windows on small group counts: the shuffle
carries partial sums per task, never raw trips, except where a report must
list trips (z-score and IQR outliers), which joins per-group statistics back
by broadcast after checking their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.quantiles import exact_percentiles
from cabflow.operators.joins import join_stored, lookup_left, stored
from cabflow.plans.enrich import UNKNOWN, over_enriched
from cabflow.plans.marts import BUSINESS_PERFORMANCE_SQL, with_report_month
from cabflow.plans.sqltext import compose
from cabflow.plans.staging import STAGED_TRIPS_SQL
from cabflow.plans.zones import current_zones

# Accuracy of the approximate percentiles: relative rank error 1/accuracy.
PERCENTILE_ACCURACY = 10_000


def daily_trip_summary(enriched: DataFrame) -> DataFrame:
    """Per pickup date: trips, revenue, tips, mean minutes, negative-duration trips."""
    return (
        enriched.withColumn("pickup_date", F.to_date("pickup_datetime"))
        .groupBy("pickup_date")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_usd").cast("decimal(26,2)").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
            F.avg("duration_minutes").alias("avg_duration_minutes"),
            F.count_if(F.col("duration_minutes") < 0).alias("negative_duration_trips"),
        )
    )


def hourly_demand_by_location(enriched: DataFrame) -> DataFrame:
    """Trips per pickup zone id, hour and weekday; ids sharing a name stay apart."""
    return enriched.groupBy("pickup_location_id", "pickup_hour", "day_of_week").agg(
        F.count(F.lit(1)).alias("trip_count")
    )


def zone_pair_flows(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """Trips, revenue and minutes per pickup-dropoff pair, with both boroughs.

    The pairs are summed first; the dropoff borough is looked up on the
    summed pairs, so the join sees one row per pair rather than per trip.
    """
    pairs = enriched.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.first("pickup_borough").alias("pickup_borough"),
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_usd").cast("decimal(26,2)").alias("revenue"),
        F.sum("duration_minutes").alias("total_minutes"),
    )
    current = current_zones(history).select("locationid", "borough")
    named = lookup_left(pairs, current, "dropoff_location_id", "locationid", {"dropoff_borough": "borough"}, default=UNKNOWN)
    return named.select(
        "pickup_location_id", "dropoff_location_id", "pickup_borough", "dropoff_borough", "trips", "revenue", "total_minutes"
    )


def borough_tip_rate_monthly(enriched: DataFrame) -> DataFrame:
    """Monthly tip rate and share of tipped trips per borough, over paid trips."""
    paid = with_report_month(enriched.where((F.col("fare_usd") > 0) & F.col("tip_amount").isNotNull()))
    agg = paid.groupBy("report_month", "pickup_borough").agg(
        F.count(F.lit(1)).alias("paid_trips"),
        F.sum("fare_usd").cast("decimal(26,2)").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.count_if(F.col("tip_amount") > 0).alias("__tipped"),
    )
    return agg.select(
        "report_month",
        "pickup_borough",
        "paid_trips",
        "fare_total",
        "tip_total",
        (F.col("tip_total") / F.col("fare_total").cast("double")).alias("tip_rate"),
        (F.col("__tipped") / F.col("paid_trips")).alias("tipped_share"),
    )


def top_pickup_zones_per_month(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones of each month (ties to the smaller id).

    Counts per (month, zone) are summed first, so the ranking window sorts a
    few hundred rows per month instead of the month's trips.
    """
    counted = (
        with_report_month(enriched.where(F.col("pickup_datetime").isNotNull() & F.col("pickup_location_id").isNotNull()))
        .groupBy("report_month", "pickup_location_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.first("pickup_zone").alias("pickup_zone"))
    )
    w = Window.partitionBy("report_month").orderBy(F.col("trips").desc(), F.col("pickup_location_id").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("report_month", "rank", "pickup_location_id", "pickup_zone", "trips")


def airport_trip_summary(enriched: DataFrame, zone_lookup: DataFrame, service_zone: str = "Airport") -> DataFrame:
    """Monthly trips, revenue, tips and mean minutes per airport pickup zone."""
    airports = zone_lookup.where(F.col("service_zone") == service_zone).select(F.col("locationid").alias("pickup_location_id"))
    trips = enriched.join(stored(airports.distinct()), "pickup_location_id", "left_semi")
    return (
        with_report_month(trips)
        .groupBy("report_month", "pickup_location_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("fare_usd").cast("decimal(26,2)").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
            F.avg("duration_minutes").alias("avg_duration_minutes"),
        )
    )


def month_over_month_growth(bp: DataFrame) -> DataFrame:
    """Each borough-month next to the previous calendar month, with % change."""
    cur = bp.where(F.col("report_month").isNotNull())
    prev = cur.select(
        F.add_months(F.col("report_month"), 1).cast("timestamp_ntz").alias("report_month"),
        "pickup_borough",
        F.col("total_trips").alias("prev_trips"),
        F.col("total_revenue").alias("prev_revenue"),
    )
    j = cur.join(prev, ["report_month", "pickup_borough"], "left")
    trips_pct = F.when(
        F.col("prev_trips").isNotNull() & (F.col("prev_trips") != 0) & F.col("total_revenue").isNotNull(),
        (F.col("total_trips") - F.col("prev_trips")) / F.col("prev_trips") * 100.0,
    )
    rev_pct = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0) & F.col("total_revenue").isNotNull(),
        (F.col("total_revenue").cast("double") - F.col("prev_revenue").cast("double")) / F.col("prev_revenue").cast("double") * 100.0,
    )
    return j.select(
        "report_month",
        "pickup_borough",
        "total_trips",
        "prev_trips",
        trips_pct.cast("double").alias("trips_change_pct"),
        "total_revenue",
        "prev_revenue",
        rev_pct.alias("revenue_change_pct"),
    )


def running_revenue_by_borough(bp: DataFrame) -> DataFrame:
    """Month revenue and the year-to-date running totals per borough."""
    cur = bp.where(F.col("report_month").isNotNull())
    w = (
        Window.partitionBy("pickup_borough", F.year("report_month"))
        .orderBy("report_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return cur.select(
        "report_month",
        "pickup_borough",
        "total_revenue",
        F.sum("total_revenue").over(w).cast("decimal(36,2)").alias("ytd_revenue"),
        F.sum("total_trips").over(w).alias("ytd_trips"),
    )


def fare_per_minute_by_borough(enriched: DataFrame) -> DataFrame:
    """Monthly fare per minute driven per borough, over positive fares and minutes."""
    rows = with_report_month(enriched.where((F.col("fare_usd") > 0) & (F.col("duration_minutes") > 0)))
    agg = rows.groupBy("report_month", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("duration_minutes").alias("minutes"),
        F.sum("fare_usd").alias("__fare"),
    )
    return agg.select(
        "report_month",
        "pickup_borough",
        "trips",
        "minutes",
        (F.col("__fare").cast("double") / F.col("minutes")).alias("fare_per_minute"),
    )


def refund_summary_monthly(staged: DataFrame) -> DataFrame:
    """Monthly counts and totals of negative, zero and missing fares."""
    return (
        with_report_month(staged)
        .groupBy("report_month")
        .agg(
            F.count_if(F.col("fare_usd") < 0).alias("negative_trips"),
            F.sum(F.when(F.col("fare_usd") < 0, F.col("fare_usd"))).cast("decimal(26,2)").alias("negative_total"),
            F.count_if(F.col("fare_usd") == 0).alias("zero_trips"),
            F.count_if(F.col("fare_usd").isNull()).alias("null_fare_trips"),
            F.count(F.lit(1)).alias("all_trips"),
        )
    )


def fare_zscore_anomalies(enriched: DataFrame, z: float = 3.0) -> DataFrame:
    """Trips whose fare is more than ``z`` population deviations from the
    mean fare of their month and borough."""
    rows = with_report_month(enriched.where(F.col("fare_usd").isNotNull()))
    fare = F.col("fare_usd").cast("double")
    stats = rows.groupBy("report_month", "pickup_borough").agg(
        F.avg(fare).alias("mean_fare"), F.stddev_pop(fare).alias("sd_fare")
    )
    keys = ["report_month", "pickup_borough"]
    joined = join_stored(rows, stats, keys, null_safe=True)
    score = (fare - F.col("mean_fare")) / F.col("sd_fare")
    flagged = joined.where((F.col("sd_fare") > 0) & (F.abs(fare - F.col("mean_fare")) > F.col("sd_fare") * z))
    return flagged.select("trip_id", "report_month", "pickup_borough", "fare_usd", "mean_fare", "sd_fare", score.alias("z_score"))


def fare_iqr_outliers(enriched: DataFrame, k: float = 1.5) -> DataFrame:
    """Trips whose fare lies outside ``k`` interquartile ranges of their
    borough's fares (exact quartiles, linearly interpolated)."""
    rows = enriched.where(F.col("fare_usd").isNotNull())
    fare = F.col("fare_usd").cast("double")
    stats = exact_percentiles(rows, ["pickup_borough"], "fare_usd", [0.25, 0.75], ["q1", "q3"])
    joined = join_stored(rows, stats, ["pickup_borough"], null_safe=True)
    iqr = F.col("q3") - F.col("q1")
    high = fare > F.col("q3") + iqr * k
    low = fare < F.col("q1") - iqr * k
    return joined.where(high | low).select("trip_id", "pickup_borough", "fare_usd", "q1", "q3", high.alias("is_high"))


def trip_duration_percentiles(enriched: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile minutes per month and borough."""
    rows = with_report_month(enriched.where(F.col("duration_minutes").isNotNull()))
    agg = rows.groupBy("report_month", "pickup_borough").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("duration_minutes", [0.5, 0.9, 0.99], accuracy).alias("__p"),
    )
    return agg.select(
        "report_month",
        "pickup_borough",
        "trips",
        F.col("__p")[0].alias("p50"),
        F.col("__p")[1].alias("p90"),
        F.col("__p")[2].alias("p99"),
    )


def fare_percentiles_by_zone(enriched: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate fare quartiles per pickup zone."""
    rows = enriched.where(F.col("fare_usd").isNotNull() & F.col("pickup_location_id").isNotNull())
    agg = rows.groupBy("pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_usd", [0.25, 0.5, 0.75], accuracy).alias("__p"),
    )
    return agg.select(
        "pickup_location_id",
        "trips",
        F.col("__p")[0].cast("decimal(16,2)").alias("p25"),
        F.col("__p")[1].cast("decimal(16,2)").alias("p50"),
        F.col("__p")[2].cast("decimal(16,2)").alias("p75"),
    )


def approx_top_pickup_zones(enriched: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``min_share`` of all trips.

    Zone ids are few, so the per-zone counts are exact: each task pre-sums
    its zones and the shuffle carries one row per zone per task, however
    hot a zone is. Exact counts satisfy any approximation bound.
    """
    counts = enriched.groupBy("pickup_location_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    n = counts.agg(F.sum("approx_trips")).first()[0] or 0  # one number: all trips
    return counts.where(
        F.col("pickup_location_id").isNotNull() & (F.col("approx_trips") >= F.lit(n * min_share))
    ).select("pickup_location_id", "approx_trips", (F.col("approx_trips") / F.lit(n)).alias("share"))


def layer_totals_reconciliation(enriched: DataFrame, bp: DataFrame, mp: DataFrame) -> DataFrame:
    """Trips and revenue per month and borough: enriched table against both marts."""
    keys = ["report_month", "pickup_borough"]
    base = with_report_month(enriched).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("enriched_trips"),
        F.sum("fare_usd").cast("decimal(26,2)").alias("enriched_revenue"),
    )
    b = bp.select(*keys, F.col("total_trips").alias("bp_trips"), F.col("total_revenue").alias("bp_revenue"))
    m = mp.select(*keys, F.col("total_trips").alias("mp_trips"), F.col("total_revenue").alias("mp_revenue"))

    def on(left, right):
        return [left[k].eqNullSafe(right[k]) for k in keys]

    j = base.join(b, on(base, b), "left").select(base["*"], "bp_trips", "bp_revenue")
    j = j.join(m, on(j, m), "left").select(j["*"], "mp_trips", "mp_revenue")
    agrees = (
        F.col("enriched_trips").eqNullSafe(F.col("bp_trips"))
        & F.col("enriched_trips").eqNullSafe(F.col("mp_trips"))
        & F.col("enriched_revenue").eqNullSafe(F.col("bp_revenue"))
        & F.col("enriched_revenue").eqNullSafe(F.col("mp_revenue"))
    )
    return j.select(
        *keys, "enriched_trips", "bp_trips", "mp_trips", "enriched_revenue", "bp_revenue", "mp_revenue", agrees.alias("agrees")
    )


# Reference SQL (DuckDB) for the reports above.
DAILY_TRIP_SUMMARY_SQL = over_enriched("""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(fare_usd) AS DECIMAL(26,2)) AS revenue, sum(tip_amount) AS tips,
       avg(duration_minutes) AS avg_duration_minutes,
       CAST(count(*) FILTER (WHERE duration_minutes < 0) AS BIGINT) AS negative_duration_trips
FROM enriched GROUP BY 1
""")

HOURLY_DEMAND_BY_LOCATION_SQL = over_enriched("""
SELECT pickup_location_id, pickup_hour, day_of_week, CAST(count(*) AS BIGINT) AS trip_count
FROM enriched GROUP BY 1, 2, 3
""")

ZONE_PAIR_FLOWS_SQL = over_enriched("""
SELECT e.pickup_location_id, e.dropoff_location_id, any_value(e.pickup_borough) AS pickup_borough,
       coalesce(any_value(z.borough), 'Unknown') AS dropoff_borough,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(e.fare_usd) AS DECIMAL(26,2)) AS revenue,
       CAST(sum(e.duration_minutes) AS BIGINT) AS total_minutes
FROM enriched e
LEFT JOIN (SELECT * FROM zone_history WHERE valid_to IS NULL) z ON e.dropoff_location_id = z.locationid
GROUP BY 1, 2
""")

BOROUGH_TIP_RATE_MONTHLY_SQL = over_enriched("""
SELECT date_trunc('month', pickup_datetime) AS report_month, pickup_borough,
       CAST(count(*) AS BIGINT) AS paid_trips, CAST(sum(fare_usd) AS DECIMAL(26,2)) AS fare_total,
       sum(tip_amount) AS tip_total, sum(tip_amount) / CAST(sum(fare_usd) AS DOUBLE) AS tip_rate,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share
FROM enriched WHERE fare_usd > 0 AND tip_amount IS NOT NULL GROUP BY 1, 2
""")

TOP_PICKUP_ZONES_PER_MONTH_SQL = over_enriched("""
SELECT report_month, CAST(rank AS INTEGER) AS rank, pickup_location_id, pickup_zone, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY report_month ORDER BY trips DESC, pickup_location_id) AS rank FROM (
    SELECT date_trunc('month', pickup_datetime) AS report_month, pickup_location_id,
           any_value(pickup_zone) AS pickup_zone, CAST(count(*) AS BIGINT) AS trips
    FROM enriched WHERE pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY 1, 2) c) r
WHERE rank <= 10
""")

AIRPORT_TRIP_SUMMARY_SQL = over_enriched("""
SELECT date_trunc('month', pickup_datetime) AS report_month, pickup_location_id,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(fare_usd) AS DECIMAL(26,2)) AS revenue,
       sum(tip_amount) AS tips, avg(duration_minutes) AS avg_duration_minutes
FROM enriched
WHERE pickup_location_id IN (SELECT locationid FROM zone_lookup WHERE service_zone = 'Airport')
GROUP BY 1, 2
""")

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH bp AS ({bp})
SELECT c.report_month, c.pickup_borough, c.total_trips, p.total_trips AS prev_trips,
       CASE WHEN p.total_trips IS NULL OR p.total_trips = 0 OR c.total_revenue IS NULL THEN NULL
            ELSE (c.total_trips - p.total_trips) / p.total_trips * 100.0 END AS trips_change_pct,
       c.total_revenue, p.total_revenue AS prev_revenue,
       CASE WHEN p.total_revenue IS NULL OR p.total_revenue = 0 OR c.total_revenue IS NULL THEN NULL
            ELSE (CAST(c.total_revenue AS DOUBLE) - CAST(p.total_revenue AS DOUBLE)) / CAST(p.total_revenue AS DOUBLE) * 100.0 END
         AS revenue_change_pct
FROM bp c LEFT JOIN bp p
  ON p.pickup_borough = c.pickup_borough AND p.report_month = c.report_month - INTERVAL 1 MONTH
WHERE c.report_month IS NOT NULL
""".replace("{bp}", BUSINESS_PERFORMANCE_SQL)

RUNNING_REVENUE_BY_BOROUGH_SQL = """
WITH bp AS ({bp})
SELECT report_month, pickup_borough, total_revenue,
       CAST(sum(total_revenue) OVER w AS DECIMAL(36,2)) AS ytd_revenue,
       CAST(sum(total_trips) OVER w AS BIGINT) AS ytd_trips
FROM bp WHERE report_month IS NOT NULL
WINDOW w AS (PARTITION BY pickup_borough, year(report_month) ORDER BY report_month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""".replace("{bp}", BUSINESS_PERFORMANCE_SQL)

FARE_PER_MINUTE_BY_BOROUGH_SQL = over_enriched("""
SELECT date_trunc('month', pickup_datetime) AS report_month, pickup_borough,
       CAST(count(*) AS BIGINT) AS trips, CAST(sum(duration_minutes) AS BIGINT) AS minutes,
       CAST(sum(fare_usd) AS DOUBLE) / sum(duration_minutes) AS fare_per_minute
FROM enriched WHERE fare_usd > 0 AND duration_minutes > 0 GROUP BY 1, 2
""")

FARE_ZSCORE_ANOMALIES_SQL = over_enriched("""
SELECT trip_id, report_month, pickup_borough, fare_usd, mean_fare, sd_fare,
       (CAST(fare_usd AS DOUBLE) - mean_fare) / sd_fare AS z_score
FROM (
  SELECT *, avg(CAST(fare_usd AS DOUBLE)) OVER g AS mean_fare, stddev_pop(CAST(fare_usd AS DOUBLE)) OVER g AS sd_fare
  FROM (SELECT *, date_trunc('month', pickup_datetime) AS report_month FROM enriched WHERE fare_usd IS NOT NULL) e
  WINDOW g AS (PARTITION BY report_month, pickup_borough)
) s
WHERE sd_fare > 0 AND abs(CAST(fare_usd AS DOUBLE) - mean_fare) > 3 * sd_fare
""")

FARE_IQR_OUTLIERS_SQL = over_enriched("""
SELECT trip_id, pickup_borough, fare_usd, q1, q3, CAST(fare_usd AS DOUBLE) > q3 + 1.5 * (q3 - q1) AS is_high
FROM (
  SELECT e.*, q.q1, q.q3 FROM enriched e JOIN (
    SELECT pickup_borough, quantile_cont(CAST(fare_usd AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(fare_usd AS DOUBLE), 0.75) AS q3
    FROM enriched WHERE fare_usd IS NOT NULL GROUP BY 1) q USING (pickup_borough)
  WHERE e.fare_usd IS NOT NULL
) s
WHERE CAST(fare_usd AS DOUBLE) > q3 + 1.5 * (q3 - q1) OR CAST(fare_usd AS DOUBLE) < q1 - 1.5 * (q3 - q1)
""")

REFUND_SUMMARY_MONTHLY_SQL = compose(
    [("staged", STAGED_TRIPS_SQL)],
    """
SELECT date_trunc('month', pickup_datetime) AS report_month,
       CAST(count(*) FILTER (WHERE fare_usd < 0) AS BIGINT) AS negative_trips,
       CAST(sum(fare_usd) FILTER (WHERE fare_usd < 0) AS DECIMAL(26,2)) AS negative_total,
       CAST(count(*) FILTER (WHERE fare_usd = 0) AS BIGINT) AS zero_trips,
       CAST(count(*) FILTER (WHERE fare_usd IS NULL) AS BIGINT) AS null_fare_trips,
       CAST(count(*) AS BIGINT) AS all_trips
FROM staged GROUP BY 1
""",
)

LAYER_TOTALS_RECONCILIATION_SQL = over_enriched("""
SELECT date_trunc('month', pickup_datetime) AS report_month, pickup_borough,
       CAST(count(*) AS BIGINT) AS enriched_trips, CAST(count(*) AS BIGINT) AS bp_trips, CAST(count(*) AS BIGINT) AS mp_trips,
       CAST(sum(fare_usd) AS DECIMAL(26,2)) AS enriched_revenue, CAST(sum(fare_usd) AS DECIMAL(26,2)) AS bp_revenue,
       CAST(sum(fare_usd) AS DECIMAL(26,2)) AS mp_revenue, true AS agrees
FROM enriched GROUP BY 1, 2
""")


def unknown_zone_trips_monthly(enriched: DataFrame, history: DataFrame) -> DataFrame:
    """Per month: trips, and those whose pickup zone the dimension cannot name.

    ``missing_id_trips`` have no pickup id; ``unmatched_id_trips`` have an id
    with no current zone version; ``unknown_share`` is both over all trips.
    Trips labelled ``Unknown`` by a real zone row are not counted as misses.
    """
    ids = current_zones(history).select(F.col("locationid").alias("__known"), F.lit(True).alias("__has"))
    joined = with_report_month(enriched).join(stored(ids), F.col("pickup_location_id") == F.col("__known"), "left")
    missing = F.col("pickup_location_id").isNull()
    unmatched = F.col("pickup_location_id").isNotNull() & F.col("__has").isNull()
    agg = joined.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(missing).alias("missing_id_trips"),
        F.count_if(unmatched).alias("unmatched_id_trips"),
    )
    return agg.withColumn("unknown_share", (F.col("missing_id_trips") + F.col("unmatched_id_trips")) / F.col("trips"))


UNKNOWN_ZONE_TRIPS_MONTHLY_SQL = over_enriched("""
SELECT date_trunc('month', pickup_datetime) AS report_month, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE pickup_location_id IS NULL) AS BIGINT) AS missing_id_trips,
       CAST(count(*) FILTER (WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN
             (SELECT locationid FROM zone_history WHERE valid_to IS NULL)) AS BIGINT) AS unmatched_id_trips,
       (count(*) FILTER (WHERE pickup_location_id IS NULL)
        + count(*) FILTER (WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN
             (SELECT locationid FROM zone_history WHERE valid_to IS NULL))) / count(*) AS unknown_share
FROM enriched GROUP BY 1
""")
