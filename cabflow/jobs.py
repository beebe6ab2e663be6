"""Runnable jobs: each takes a session and the folder of input tables.

These are the entry points a scheduler calls. Each reads the input tables it
needs from ``data_dir`` and returns the result DataFrame; jobs that write
tables do so under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.time import wall_clock
from cabflow.operators.joins import stored
from cabflow.plans import enrich, fleet, market, marts, quality, raw_reports, reports, staging, zones
from cabflow.plans.layers import Layers
from cabflow.sources.inputs import Inputs
from cabflow.sources.trips import yellow_rows


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_trips(Inputs(spark, data_dir).trip_records())


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return zones.snapshot_zone_history(Inputs(spark, data_dir).zone_revisions())


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_trips(_staged(spark, data_dir), _history(spark, data_dir))


def _stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips written once, for reports that read them more than once."""
    return stored(_enriched(spark, data_dir))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver staging table from all raw rows."""
    return _staged(spark, data_dir)


def snapshot_zone_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 zone history over every snapshot run."""
    return _history(spark, data_dir)


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips with current pickup borough, zone and minutes."""
    return _enriched(spark, data_dir)


def business_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by pickup borough."""
    return marts.business_performance(_enriched(spark, data_dir))


def demand_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per hour, weekday, borough and zone name."""
    return marts.demand_analysis(_enriched(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, revenue and anomalies by pickup borough."""
    return marts.monthly_performance(_enriched(spark, data_dir))


def anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips flagged for fares above 200."""
    return marts.anomaly_detection(_enriched(spark, data_dir))


def outlier_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips flagged for fares above 100."""
    return marts.outlier_detection(_enriched(spark, data_dir))


def trip_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips with net profit and a high-value flag."""
    return marts.trip_analysis(_enriched(spark, data_dir))


# ---- reports over the enriched trips -------------------------------------


def daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, revenue, tips and mean minutes."""
    return reports.daily_trip_summary(_enriched(spark, data_dir))


def hourly_demand_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone id, hour and weekday."""
    return reports.hourly_demand_by_location(_enriched(spark, data_dir))


def zone_pair_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and minutes per pickup-dropoff zone pair."""
    return reports.zone_pair_flows(_enriched(spark, data_dir), _history(spark, data_dir))


def borough_tip_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly tip rate and tipped share per borough."""
    return reports.borough_tip_rate_monthly(_enriched(spark, data_dir))


def top_pickup_zones_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest pickup zones of each month."""
    return reports.top_pickup_zones_per_month(_enriched(spark, data_dir))


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures for pickups at airport zones."""
    return reports.airport_trip_summary(_enriched(spark, data_dir), Inputs(spark, data_dir).zone_lookup())


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough-months next to the previous month, with % change."""
    return reports.month_over_month_growth(business_performance(spark, data_dir))


def running_revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with year-to-date running totals."""
    return reports.running_revenue_by_borough(business_performance(spark, data_dir))


def fare_per_minute_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly fare per driven minute per borough."""
    return reports.fare_per_minute_by_borough(_enriched(spark, data_dir))


def refund_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly negative, zero and missing fares among staged trips."""
    return reports.refund_summary_monthly(_staged(spark, data_dir))


def fare_zscore_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips more than three deviations from their month-borough mean fare."""
    return reports.fare_zscore_anomalies(_stored_trips(spark, data_dir))


def fare_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips outside 1.5 interquartile ranges of their borough's fares."""
    return reports.fare_iqr_outliers(_stored_trips(spark, data_dir))


def trip_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles per month and borough."""
    return reports.trip_duration_percentiles(_enriched(spark, data_dir))


def fare_percentiles_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare quartiles per pickup zone."""
    return reports.fare_percentiles_by_zone(_enriched(spark, data_dir))


def approx_top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones with at least one percent of all trips."""
    return reports.approx_top_pickup_zones(_stored_trips(spark, data_dir))


def layer_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the stored enriched trips against both stored monthly marts."""
    from cabflow.plans.build import Build

    inputs = Inputs(spark, data_dir)
    build = Build(_layers(spark, "reconciliation"))
    build.snapshot(inputs.zone_revisions())
    build.refresh(inputs.trip_records())
    build.mart("monthly_performance")
    stored_marts = [build.layers.read("gold", m) for m in ("business_performance", "monthly_performance")]
    return reports.layer_totals_reconciliation(build.enriched.read(), *stored_marts)


def enrich_trips_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips labelled with the zone version valid at pickup."""
    return enrich.enrich_trips_point_in_time(_staged(spark, data_dir), _history(spark, data_dir))


def zone_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones added or changed by each snapshot run."""
    return zones.zone_change_log(_history(spark, data_dir))


def zones_as_of(spark: SparkSession, data_dir: str, t=None) -> DataFrame:
    """The zone dimension at time ``t`` (default: the latest snapshot run)."""
    history = _history(spark, data_dir)
    if t is None:
        t = Inputs(spark, data_dir).zone_revisions().agg({"revised_at": "max"}).first()[0]
    return zones.zones_as_of(history, t)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the zone history."""
    return zones.preview_rows(_history(spark, data_dir), 10)


# ---- raw trip audits -----------------------------------------------------


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).trip_records()


def extract_typed_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow raw rows with the seven model keys, typed and renamed."""
    from cabflow.sources.trips import extract_typed_yellow as extract

    return extract(_raw(spark, data_dir))


def vendor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and share per vendor."""
    return raw_reports.vendor_monthly_share(_raw(spark, data_dir))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips, fares and mean tip per payment type."""
    return raw_reports.payment_type_mix(_raw(spark, data_dir))


def implausible_speed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips faster than 100 miles per hour."""
    return raw_reports.implausible_speed_trips(_raw(spark, data_dir))


def key_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging keys that merge different raw trips."""
    return raw_reports.key_collision_report(_raw(spark, data_dir))


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per yellow file: rows, repeats, keys, keys shared with other files."""
    return raw_reports.file_reconciliation(_raw(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows inside, before and after the file's month."""
    return raw_reports.late_row_report(_raw(spark, data_dir))


def raw_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that occur more than once."""
    return raw_reports.raw_duplicate_audit(_raw(spark, data_dir))


def clean_fare_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow fares with NULL as zero, rounded to cents."""
    return raw_reports.clean_fare_amounts(_raw(spark, data_dir))


def check_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per taxi type: latest landing and whether it is stale."""
    return raw_reports.check_source_freshness(_raw(spark, data_dir))


def approx_distinct_trips_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and estimated distinct trip keys per month."""
    return raw_reports.approx_distinct_trips_per_month(_raw(spark, data_dir))


def staging_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the staging table."""
    return _staged(spark, data_dir).agg(F.count("trip_id").alias("row_count"))


def trip_quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows that break a validation rule, with the rules."""
    inputs = Inputs(spark, data_dir)
    return quality.trip_quality_quarantine(inputs.trip_records(), inputs.zone_lookup())


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the four declared data tests."""
    staged = stored(_staged(spark, data_dir))
    return quality.run_data_tests(staged, marts.business_performance(enrich.enrich_trips(staged, _history(spark, data_dir))))


def stage_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging as loaded landing by landing behind a high-water mark."""
    return staging.replay_landings(_raw(spark, data_dir))


def _latest_yellow_landing(raw: DataFrame):
    return yellow_rows(raw).agg(F.max("landed_at")).first()[0]


def restated_months_report(spark: SparkSession, data_dir: str, landing=None) -> DataFrame:
    """Monthly borough figures that one landing changes in a stored build.

    ``landing`` is a landing time, by default the latest of yellow trips. The
    build first holds everything that landed before it.
    """
    from cabflow.plans.build import Build
    from cabflow.plans.restatement import restated_months

    inputs = Inputs(spark, data_dir)
    raw = inputs.trip_records()
    at = wall_clock(landing or _latest_yellow_landing(raw))
    build = Build(_layers(spark, "restated"))
    build.snapshot(inputs.zone_revisions())
    build.refresh(raw.where(F.col("landed_at") < at))
    return restated_months(build, raw.where(F.col("landed_at") <= at))


def stage_trips_daily_run(spark: SparkSession, data_dir: str, landing="2024-02-03 13:00:00") -> DataFrame:
    """The stored staging table after one daily run with the rows of ``landing``.

    Before it, the table holds everything that landed earlier. The run loads
    pickups after the table's latest one, so late rows of the landing stay out.
    """
    from cabflow.session import run_dir

    raw = _raw(spark, data_dir)
    table = staging.staging_table(spark, f"{run_dir(spark, 'daily')}/stage_trips")
    table.overwrite(staging.stage_trips(raw.where(F.col("landed_at") < wall_clock(landing))))
    staging.stage_increment(table, raw.where(F.col("landed_at") == wall_clock(landing)))
    return table.read()


# Raw columns that staging gets beyond its own when none are named.
ADDED_COLUMNS = ("trip_distance", "passenger_count", "payment_type", "total_amount")


def add_staging_columns(spark: SparkSession, data_dir: str, columns=ADDED_COLUMNS) -> DataFrame:
    """The stored staging table after it got further raw columns for all its trips."""
    from cabflow.session import run_dir

    raw = _raw(spark, data_dir)
    table = staging.staging_table(spark, f"{run_dir(spark, 'wider')}/stage_trips")
    staging.load_table(table, raw)
    staging.add_columns(table, raw, columns)
    return table.read()


def apply_zone_revision(spark: SparkSession, data_dir: str, revision=None) -> DataFrame:
    """Zones that a revision renames or moves in a stored build, with their trips and revenue.

    ``revision`` is the time of a snapshot run, by default the latest.
    """
    from cabflow.plans import corrections
    from cabflow.plans.build import Build

    inputs = Inputs(spark, data_dir)
    revisions = inputs.zone_revisions()
    at = revision or revisions.agg(F.max("revised_at")).first()[0]
    build = Build(_layers(spark, "revision"))
    build.snapshot(revisions.where(F.col("revised_at") < wall_clock(at)))
    build.refresh(inputs.trip_records())
    build.mart("demand_analysis")
    return corrections.apply_zone_revision(build, revisions, at)


def withdraw_landed_file(spark: SparkSession, data_dir: str, file: str = "yellow_tripdata_2024-01.parquet") -> DataFrame:
    """Staged trips that change when a landed file is taken out of a stored build."""
    from cabflow.plans import corrections
    from cabflow.plans.build import Build

    inputs = Inputs(spark, data_dir)
    layers = _layers(spark, "withdrawal")
    build = Build(layers)
    layers.save("bronze", "trip_records", inputs.trip_records(), ["source_file"])
    build.snapshot(inputs.zone_revisions())
    build.refresh(layers.read("bronze", "trip_records"))
    return corrections.withdraw_file(build, layers.table_name("bronze", "trip_records"), file)


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each staged trip with the landings it was valid between."""
    from cabflow.plans.versions import TripVersions
    from cabflow.session import run_dir

    return TripVersions(spark, run_dir(spark, "versions")).update(_raw(spark, data_dir))


def zone_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that start and end in each zone and hour."""
    return fleet.zone_hour_balance(_staged(spark, data_dir))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's most and average trips under way at once."""
    return fleet.peak_trips_under_way(_staged(spark, data_dir))


def taxi_type_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each taxi type's monthly share of trips per pickup borough; the trips of all types are stored."""
    layers = _layers(spark, "market")
    layers.create(["silver"])
    layers.save("silver", "all_trips", market.all_trips(_raw(spark, data_dir)), ["taxi_type"])
    return market.market_share(layers.read("silver", "all_trips"), _history(spark, data_dir))


def compare_dev_with_prod(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes when trips get the zone labels of their pickup time instead of today's."""
    from cabflow.operators.compare import compare_tables
    from cabflow.session import run_dir

    staged, history = stored(_staged(spark, data_dir)), stored(_history(spark, data_dir))
    prod, dev = (label(staged, history) for label in (enrich.enrich_trips, enrich.enrich_trips_point_in_time))
    return compare_tables(prod, dev, ["trip_id"], run_dir(spark, "differences"))


def staging_rerun_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys that change when the daily job gets all landings a second time."""
    from cabflow.session import run_dir

    return staging.staging_rerun_check(_raw(spark, data_dir), f"{run_dir(spark, 'rerun')}/stage_trips")


# ---- ingest and bronze ---------------------------------------------------

# Year landed by the single-year landing job when none is given.
DEFAULT_LANDING_YEAR = 2024


def land_trip_files_for_year(spark: SparkSession, data_dir: str, year: int = DEFAULT_LANDING_YEAR) -> DataFrame:
    """Land one year's trip files in bronze; one stored status for each of its 48 files."""
    from cabflow.session import run_dir
    from cabflow.sources import ingest

    inputs = Inputs(spark, data_dir)
    root = run_dir(spark, "landing")
    origin = inputs.landed_objects(), inputs.origin_files(), inputs.origin_bodies()
    return ingest.land_delivered(ingest.ingest_manifest(spark, year), *origin, root, f"{root}/landing_status/year={year}")


def backfill_trip_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every requested run's year, runs in order; the stored statuses of all runs."""
    from cabflow.session import run_dir
    from cabflow.sources import ingest

    inputs = Inputs(spark, data_dir)
    root = run_dir(spark, "backfill")
    origin = inputs.landed_objects(), inputs.origin_files(), inputs.origin_bodies()
    return ingest.backfill(inputs.ingest_runs(), *origin, root, f"{root}/landing_status").drop("source_uri")


def backfill_archive_to_gold(spark: SparkSession, data_dir: str, first_year: int = 2009, last_year: int = 2024) -> DataFrame:
    """Monthly revenue by pickup borough from every file the origin ever published."""
    from cabflow.plans import archive
    from cabflow.plans.build import Build

    inputs = Inputs(spark, data_dir)
    build = Build(_layers(spark, "archive"))
    root = build.layers.table_path("bronze", "files")
    archive.land_archive(first_year, last_year, inputs.origin_files(), inputs.origin_bodies(), root)
    return archive.archive_performance(build, inputs.zone_revisions(), root)


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns in which each delivered trip file differs from the bronze table."""
    from pyspark.sql.types import StructType

    from cabflow.sources import drift

    inputs = Inputs(spark, data_dir)
    about_file = ("source_file", "taxi_type", "landed_at")
    expected = StructType([f for f in inputs.trip_records().schema if f.name not in about_file])
    return drift.schema_drift(drift.schemas_of_contents(inputs.origin_bodies()), expected)


def replace_stale_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace landed files that are empty or were published anew; one row for each."""
    from cabflow.session import run_dir
    from cabflow.sources import ingest

    inputs = Inputs(spark, data_dir)
    root = run_dir(spark, "replaced")
    return ingest.replace_stale_objects(inputs.landed_objects(), inputs.origin_files(), inputs.origin_bodies(), root, f"{root}/replacement_report")


def landed_object_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed and flagged listing of the bronze store."""
    from cabflow.sources import ingest

    return ingest.landed_object_inventory(Inputs(spark, data_dir).landed_objects())


def origin_availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the origin offers per taxi type and year."""
    from cabflow.sources import ingest

    return ingest.origin_availability_report(Inputs(spark, data_dir).origin_files())


def _write_bronze(layers: Layers, raw: DataFrame) -> None:
    from cabflow.sources import bronze

    path = layers.table_path("bronze", "trip_records")
    bronze.write_bronze(raw, path, f"{layers.root}/quarantine/trip_records")
    layers.register_external("bronze", "trip_records", path, partitioned=True)


def write_bronze_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw rows as a partitioned bronze table, register it, report partitions."""
    from cabflow.sources import bronze

    layers = _layers(spark, "bronze")
    layers.create(["bronze"])
    _write_bronze(layers, Inputs(spark, data_dir).trip_records())
    return bronze.partition_report(layers.read("bronze", "trip_records"))


def read_new_landings(spark: SparkSession, data_dir: str, after=None) -> DataFrame:
    """Raw rows of files landed after ``after`` (every row when None)."""
    from cabflow.sources.trips import read_new_landings as read_new

    return read_new(Inputs(spark, data_dir).trip_records(), after)


# ---- layers, build and catalog -------------------------------------------


def _isolated_prefix(root: str) -> str:
    """A namespace prefix unique to one run folder, so runs never share tables."""
    return "r" + root.rstrip("/").rsplit("-", 1)[-1] + "_"


def _layers(spark: SparkSession, name: str, env: str = "prod") -> Layers:
    from cabflow.session import run_dir

    root = run_dir(spark, name)
    return Layers(spark, root, env=env, prefix=_isolated_prefix(root))


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build into a fresh environment; one row per step."""
    from cabflow.plans.build import build_all_models as build

    inputs = Inputs(spark, data_dir)
    report = build(_layers(spark, "build"), inputs.trip_records(), inputs.zone_revisions())
    return report


def _load_inputs_into(layers: Layers, spark: SparkSession, data_dir: str, tables, layer: str = "bronze") -> None:
    """Publish input tables into a layer: the raw trips as an external table
    over their folder, the others as managed copies."""
    inputs = Inputs(spark, data_dir)
    layers.create([layer])
    for name in tables:
        if name == "trip_records":
            layers.register_external(layer, name, f"{data_dir.rstrip('/')}/{name}.parquet")
        else:
            layers.save(layer, name, inputs.table(name))


def clone_layer_to_dev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a prod bronze layer holding the input tables into dev."""
    from cabflow.plans.layers import clone_layer

    prod = _layers(spark, "clone", env="prod")
    _load_inputs_into(prod, spark, data_dir, ["trip_records", "zone_lookup", "zone_revisions"])
    dev = Layers(spark, prod.root, env="dev", prefix=prod.prefix)
    return clone_layer(spark, prod.database("bronze"), dev.database("bronze"), dev.location("bronze"))


def table_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row counts of every table of a layer."""
    from cabflow.plans.layers import table_catalog
    from cabflow.sources.inputs import TABLES

    layers = _layers(spark, "catalog")
    _load_inputs_into(layers, spark, data_dir, TABLES)
    return table_catalog(spark, layers.database("bronze"))


def publish_model_view(spark: SparkSession, data_dir: str, view: str | None = None, model: str = "business_performance") -> DataFrame:
    """Build the enriched trips and publish ``model`` as a view that follows them."""
    from cabflow.plans.build import Build
    from cabflow.plans.views import publish_model

    inputs = Inputs(spark, data_dir)
    build = Build(_layers(spark, "views"))
    build.snapshot(inputs.zone_revisions())
    build.stage(inputs.trip_records())
    build.enrich()
    return spark.table(publish_model(build, model, view))


def refresh_dev_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prod in all its layers, then replace dev by a copy of it; one row for each object."""
    from cabflow.plans.build import Build
    from cabflow.plans.layers import refresh_environment
    from cabflow.plans.views import publish_model

    inputs = Inputs(spark, data_dir)
    prod = _layers(spark, "refresh")
    build = Build(prod)
    _write_bronze(prod, inputs.trip_records())
    prod.save("silver", "zone_lookup", inputs.zone_lookup())
    build.run(inputs.trip_records(), inputs.zone_revisions())
    publish_model(build, "business_performance")
    return refresh_environment(prod, Layers(spark, prod.root, env="dev", prefix=prod.prefix))


def manage_environment_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create both environments' layers, load prod bronze, refresh dev from
    prod, drop and recreate a dev layer, and report every namespace.

    Output: one row per environment and layer with its database, location,
    the environment its reads come from, and its tables.
    """
    from cabflow.plans.layers import LAYERS, clone_layer

    prod = _layers(spark, "layers", env="prod")
    dev = Layers(spark, prod.root, env="dev", prefix=prod.prefix)
    prod.create()
    dev.create()
    _load_inputs_into(prod, spark, data_dir, ["trip_records", "zone_lookup"])
    dev.drop("snapshots")
    dev.create(["snapshots"])
    clone_layer(spark, prod.database("bronze"), dev.database("bronze"), dev.location("bronze"))
    rows = []
    for layers in (prod, dev):
        for layer in LAYERS:
            db = layers.database(layer)
            tables = sorted(t.name for t in spark.catalog.listTables(db))
            rows.append((layers.env, layer, db, layers.location(layer), layers.source_env(), len(tables), ",".join(tables)))
    schema = "env string, layer string, database string, location string, reads_from string, table_count int, tables string"
    return spark.createDataFrame(rows, schema).withColumn("location", F.regexp_replace("location", "^.*/cabflow/", ""))


# ---- learned models --------------------------------------------------------


def fare_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips scored by how far their fare is from the learned usual fare."""
    from cabflow.plans import models

    return models.fare_anomaly_model(_stored_trips(spark, data_dir))


def fare_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with fares predicted by boosted trees, held-out tenth marked."""
    from cabflow.plans import models

    # stored after the join: training and scoring both read these trips
    trips = stored(models.trips_with_distance(_raw(spark, data_dir), _enriched(spark, data_dir)))
    return models.fare_prediction_model(trips)


def demand_forecast_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's pickups per zone and hour of day.

    The history ends with the last month that was over when trip files last landed.
    """
    from cabflow.plans import models

    landed = _latest_yellow_landing(_raw(spark, data_dir))
    last_month = (landed.replace(day=1) - timedelta(days=1)).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    return models.demand_forecast_by_zone(_stored_trips(spark, data_dir), last_month)


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones clustered by weekly demand profile."""
    from cabflow.plans import models

    return models.zone_demand_clusters(_stored_trips(spark, data_dir))


def unknown_zone_trips_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips whose pickup zone the dimension cannot name."""
    return reports.unknown_zone_trips_monthly(_enriched(spark, data_dir), _history(spark, data_dir))


def landing_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours each landed file arrived after its month ended."""
    return raw_reports.landing_lag_report(_raw(spark, data_dir))


def trip_quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow rows breaking each validation rule (a row counts once per rule)."""
    inputs = Inputs(spark, data_dir)
    return quality.rule_counts(quality.trip_quality_quarantine(inputs.trip_records(), inputs.zone_lookup()))
