"""The whole build: snapshot, staging, enrichment and marts, with their tests.

Each model reads its upstream models from the tables written before it, so
every intermediate result is computed once and shared (the enriched trips
feed six marts). A failed test marks every model that depends on the tested
table, directly or through other models, as skipped.

A repeated build takes the files that landed since the last one. Late rows,
corrections and pickups far in the future all count, so its tables equal a
build of everything at once. Only months that these rows touch are enriched
again; all of them are after a zone was renamed or moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators import scd2
from cabflow.operators.joins import stored
from cabflow.operators.checks import check_at_least_one, check_not_null, check_unique
from cabflow.operators.tables import ParquetTable, same_rows
from cabflow.plans import enrich, marts, staging, zones
from cabflow.plans.changes import MonthChanges, in_months
from cabflow.plans.layers import Layers
from cabflow.sources.trips import process_new_landings

# Upstream models of each model.
MODEL_DEPENDENCIES: dict[str, list[str]] = {
    "snapshot_zone_history": [],
    "stage_trips": [],
    "enrich_trips": ["stage_trips", "snapshot_zone_history"],
    "anomaly_detection": ["enrich_trips"],
    "outlier_detection": ["enrich_trips"],
    "trip_analysis": ["enrich_trips"],
    "business_performance": ["enrich_trips"],
    "demand_analysis": ["enrich_trips"],
    "monthly_performance": ["enrich_trips", "anomaly_detection"],
}

# Build order: (step, kind, tested model for tests).
STEPS: list[tuple[str, str, str | None]] = [
    ("snapshot_zone_history", "model", None),
    ("stage_trips", "model", None),
    ("unique_stage_trips_trip_id", "test", "stage_trips"),
    ("not_null_stage_trips_trip_id", "test", "stage_trips"),
    ("enrich_trips", "model", None),
    ("anomaly_detection", "model", None),
    ("outlier_detection", "model", None),
    ("trip_analysis", "model", None),
    ("business_performance", "model", None),
    ("not_null_business_performance_pickup_borough", "test", "business_performance"),
    ("at_least_one_business_performance_total_revenue", "test", "business_performance"),
    ("demand_analysis", "model", None),
    ("monthly_performance", "model", None),
]

GOLD_MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "anomaly_detection": marts.anomaly_detection,
    "outlier_detection": marts.outlier_detection,
    "trip_analysis": marts.trip_analysis,
    "business_performance": marts.business_performance,
    "demand_analysis": marts.demand_analysis,
}


def _upstream(model: str) -> set[str]:
    seen: set[str] = set()
    todo = list(MODEL_DEPENDENCIES.get(model, []))
    while todo:
        m = todo.pop()
        if m not in seen:
            seen.add(m)
            todo.extend(MODEL_DEPENDENCIES.get(m, []))
    return seen


class Build:
    """Stored tables of one environment and the steps that refresh them."""

    def __init__(self, layers: Layers):
        self.layers = layers
        self.spark: SparkSession = layers.spark
        layers.create()
        state = f"{layers.location('silver')}_state"
        self.landings = f"{state}/landings"
        self.changes = MonthChanges(self.spark, f"{state}/changes")
        self.labels = ParquetTable(self.spark, f"{state}/zone_labels")
        path, name = self._place("snapshots", "snapshot_zone_history")
        self.history = ParquetTable(self.spark, path, name=name)
        path, name = self._place("silver", "stage_trips")
        self.staged = staging.staging_table(self.spark, path, hidden=staging.VERSION_COLUMNS, name=name)
        path, name = self._place("silver", "enrich_trips")
        self.enriched = ParquetTable(self.spark, path, partition_col="pickup_month", partition_of=staging.pickup_month, name=name)

    def _place(self, layer: str, table: str) -> tuple[str, str]:
        return self.layers.table_path(layer, table), self.layers.table_name(layer, table)

    # -- models ------------------------------------------------------------

    def snapshot(self, revisions: DataFrame, run_col: str = "revised_at") -> int:
        """Apply every snapshot run newer than the stored history, each on its own."""
        if not self.history.exists():
            self.history.overwrite(zones.snapshot_zone_history(revisions, run_col))
        else:
            self.history.replace(scd2.apply_runs(self.history.read(), revisions, zones.ZONE_KEY, zones.ZONE_CHECK_COLS, run_col))
        return self.history.read().count()

    def snapshot_seed(self, seed: DataFrame, as_of) -> int:
        """Apply the zone seed as it stands now as one snapshot run at ``as_of``.

        The daily form of :meth:`snapshot`: ``seed`` is the zone file (see
        ``cabflow.sources.seeds.read_csv_seed``). A run not newer than the
        history's latest change is skipped, so rerunning it changes nothing.
        """
        if self.history.exists():
            last = scd2.last_change(self.history.read())
            if last is not None and as_of <= last:
                return self.history.read().count()
            updated = scd2.apply_run(self.history.read(), seed, as_of, key=zones.ZONE_KEY, check_cols=zones.ZONE_CHECK_COLS)
            self.history.replace(updated)
        else:
            self.history.overwrite(scd2.apply_run(None, seed, as_of))
        return self.history.read().count()

    def stage(self, raw: DataFrame) -> int:
        """Stage the rows of ``raw`` that landed since the last call."""
        process_new_landings(self.spark, raw, self.landings, self.stage_rows)
        return self.staged.read().count()

    def stage_rows(self, rows: DataFrame) -> None:
        """Stage these raw rows; repeating them changes nothing."""
        months = self.staged.partitions_of(staging.keyed_rows(rows)) if self.staged.exists() else None
        self.changes.note(months)
        staging.stage_versions(self.staged, rows, months=months)

    def enrich(self) -> int:
        """Label the trips of changed months with the current zones; all trips
        if a label changed since the last call."""
        current = zones.current_zones(self.history.read()).select("locationid", "borough", "zone")
        known = self.labels.exists() and self.enriched.exists()
        if not known or not same_rows(self.labels.read(), current):
            self.changes.note(None)
        ids, months = self.changes.pending("enrich_trips")
        if months is None:
            # a stored file of staged trips holds one month
            self.enriched.overwrite(enrich.enrich_trips(self.staged.read(), self.history.read()), clustered=True)
            self.labels.replace(current)
        elif months:
            self.enriched.replace_partitions(enrich.enrich_trips(self.staged.read_partitions(months), self.history.read()), months)
        self.changes.follow("enrich_trips", ids)
        return self.enriched.read().count()

    def mart(self, name: str) -> int:
        """Replace one gold table from the stored enriched trips.

        The monthly mart runs after the anomaly mart and counts the same
        flag, evaluated in place: ``trip_id`` is unique in both tables, so
        this equals joining the anomaly table back and avoids a shuffle join
        of two trip-sized tables. The revenue mart changes only in the months
        whose trips changed.
        """
        if name == "business_performance":
            return self._performance()
        source = self.enriched.read()
        df = marts.monthly_performance(source) if name == "monthly_performance" else GOLD_MARTS[name](source)
        return self.layers.save("gold", name, df)

    def _performance(self) -> int:
        name = "business_performance"
        ids, months = self.changes.pending(name)
        if months is None or not self.spark.catalog.tableExists(self.layers.table_name("gold", name)):
            rows = self.layers.save("gold", name, marts.business_performance(self.enriched.read()))
        else:
            kept = self.layers.read("gold", name)
            if months:
                fresh = marts.business_performance(self.enriched.read_partitions(months))
                # the table can't be replaced while it is read
                self.layers.save("gold", name, stored(kept.where(~in_months(months, "report_month")).unionByName(fresh)))
            rows = self.layers.read("gold", name).count()
        self.changes.follow(name, ids)
        return rows

    def refresh(self, raw: DataFrame) -> None:
        """Bring new landings as far as the monthly revenue mart."""
        self.stage(raw)
        self.enrich()
        self.mart("business_performance")

    # -- tests -------------------------------------------------------------

    def test(self, step: str) -> DataFrame:
        if step == "unique_stage_trips_trip_id":
            # a key fixes its month, so only months that aren't enriched yet can hold new repeats
            months = self.changes.pending("enrich_trips")[1]
            return check_unique(self.staged.read() if months is None else self.staged.read_partitions(months), "trip_id")
        if step == "not_null_stage_trips_trip_id":
            return check_not_null(self.staged.read(), "trip_id")
        bp = self.layers.read("gold", "business_performance")
        if step == "not_null_business_performance_pickup_borough":
            return check_not_null(bp, "pickup_borough")
        if step == "at_least_one_business_performance_total_revenue":
            return check_at_least_one(bp, "total_revenue")
        raise ValueError(f"unknown test {step}")

    def test_failures(self, step: str) -> int:
        """Violation rows of a test, as the data-test report lists them."""
        return self.test(step).count()

    # -- the whole build -----------------------------------------------------

    def run(self, raw: DataFrame, revisions: DataFrame) -> DataFrame:
        """Run every step in order; returns ``step, kind, rows, status``."""
        failed: set[str] = set()
        skipped: set[str] = set()
        report = []
        for step, kind, tested in STEPS:
            if kind == "test" and tested in skipped:
                report.append((step, kind, None, "skipped"))
                continue
            if kind == "test":
                n = self.test_failures(step)
                report.append((step, kind, n, "fail" if n > 0 else "pass"))
                if n > 0:
                    failed.add(tested)
                continue
            if failed & (_upstream(step) | {step}):
                report.append((step, kind, None, "skipped"))
                skipped.add(step)
                continue
            if step == "snapshot_zone_history":
                rows = self.snapshot(revisions)
            elif step == "stage_trips":
                rows = self.stage(raw)
            elif step == "enrich_trips":
                rows = self.enrich()
            else:
                rows = self.mart(step)
            report.append((step, kind, rows, "pass"))
        return self.spark.createDataFrame(report, "step string, kind string, rows bigint, status string")


def build_all_models(layers: Layers, raw: DataFrame, revisions: DataFrame) -> DataFrame:
    """One entry point for the whole build; returns the step report."""
    return Build(layers).run(raw, revisions)


def _count_sql(sql: str) -> str:
    return f"(SELECT CAST(count(*) AS BIGINT) FROM ({sql}) c)"


def build_report_sql() -> str:
    """Reference SQL (DuckDB) of the step report of a first, passing build."""
    from cabflow.plans.enrich import ENRICHED_TRIPS_SQL
    from cabflow.plans.marts import BUSINESS_PERFORMANCE_SQL, DEMAND_ANALYSIS_SQL, MONTHLY_PERFORMANCE_SQL
    from cabflow.plans.staging import STAGED_TRIPS_SQL
    from cabflow.plans.zones import ZONE_HISTORY_SQL

    rows = {
        "snapshot_zone_history": _count_sql(ZONE_HISTORY_SQL),
        "stage_trips": _count_sql(STAGED_TRIPS_SQL),
        "enrich_trips": _count_sql(ENRICHED_TRIPS_SQL),
        "anomaly_detection": _count_sql(ENRICHED_TRIPS_SQL),
        "outlier_detection": _count_sql(ENRICHED_TRIPS_SQL),
        "trip_analysis": _count_sql(ENRICHED_TRIPS_SQL),
        "business_performance": _count_sql(BUSINESS_PERFORMANCE_SQL),
        "demand_analysis": _count_sql(DEMAND_ANALYSIS_SQL),
        "monthly_performance": _count_sql(MONTHLY_PERFORMANCE_SQL),
    }
    parts = []
    for step, kind, _ in STEPS:
        value = rows[step] if kind == "model" else "CAST(0 AS BIGINT)"
        parts.append(f"SELECT '{step}' AS step, '{kind}' AS kind, {value} AS rows, 'pass' AS status")
    return "\nUNION ALL\n".join(parts)
