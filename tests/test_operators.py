"""Operators: latest-per-key, upsert and schema guard, SCD2, lookups, checks."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from cabflow.operators import scd2
from cabflow.operators.checks import check_at_least_one, check_not_null, check_unique
from cabflow.operators.joins import lookup_left
from cabflow.operators.latest import latest_per_key
from cabflow.operators.tables import ParquetTable, SchemaChangeError, guard_schema, schema_diff

T = datetime.datetime


def test_latest_per_key_desc_nulls_last(spark):
    df = spark.createDataFrame(
        [("k", 1, 10.0), ("k", 1, 11.0), ("j", None, 1.0), ("j", 2, None), ("n", None, None)],
        "key string, a int, b double",
    )
    out = {r.key: (r.a, r.b) for r in latest_per_key(df, "key", ["a", "b"]).collect()}
    assert out == {"k": (1, 11.0), "j": (2, None), "n": (None, None)}


def test_upsert_replaces_inserts_and_is_repeatable(spark, scratch):
    table = ParquetTable(spark, f"{scratch}/t")
    table.upsert(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), "k")
    batch = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    for _ in range(2):
        table.upsert(batch, "k")
        assert sorted(map(tuple, table.read().collect())) == [("a", 1), ("b", 3), ("c", 4)]


def test_partitioned_upsert_touches_only_batch_partitions(spark, scratch):
    table = ParquetTable(spark, f"{scratch}/p", partition_col="part", partition_of=lambda df: F.substring("k", 1, 1))
    table.upsert(spark.createDataFrame([("a1", 1), ("b1", 2), ("b2", 3)], "k string, v int"), "k")
    table.upsert(spark.createDataFrame([("b1", 20), ("b3", 30)], "k string, v int"), "k")
    assert sorted(map(tuple, table.read().collect())) == [("a1", 1), ("b1", 20), ("b2", 3), ("b3", 30)]
    assert sorted(table.read().columns) == ["k", "v"]


@pytest.mark.parametrize(
    "change",
    ["add", "drop", "retype"],
)
def test_schema_guard_fail_leaves_table_unchanged(spark, scratch, change):
    table = ParquetTable(spark, f"{scratch}/g")
    table.upsert(spark.createDataFrame([("a", 1)], "k string, v int"), "k")
    batch = spark.createDataFrame([("a", 5)], "k string, v int")
    batch = {
        "add": batch.withColumn("w", F.lit(1.0)),
        "drop": batch.drop("v"),
        "retype": batch.withColumn("v", F.col("v").cast("bigint")),
    }[change]
    with pytest.raises(SchemaChangeError):
        table.upsert(batch, "k", policy="fail")
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_schema_diff_and_ignore_policy(spark):
    target = spark.createDataFrame([], "K string, v int, w double").schema
    batch = spark.createDataFrame([("x", 7, "y")], "k string, v bigint, z string")
    diff = schema_diff(target, batch.schema)
    assert diff == [("v", "int", "bigint", "retyped"), ("w", "double", None, "removed"), ("z", None, "string", "added")]
    kept = guard_schema(target, batch, "ignore")
    assert kept.columns == ["K", "v", "w"] and tuple(kept.first()) == ("x", 7, None)


def test_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "c string")
    assert [tuple(r) for r in check_unique(df, "c").collect()] == [("a", 2)]
    assert check_not_null(df, "c").count() == 2
    nulls = spark.createDataFrame([(None,), (None,)], "c string")
    empty = spark.createDataFrame([], "c string")
    one = spark.createDataFrame([(None,), ("x",)], "c string")
    assert [r.failures for r in check_at_least_one(nulls, "c").collect()] == [2]
    assert [r.failures for r in check_at_least_one(empty, "c").collect()] == [0]
    assert check_at_least_one(one, "c").count() == 0


def _run(spark, rows):
    return spark.createDataFrame(rows, "locationid bigint, borough string, zone string, service_zone string")


def test_scd2_apply_run_cases(spark):
    t1, t2 = T(2024, 1, 1), T(2024, 2, 1)
    h = scd2.apply_run(None, _run(spark, [(1, "A", "z1", "s"), (2, "B", "z2", "s"), (3, "C", "z3", "s")]), t1)
    run2 = _run(spark, [(1, "A", "z1 renamed", "s"), (2, "B", "z2", "other"), (4, "D", "z4", "s")])
    h = scd2.apply_run(h, run2, t2)
    rows = {(r.locationid, r.valid_from, r.valid_to, r.zone, r.service_zone) for r in h.collect()}
    assert rows == {
        (1, t1, t2, "z1", "s"),
        (1, t2, None, "z1 renamed", "s"),
        (2, t1, None, "z2", "s"),  # service zone alone changes nothing
        (3, t1, None, "z3", "s"),  # a vanished key stays open
        (4, t2, None, "z4", "s"),
    }
    again = scd2.apply_run(h, run2, t2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, h.collect()))


def test_scd2_replay_equals_run_by_run(spark, sf001):
    revisions = spark.read.parquet(f"{sf001}/zone_revisions.parquet")
    bulk = scd2.history_from_runs(revisions)
    history = None
    for (t,) in revisions.select("revised_at").distinct().orderBy("revised_at").collect():
        history = scd2.apply_run(history, revisions.where(F.col("revised_at") == t).drop("revised_at"), t)
        history = spark.createDataFrame(history.collect(), history.schema)  # cut the lineage between runs
    def key(r):
        return tuple((x is None, str(x)) for x in r)

    assert sorted(map(tuple, bulk.select(*history.columns).collect()), key=key) == sorted(map(tuple, history.collect()), key=key)
    open_per_key = history.where("valid_to is null").groupBy("locationid").count()
    assert open_per_key.where("count <> 1").count() == 0


def test_lookup_left_defaults(spark):
    facts = spark.createDataFrame([(1,), (99,), (None,)], "id bigint")
    dim = spark.createDataFrame([(1, "A"), (2, None)], "k bigint, name string")
    out = sorted((r.id is None, r.id, r.name) for r in lookup_left(facts, dim, "id", "k", {"name": "name"}, "Unknown").collect())
    assert [x[2] for x in out] == ["A", "Unknown", "Unknown"]


def test_exact_percentiles_match_brute_force(spark):
    import random

    import numpy as np

    from cabflow.operators.quantiles import exact_percentiles

    rng = random.Random(7)
    rows = [("a", float(rng.randint(0, 40))) for _ in range(501)] + [("b", 5.0), ("c", None)]
    rows += [("d", v) for v in (1.0, 2.0, 2.0, 10.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    out = {r.g: (r.q1, r.q3) for r in exact_percentiles(df, ["g"], "v", [0.25, 0.75], ["q1", "q3"]).collect()}
    assert set(out) == {"a", "b", "d"}
    for g in ("a", "b", "d"):
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert out[g][0] == pytest.approx(np.percentile(values, 25)) and out[g][1] == pytest.approx(np.percentile(values, 75))


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_join_stored_gives_the_same_rows_broadcast_or_shuffled(spark, threshold):
    from cabflow.operators.joins import join_stored

    facts = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "k bigint, v string")
    small = spark.createDataFrame([(1, 10), (None, 20)], "k bigint, w int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        out = sorted((r.v, r.w) for r in join_stored(facts, small, ["k"], "left", null_safe=True).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert out == [("a", 10), ("b", 20), ("c", None)]
